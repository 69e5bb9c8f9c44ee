"""Transform the raw cells of uploaded sheets into cleaned, corrected and validated statement lines."""
