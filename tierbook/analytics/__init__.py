"""Data quality audits of the stored lines, and customer analytics."""
