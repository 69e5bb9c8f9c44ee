"""Sales commission processing on Spark: from vendor statements to two-tier payouts and reports."""

__version__ = "0.1.0"
