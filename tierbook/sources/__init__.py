"""Readers and writers for input tables, workbooks, PDF reports, stored tables and exports."""
