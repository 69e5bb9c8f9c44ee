"""Idempotent jobs that write to a warehouse. Each can be rerun, even after a failure, without duplicating data."""
