"""Batch jobs that write to the warehouse. Each is safe to rerun, even after a partial failure."""
