"""Data quality checks, feed audits, and lightweight profiling of large tables."""
