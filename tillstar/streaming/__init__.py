"""Structured Streaming jobs over POS messages and landing files.

Watermarks drop late data, and terminals can send events hours or days late. These jobs therefore
keep their state in date-partitioned tables, and each micro-batch reads only the state it
affects. Results are independent of arrival order, batch sizes and restarts.
"""
