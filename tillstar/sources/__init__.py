"""Readers and writers for input tables, the CSV landing zone and warehouse tables."""
