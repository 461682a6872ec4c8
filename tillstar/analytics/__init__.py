"""Exact (non-approximate) inventory, pricing, store and market basket analytics."""
