"""Tillstar: a retail sales and inventory warehouse on Apache Spark.

Loads daily CSV files and a live point-of-sale (POS) stream into a validated star schema
that feeds reports, inventory analytics and predictive models.
"""

__version__ = "0.1.0"
