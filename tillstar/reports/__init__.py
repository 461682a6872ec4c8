"""Revenue and inventory reports for the dashboard and BI tools."""
