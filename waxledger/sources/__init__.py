"""Data sources and sinks: landing zones, table folders, the warehouse and databases."""
