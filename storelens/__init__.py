"""storelens: retail sales and stock-movement analytics on Spark.

Ingests sale and stock-movement events (files, topics, raw NDJSON lines),
removes duplicates under an event-time watermark, lands them in
day-partitioned tables, joins sales to product and store dimensions, and
builds the dashboard reports: revenue and period-over-period change by
location, state and category. It also generates seeded synthetic tables of
the same shape at any size.

Every operator is a function from DataFrames (and parameters) to a lazy
DataFrame on the public PySpark API.
"""

__all__ = ["schemas", "session", "tables"]
