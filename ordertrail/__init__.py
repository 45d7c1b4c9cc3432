"""ordertrail: order analytics for a moving-services warehouse, built on Spark DataFrames.

The library turns raw operational replicas (orders, order lines, products, worker slots,
payments, support cases, reviews, stops, locations, markets and partners) into an order fact
table and a set of reports. Every computation is a function from DataFrames to a DataFrame,
expressed with Spark's built-in operators so Catalyst can prune, push down and plan it.

Layout:

- ``sources``    declared schemas, raw-table loading, validation and quarantine
- ``functions``  column expressions shared by operators (minute arithmetic, patterns)
- ``operators``  the business computations, one function each
- ``plans``      jobs that assemble operators: the fact table build and its refresh
- ``streaming``  Structured Streaming jobs that keep rollups and snapshots current
- ``models``     Spark ML jobs trained on the fact table
- ``jobs``       one ``(spark, raw_dir)`` entry point per query, reading the raw tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
