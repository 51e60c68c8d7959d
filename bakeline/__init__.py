"""Spark jobs that turn raw daily item-sales uploads into an enriched, keyed sales table.

The library conforms CSV uploads with varying headers and delimiters, validates and
deduplicates their rows, upserts them into a Parquet fact table partitioned by month,
and sets weather (rolled up from hourly archive responses), public-holiday and
local-event columns on the touched days. A run ledger records every upload job.
Every step is a DataFrame transformation, so Catalyst plans it and Spark runs it
across the cluster.
"""

__version__ = "0.1.0"
