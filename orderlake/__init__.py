"""Restaurant point-of-sale order lake on Spark.

Batch CSV exports and a JSON order stream are validated against data-quality
rules, cleaned into one Parquet table partitioned by feed and load, and
summarised into dashboard metrics, all with DataFrames, Spark SQL and
Structured Streaming.
"""

__version__ = "0.1.0"
