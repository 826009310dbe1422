"""tillstar: point-of-sale sales ETL on Apache Spark.

Cleans raw till exports, loads them so that reruns are safe (date-range replace, upsert,
insert-if-absent), builds and maintains star schemas with stable surrogate keys, runs range
backfills, daily increments and file-triggered refreshes, and reports on sales and feed
quality. Everything is expressed with Spark DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
