"""meterline: batch ETL for taxi-trip records on Spark.

Ingest landing CSV files into a raw trip table, drop anomalous rows with
declarative quality rules, derive analysis columns, and write the clean table
in full or incrementally past a high-water mark.
"""

__version__ = "0.1.0"
