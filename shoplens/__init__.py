"""shoplens: e-commerce analytics on Spark.

Click and ad events from a message topic, keyed-store tables, a database
change log and an order replica are turned into channel traffic reports, ad
flags, current-state replicas and revenue totals.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so the same code runs in batch jobs and in Structured Streaming.
"""

__version__ = "0.1.0"
