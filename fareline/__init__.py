"""fareline: taxi-trip analytics on Spark.

Loads trip feeds, cleans and stages them, lays them out as tables, builds a
star schema with monthly marts, checks data quality, and answers questions
about zones, routes and trip times, in batch and with Structured Streaming.
Every job is a plain function over DataFrames built from Spark's own
operators, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
