"""Structured Streaming jobs over the trips topic and the trip feeds.

A topic is either a Kafka topic or, where no broker is reachable, a folder
of Parquet files in the Kafka record layout (key, value, topic, partition,
offset, timestamp, timestampType).  The same parsing and aggregation code
runs on both, and on batch DataFrames.
"""
