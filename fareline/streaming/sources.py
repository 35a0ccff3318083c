"""Stream sources: a topic (Kafka or a folder of record files) and table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.streaming.messages import ENVELOPE_SCHEMA


def topic_stream(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str | None = None,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from its earliest offset.

    With ``bootstrap_servers`` this is a Kafka subscription; otherwise
    ``files`` names a folder (or ``folder/file-glob``) of Parquet files in
    the record layout, read in arrival order.  Either way the rows carry
    key, value, topic, partition, offset, timestamp and timestampType.
    """
    if bootstrap_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
            .withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
        )
    if files is None:
        raise ValueError("give Kafka bootstrap servers or a folder of topic files")
    return file_stream(spark, files, ENVELOPE_SCHEMA, max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path``: a folder, or a single file inside one."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
