"""Tables that grow by the batches of a stream, in folders by batch.

A batch counts once Spark has marked its folder complete.  One that is repeated after
a stop writes a new folder, and readers take one complete folder for each batch, so
no row is lost or doubled.  Rows that Spark's own file sink wrote into the table
earlier stay part of it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.snapshots import complete_folders

SINK_LOG = "_spark_metadata"  # where Spark's file sink lists what it wrote


def _exists(spark: SparkSession, pattern: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


def append_batch(df: DataFrame, table: str, number: int, partition_by: str) -> None:
    """Add the rows of a stream's batch to the table, once however often it is repeated."""
    table = table.rstrip("/")
    if not _exists(df.sparkSession, f"{table}/{SINK_LOG}/{{{number},{number}.compact}}"):
        df.write.partitionBy(partition_by).parquet(f"{table}/batch={number:012d}-{uuid.uuid4().hex[:8]}")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of all complete batches."""
    table = table.rstrip("/")
    folders = {f.rsplit("/batch=", 1)[1].split("-")[0]: f for f in sorted(complete_folders(spark, f"{table}/batch=*"))}
    parts = []
    if _exists(spark, f"{table}/{SINK_LOG}"):
        parts.append(spark.read.schema(schema).parquet(table))
    if folders:
        parts.append(spark.read.schema(schema).option("basePath", table).parquet(*folders.values()))
    return reduce(DataFrame.union, [p.select(schema.names) for p in parts] or [spark.createDataFrame([], schema)])
