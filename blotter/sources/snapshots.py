"""Tables that are replaced as a whole while others read them.

A table is a folder of snapshots.  A new one is written beside the old, and
counts once Spark has marked it complete; readers take the latest complete
snapshot.  A stopped write therefore changes nothing.  Old snapshots stay until
the owner of the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of a pattern whose writing Spark has finished."""
    context = spark.sparkContext
    done = context._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(done)
    return [f.getPath().getParent().toString() for f in found or ()]


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """The folder of the latest complete snapshot, if there is one."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not (store.exists(folder) and store.getFileStatus(folder).isDirectory()):
        return None
    return max(complete_folders(spark, f"{table.rstrip('/')}/snapshot-*"), default=None)


def _next_folder(spark: SparkSession, table: str) -> str:
    last = latest_snapshot(spark, table)
    number = int(last.rsplit("snapshot-", 1)[1].split("-")[0]) + 1 if last else 1
    return f"{table.rstrip('/')}/snapshot-{number:09d}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Write ``df`` as the table's next snapshot; ``df`` may read the current one."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(_next_folder(df.sparkSession, table))


def stage_snapshot(df: DataFrame, table: str, partition_by: str | None = None) -> str:
    """Like :func:`publish_snapshot`, but the snapshot counts only once its folder,
    which is returned, is given to :func:`complete_snapshot`."""
    folder = _next_folder(df.sparkSession, table)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
    return folder


def complete_snapshot(spark: SparkSession, folder: str) -> None:
    """Make a staged snapshot the one that readers take."""
    context = spark.sparkContext
    done = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    done.getFileSystem(context._jsc.hadoopConfiguration()).create(done).close()


def read_snapshot(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """The table's latest complete snapshot.

    A table in folders by a column needs its schema to be read where it has no rows."""
    found = latest_snapshot(spark, table)
    if found is None:
        raise FileNotFoundError(f"{table} has no complete snapshot")
    return (spark.read.schema(schema) if schema else spark.read).parquet(found)
