"""Keep the published incident table up to date with later extracts.

The table is kept in parts, one for each year of report numbers.  An update writes
the parts that it touches anew, and then a snapshot of the list of all parts; parts
that it doesn't touch are neither read nor written.  One update runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.snapshots import publish_snapshot, read_snapshot
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_FIELDS

NUMBERS_PER_PART = 10 ** 13  # report numbers begin with the year
PART = f"coalesce(dr_no div {NUMBERS_PER_PART}, -1)"
ROWS = ", ".join(f"{n} {t}" for n, t in (*INCIDENT_FIELDS, ("change", "string")))


def merged_reports(published: DataFrame, update: DataFrame) -> DataFrame:
    """The incident table after an update, with each row's ``change``.

    All rows of a report in the update replace its published rows
    (``replaced``); reports new to the table are ``added``, others ``kept``.
    Exact repeats leave one row, differing rows of a report all stay.  A row
    without a report number never replaces another.

    Rows are shuffled once, into ranges of report numbers."""
    sides = [df.select(*INCIDENT_COLUMNS, F.lit(new).alias("new")) for df, new in ((published, False), (update, True))]
    report = ["dr_no", "unnumbered"]  # rows without a number are spread by their content
    rows = (sides[0].unionByName(sides[1])
            .withColumn("unnumbered", F.when(F.col("dr_no").isNull(), F.xxhash64(*INCIDENT_COLUMNS)))
            .repartitionByRange(*report).groupBy(*INCIDENT_COLUMNS, "unnumbered")
            .agg(F.max("new").alias("new"), F.min("new").alias("only_new")))
    numbered, whole = F.col("dr_no").isNotNull(), Window.partitionBy(*report)
    updated = F.when(numbered, F.max("new").over(whole)).otherwise(F.col("only_new"))
    known = numbered & ~F.min("only_new").over(whole)
    return (rows.withColumns({"updated": updated, "known": known})
            .where(F.col("new") | ~F.col("updated"))
            .select(*INCIDENT_COLUMNS, F.when(~F.col("updated"), "kept").when(F.col("known"), "replaced")
                    .otherwise("added").alias("change")))


def _read_rows(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    paths = [f"{table.rstrip('/')}/{f}" for f in folders]
    return spark.read.schema(ROWS).parquet(*paths) if paths else spark.createDataFrame([], ROWS)


def _parts_of(rows: DataFrame) -> set[int]:
    return {r.part for r in rows.select(F.expr(PART).alias("part")).distinct().collect()}


def _publish_parts(rows: DataFrame, table: str, touched: set[int], others: dict[int, str]) -> list[str]:
    """Write the touched parts, then the list of all; return the touched parts' folders."""
    spark, folder = rows.sparkSession, f"rows-{uuid.uuid4().hex[:12]}"
    rows.withColumn("part", F.expr(PART)).write.partitionBy("part").parquet(f"{table.rstrip('/')}/{folder}")
    written = {p: f"{folder}/part={p}" for p in sorted(touched)}
    publish_snapshot(spark.createDataFrame([*(others | written).items()], "part long, folder string").coalesce(1), table)
    return [*written.values()]


def publish_reports(rows: DataFrame, table: str) -> None:
    """Make ``rows`` the whole published incident table at ``table``."""
    _publish_parts(rows.select(*INCIDENT_COLUMNS).withColumn("change", F.lit("added")), table, _parts_of(rows), {})


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """The published incident table as the last finished update left it."""
    return _read_rows(spark, table, [r.folder for r in read_snapshot(spark, table).collect()]).drop("change")


def merge_report_updates(spark: SparkSession, table: str, update: DataFrame) -> DataFrame:
    """Fold an extract's new and revised reports into the table at ``table``,
    and return its rows with what happened to each.

    Readers see the table before or after the update, never between.  The same update
    again leaves the same rows, so a stopped run can be repeated."""
    parts = {r.part: r.folder for r in read_snapshot(spark, table).collect()}
    touched = _parts_of(update)
    others = {p: f for p, f in parts.items() if p not in touched}
    written = []
    if touched:
        published = _read_rows(spark, table, [f for p, f in parts.items() if p in touched])
        written = _publish_parts(merged_reports(published, update), table, touched, others)
    untouched = _read_rows(spark, table, [*others.values()]).withColumn("change", F.lit("kept"))
    return _read_rows(spark, table, written).unionByName(untouched)
