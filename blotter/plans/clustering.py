"""The incident table laid out by place, for queries about parts of the map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_mapped
from blotter.sources.snapshots import publish_snapshot, read_snapshot
from blotter.sources.tables import INCIDENT_COLUMNS

CURVE_BITS = 21  # steps of 0.0002 degrees or less


def curve_place(lat: str, lon: str) -> Column:
    """A point's place on the Z-order curve: the bits of its position, latitude and
    longitude in turn, so that neighbours on the curve are neighbours on the map."""
    steps = 1 << CURVE_BITS
    y = F.least(F.floor((F.col(lat) + 90) / 180 * steps), F.lit(steps - 1))
    x = F.least(F.floor((F.col(lon) + 180) / 360 * steps), F.lit(steps - 1))

    def apart(v: Column) -> Column:
        """The bits of a number with a free place between any two."""
        return reduce(lambda bits, i: bits.bitwiseOR(F.shiftleft(F.shiftright(v, i).bitwiseAND(F.lit(1)), 2 * i)),
                      range(1, CURVE_BITS), v.bitwiseAND(F.lit(1)))

    return F.shiftleft(apart(y), 1).bitwiseOR(apart(x))


def publish_clustered_incidents(rows: DataFrame, table: str, files: int | None = None) -> None:
    """Write incidents as the next snapshot of ``table``, each file a stretch of the
    map's curve, or ``files`` of them in all.

    Rows without a usable point go to files of their own.  Each file's ranges of lat and
    lon are in its footer, where Spark reads them before it reads any row.  A busy point's
    rows are dealt by number over as many files as they fill."""
    mapped = is_mapped()
    located = rows.select(*INCIDENT_COLUMNS, mapped.alias("located"))
    place = F.when(F.col("located"), curve_place("lat", "lon"))
    keys = ["located", place, "lat", "lon", F.xxhash64("dr_no", "date_occ")]
    ordered = located.repartitionByRange(files, *keys) if files else located.repartitionByRange(*keys)
    publish_snapshot(ordered.sortWithinPartitions("located", place, "lat", "lon"), table, partition_by="located")


def clustered_incident_table(spark: SparkSession, table: str) -> DataFrame:
    """The incidents of a table that :func:`publish_clustered_incidents` wrote.

    A filter on lat and lon leaves files of other places unread."""
    return read_snapshot(spark, table).select(*INCIDENT_COLUMNS)
