"""CSV extracts: header CSV files with double-quoted text fields.

Declared schemas avoid the extra pass over the data that type inference
needs.  Text fields may hold commas, doubled quotes and runs of spaces; they
are read byte for byte (no trimming).  An empty field is NULL, an empty quoted one
is empty text.  Quoted fields may hold line breaks, so a file can only be cut among
tasks where none does.  Large files are therefore looked through for such breaks
first, by many tasks, as a quote is left open on the line before one.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import schema_of

FILES_AT_ONCE = 32
LARGE_BYTES = 128 << 20  # smaller files are read by one task anyway

# Reader and writer options shared by every extract.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "nullValue": "\0",  # stands for a field with nothing in it while reading
}


class ExtractFile(NamedTuple):
    path: str
    size: int
    header: tuple[str, ...]


def extract_files(spark: SparkSession, path: str) -> list[ExtractFile]:
    """The files of an extract with their size and header line, names trimmed.

    Only the start of each file is read, by the storage client and without a Spark
    job; empty files are left out."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def look(uri: str) -> ExtractFile:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        store, codec = file.getFileSystem(conf), codecs.getCodec(file)
        stream = store.open(file)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            first = lines.readLine()
        finally:
            lines.close()
        names = tuple(h.strip() for h in next(csv.reader([first]))) if first else ()
        return ExtractFile(file.toString(), store.getFileStatus(file).getLen(), names)

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        return [f for f in pool.map(look, spark.read.text(path).inputFiles()) if f.header]


def _only(paths: Sequence[str]) -> list[str]:
    """Patterns that match just these paths, whatever signs are in their names."""
    return [re.sub(r"([][{}*?\\])", r"\\\1", p) for p in paths]


def files_with_line_breaks(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Which files have a line that leaves a quote open."""
    if not paths:
        return set()
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found = spark.read.text(_only(paths)).where(quotes % 2 == 1).select(F.input_file_name()).distinct().collect()
    jvm = spark._jvm
    return {jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r[0])).toString() for r in found}


def _read(spark: SparkSession, files: Sequence[ExtractFile], fields, **options: str) -> DataFrame:
    """Rows of files with the same columns; large ones are cut where they can be."""
    large = [f.path for f in files if f.size > LARGE_BYTES]
    broken = files_with_line_breaks(spark, large)
    cut = [f for f in large if f not in broken]
    whole = [f.path for f in files if f.path not in set(cut)]
    reader = spark.read.schema(schema_of(fields))
    parts = [reader.options(**CSV_OPTIONS | options | {"multiLine": lines}).csv(_only(paths))
             for lines, paths in (("true", whole), ("false", cut)) if paths]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema_of(fields))


def read_csv_by_position(spark: SparkSession, path: str, fields) -> DataFrame:
    """Read with declared names and types bound by column position; each
    file's header line is skipped; a cell that does not parse is NULL."""
    return _read(spark, extract_files(spark, path), fields)


def read_csv_as_declared(spark: SparkSession, sizes: dict[str, int], fields) -> DataFrame:
    """Read files, given with their sizes in bytes, that must have the declared columns
    in their order; another header is an error instead of filling the wrong columns."""
    return _read(spark, [ExtractFile(path, size, ()) for path, size in sizes.items()], fields, enforceSchema="false")


def read_csv_by_name(spark: SparkSession, path: str, fields) -> DataFrame:
    """Read with declared types bound by header name (names trimmed).

    Each file is bound by its own header, so files may order their columns
    differently.  Undeclared columns are dropped.  Returns the declared
    columns in order."""
    types = dict(fields)
    parts = [spark.createDataFrame([], schema_of(fields))]
    alike: dict[tuple[str, ...], list[ExtractFile]] = {}
    for file in extract_files(spark, path):
        alike.setdefault(file.header, []).append(file)
    for header, files in alike.items():
        if missing := [n for n in types if n not in header]:
            raise ValueError(f"{files[0].path} lacks columns {missing}")
        # Places in the names keep undeclared columns that repeat a name apart.
        in_file = [(n if header.index(n) == i else f"{n}__{i}", types.get(n, "string")) for i, n in enumerate(header)]
        parts.append(_read(spark, files, in_file).select(*types))
    return reduce(DataFrame.unionByName, parts[1:] or parts)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Names from the header and types inferred from the cells (one extra
    pass over the data); a column with only empty cells is text."""
    files = extract_files(spark, path)
    large = any(f.size > LARGE_BYTES for f in files)
    whole = not large or bool(files_with_line_breaks(spark, [f.path for f in files]))
    return spark.read.options(**CSV_OPTIONS | {"multiLine": str(whole).lower()}, inferSchema="true").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an extract: header line per file, quotes doubled inside text,
    spaces kept, NULL as an empty field."""
    (df.write.mode(mode).options(**CSV_OPTIONS).option("nullValue", "")
       .csv(path))


def write_csv_with_one_header(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write one extract: the header is the first part, the data parts follow
    without one, so that the parts in a row are a single CSV file (with ``gzip``,
    a single compressed one)."""
    header = df.sparkSession.createDataFrame([df.columns], [*df.columns]).coalesce(1)
    rows = df.select([F.col(c).cast("string") for c in df.columns])
    header.union(rows).write.mode("overwrite").options(**CSV_OPTIONS | {"header": "false"}).option("nullValue", "").csv(path, compression=compression)


def read_csv_with_one_header(spark: SparkSession, path: str, fields) -> DataFrame:
    """Read what :func:`write_csv_with_one_header` wrote, with declared types."""
    names = [n for n, _ in fields]
    rows = (spark.read.options(**CSV_OPTIONS | {"header": "false"})
            .schema(schema_of([(n, "string") for n in names])).csv(path))
    is_header = F.lit(True)
    for n in names:
        is_header &= F.col(n).eqNullSafe(n)
    return rows.where(~is_header).select([F.col(n).try_cast(t).alias(n) for n, t in fields])
