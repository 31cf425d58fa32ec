"""Read the raw monthly feed files into the landed shape.

Panel, statement and class files are pipe-separated text with a header line,
one folder per month: ``<root>/year=YYYY/month=MM/``. Headers changed over the
years, at times within a month, so each file is read under its own header.
Channel registries are fixed-width lines without a header.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelview.sources.layouts import STATEMENT_DATA_COLUMNS, landed_name


def months_in_range(start: dt.date, end: dt.date) -> list[tuple[int, int]]:
    """The (year, month) pairs a day range touches, in order; a reversed range raises."""
    if start > end:
        raise ValueError(f"reversed range: {start} is after {end}")
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_folder(root: str, year: int, month: int) -> str:
    return f"{root.rstrip('/')}/year={year}/month={month:02d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_numbered_lines(spark: SparkSession, root: str, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Every line of the month folders a range touches: value, src_file, delivered_at, year, month and line_no.

    Lines are numbered from 1 within their file. Spark reads a large file in
    blocks; only the number of lines of each block is added up, so no file
    has to fit one task. A missing month folder fails naming it. Without a range
    all files below ``root`` are read.
    """
    if start is None or end is None:
        return _numbered(spark.read.option("recursiveFileLookup", "true").text(root))
    folders = [month_folder(root, y, m) for y, m in months_in_range(start, end)]
    missing = [f for f in folders if not path_exists(spark, f)]
    if missing:
        raise FileNotFoundError(f"no files in {', '.join(missing)}")
    return _numbered(spark.read.text(folders))


def _numbered(text: DataFrame) -> DataFrame:
    lines = text.select(
        "value",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = lines.groupBy("src_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "src_file", "_block", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"),
        F.regexp_extract("src_file", r"/year=(\d+)/month=\d+/[^/]*$", 1).cast("int").alias("year"),
        F.regexp_extract("src_file", r"/month=(\d+)/[^/]*$", 1).cast("int").alias("month"),
    )
    # One row per block, so the text itself is not shuffled.
    return lines.join(F.broadcast(offsets), ["src_file", "_block"]).select(
        "value", "src_file", "delivered_at", "year", "month", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no")
    )


def read_monthly_feed(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
                      every_month: bool = False) -> DataFrame:
    """Landed rows of every month folder a range touches, each file under its own header.

    Adds ``year`` and ``month`` of the folder, the file path as ``src_file``,
    the line in the file as ``line_no`` (the header is 1) and the file's
    modification time as ``delivered_at``. A record is one line; values may
    hold separators and quotes when quoted, ``""`` is an empty text and
    nothing is null. Columns that a file lacks are null in its rows; blank
    lines are left out. A missing month folder fails naming it, and so does one
    without records if ``every_month`` must have some. Without a range all months are read.
    """
    lines = read_numbered_lines(spark, root, start, end)
    first, filled = F.col("line_no") == 1, F.trim("value") != ""
    header = F.when(first, F.regexp_replace("value", "^\ufeff", "")).alias("header")
    found = lines.where(first | filled).select("src_file", "year", "month", header).distinct().collect()
    if every_month and start and end:
        held = {(r["year"], r["month"]) for r in found if r["header"] is None}
        if lacking := [month_folder(root, *m) for m in months_in_range(start, end) if m not in held]:
            raise FileNotFoundError(f"no records in {', '.join(lacking)}")
    headers = {r["src_file"]: r["header"] for r in found if r["header"] is not None}
    layouts = {h: [landed_name(c) for c in next(csv.reader([h], delimiter="|"), [])] for h in headers.values()}
    width = max(map(len, layouts.values()), default=0)
    if not width:
        raise FileNotFoundError(f"no files with a header in {root}" + (f" from {start} to {end}" if start else ""))
    numbers = {h: i for i, h in enumerate(layouts)}
    layout_of = spark.createDataFrame([(f, numbers[h]) for f, h in headers.items()], "src_file string, _layout int")
    # A null marker other than the empty text keeps "" apart from nothing.
    options = {"sep": "|", "escape": '"', "nullValue": "\0"}
    record = F.from_csv("value", ", ".join(f"_{i} string" for i in range(width)), options)
    rows = lines.where(~first & filled).join(F.broadcast(layout_of), "src_file").withColumn("_record", record)

    def field(name: str):
        places: dict[int, list[int]] = {}
        for header, names in layouts.items():
            if name in names:
                places.setdefault(names.index(name), []).append(numbers[header])
        return F.coalesce(*[F.when(F.col("_layout").isin(h), F.col(f"_record._{i}")) for i, h in places.items()])

    names = dict.fromkeys(n for layout in layouts.values() for n in layout)
    lineage = ["year", "month", "src_file", "line_no", "delivered_at"]
    # Spark moves filters below plain columns and would parse a line anew for every use of a column in them; not so below inline.
    fields = F.inline(F.array(F.struct(*[field(n).alias(n) for n in names])))
    return rows.select(fields, *lineage)


def land_statement_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Write all statement files below ``root`` as one table, by month, and return it.

    Each record keeps its eleven columns as text, the path of its file from the
    statement folder on and its line there. Nothing is filtered; columns that a file
    lacks are null.
    """
    rows = read_monthly_feed(spark, root)
    path = F.regexp_extract("src_file", r"[^/]+/year=\d+/month=\d+/[^/]+$", 0)
    columns = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in STATEMENT_DATA_COLUMNS]
    landed = rows.select(path.alias("src_file"), "line_no", "year", "month", *columns)
    landed.write.partitionBy("year", "month").parquet(table)
    return spark.read.schema(landed.schema).parquet(table).select(*landed.columns)


def read_registry_lines(spark: SparkSession, roots: Sequence[tuple[str, str]], start: dt.date,
                        end: dt.date) -> DataFrame:
    """Landed registry lines of every (root name, root folder) for every month a range touches.

    Lines are read whole as text, so trailing spaces and any ``|`` stay in the
    line for the parser. A missing root month fails naming its folder.
    """
    feeds = [
        read_numbered_lines(spark, folder, start, end).select(
            F.lit(name).alias("root"), "year", "month", "line_no", F.col("value").alias("line")
        )
        for name, folder in roots
    ]
    return reduce(DataFrame.unionByName, feeds)


def read_channel_overrides(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept override list (``CODE;CANALE`` with a header) in landed form."""
    raw = spark.read.csv(path, sep=";", header=True, inferSchema=False, escape='"')
    return raw.toDF(*[landed_name(c) for c in raw.columns]).select("code", "canale")
