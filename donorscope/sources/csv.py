"""CSV exchange with the donor system: typed ingest and lossless export.

Exports quote fields that hold a comma, quote or line break, double embedded
quotes, write nulls as nothing and empty strings as ``""``. Reading uses
``multiLine`` so quoted line breaks survive; that makes each file one split,
so large exports should arrive as many files.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values the constituent export uses for "missing", besides the empty field.
NULL_TOKENS = ["NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
               "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# Spark treats an unquoted empty field as null; an unused control character as
# the null marker keeps a quoted empty field ("") an empty string.
_NO_NULL_TOKEN = "\u0000"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

ROWS_PER_FILE = 1_000_000


def _reader(spark: SparkSession, schema: T.StructType):
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", _NO_NULL_TOKEN)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST"))


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of ``path`` grouped by their column names, in the order of each file.

    Column names may be quoted but hold no line break. Empty files are left out.
    """
    lines = (spark.read.text(path).where("_metadata.file_block_start = 0")
             .select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place")))
    firsts = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found = {}
    for row in firsts.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect():
        names = tuple(next(csv.reader([row["header"].lstrip("\ufeff")]), ()))
        if len(set(names)) < len(names) or "" in names:
            raise ValueError(f"column names must be given and differ from each other: {names} in {row['files'][0]}")
        found.setdefault(names, []).extend(map(unquote, row["files"]))
    return found


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens: list[str] | None = None, keep_unknown: bool = False) -> DataFrame:
    """Read a headed CSV export, one file or a folder of them, into ``schema``.

    Columns are found by name, so each file may have its own order. Every field
    is first read as text; the empty field and each of ``null_tokens`` (default
    :data:`NULL_TOKENS`) become null in any column; the rest is cast to the
    declared type, text kept exactly as written. With ``keep_unknown``, columns
    that are not declared follow as text. A path that does not exist raises
    Spark's ``AnalysisException``, a file without a declared column ``ValueError``.
    """
    missing = [""] + list(NULL_TOKENS if null_tokens is None else null_tokens)

    def value(name: str) -> Column:
        return F.when(~F.col(f"`{name}`").isin(missing), F.col(f"`{name}`"))

    parts = []
    for names, files in files_by_header(spark, path).items():
        if absent := [f.name for f in schema.fields if f.name not in names]:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(absent)}")
        raw = _reader(spark, T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(files)
        unknown = [n for n in names if n not in schema.names] if keep_unknown else []
        parts.append(raw.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                                *[value(n).alias(n) for n in unknown]))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    No file has more than ``rows_per_file`` rows, as one task reads a whole file.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with its schema:
    empty strings stay empty, nulls stay null."""
    return _reader(spark, schema).csv(path)
