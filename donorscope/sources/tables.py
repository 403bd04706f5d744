"""Declared schemas and Parquet readers for the three donor tables.

Declared columns always have their declared types, whatever a particular file
holds. Columns that no schema declares stay at the end of constituents and gift
summary, so that they can pass through to the master table; Parquet reads only
the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "CONSTITUENT_ID"

CONSTITUENTS_SCHEMA = T.StructType([
    T.StructField("CONSTITUENT_ID", T.LongType()),
    T.StructField("NAME", T.StringType()),
    T.StructField("CONSTITUENT_TYPE", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("TOTAL_GIFTS", T.LongType()),
    T.StructField("TOTAL_GIFT_AMOUNT", T.DoubleType()),
    T.StructField("FIRST_GIFT_DATE", T.StringType()),
    T.StructField("LAST_GIFT_DATE", T.StringType()),
    T.StructField("LAST_GIFT_DATE_TRANS", T.StringType()),
])

GIFT_SUMMARY_SCHEMA = T.StructType([
    T.StructField("CONSTITUENT_ID", T.LongType()),
    T.StructField("TOTAL_GIFTS", T.LongType()),
    T.StructField("MOST_RECENT_GIFT", T.StringType()),
    T.StructField("FIRST_GIFT", T.StringType()),
])

GIFTS_SCHEMA = T.StructType([
    T.StructField("GIFT_ID", T.LongType()),
    T.StructField("CONSTITUENT_ID", T.LongType()),
    T.StructField("GIFT_DATE", T.DateType()),
    T.StructField("GIFT_AMOUNT", T.DecimalType(18, 2)),
    T.StructField("GIFT_TYPE", T.StringType()),
    T.StructField("FUND_CODE", T.StringType()),
    T.StructField("CAMPAIGN_CODE", T.StringType()),
    T.StructField("MEMO", T.StringType()),
    T.StructField("ENTERED_AT", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<table>.parquet`` datasets."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def unknown_columns(df: DataFrame, schema: T.StructType) -> list[str]:
    """The columns of ``df`` that ``schema`` doesn't declare."""
    return [c for c in df.columns if c not in schema.names]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with the declared columns first, cast to their types and
    null where the table lacks them, then all its other columns."""
    found = spark.read.parquet(path)
    declared = [(F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields]
    return found.select(*declared, *[F.col(f"`{c}`") for c in unknown_columns(found, schema)])


def read_constituents(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CONSTITUENTS_SCHEMA)


def read_gift_summary(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, GIFT_SUMMARY_SCHEMA)


def read_gifts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GIFTS_SCHEMA).parquet(path)


class InvalidKeyError(ValueError):
    """Raised when a key column holds nulls or repeats."""


def key_problems(tables: dict[str, DataFrame], key: str = KEY) -> DataFrame:
    """One row per (table, key) that is null or repeated, across all tables.

    All tables are checked in a single job: their keys are tagged, unioned and
    counted with a partial (map-side) aggregate, so a repeated key costs no more
    than a distinct one.
    """
    parts = [df.select(F.lit(name).alias("table"), F.col(key).alias("key"))
             for name, df in tables.items()]
    keys = parts[0]
    for part in parts[1:]:
        keys = keys.unionByName(part)
    return (keys.groupBy("table", "key").count()
            .filter(F.col("key").isNull() | (F.col("count") > 1)))


def require_unique_keys(tables: dict[str, DataFrame], key: str = KEY) -> None:
    """Fail with a clear message if any table has a null or repeated key."""
    bad = key_problems(tables, key).limit(5).collect()
    if bad:
        detail = ", ".join(
            f"{r['table']}: {'null key' if r['key'] is None else r['key']} x{r['count']}"
            for r in bad)
        raise InvalidKeyError(f"{key} must be non-null and unique; found {detail}")
