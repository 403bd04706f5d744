"""Candidate duplicate constituent records by normalized name and state."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import trimmed
from ..session import run_folder
from ..sources.sinks import write_and_read_back
from ..sources.tables import KEY

#: Members of a group are dealt to so many parts when they learn its size.
PARTS = 16


def _name_key(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Accents removed (canonical decomposition, combining marks dropped), case
    folded, trimmed, inner white space collapsed. Arrow-batched: Spark has no
    built-in Unicode normalization or full case folding."""
    return names.map(_name_key)


def name_match_groups(constituents: DataFrame) -> DataFrame:
    """Constituents sharing a (name key, state) with at least one other record.

    The keys are written once, so names pass through Python only once. Group
    sizes and smallest keys come from a hash aggregate with map-side combining.
    They join back in PARTS parts of each group, so that a very common name is
    spread over as many tasks.
    """
    keyed = (constituents.filter(F.col("NAME").isNotNull() & F.col("STATE").isNotNull())
             .select(KEY, name_key(F.col("NAME")).alias("name_key"),
                     F.upper(trimmed("STATE")).alias("_state")))
    keyed = write_and_read_back(keyed, run_folder(constituents.sparkSession, "name-keys"))
    groups = (keyed.groupBy("name_key", "_state")
              .agg(F.min(KEY).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    parts = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return (keyed.withColumn("_part", F.pmod(F.hash(KEY), F.lit(PARTS))).join(parts, ["name_key", "_state", "_part"])
            .select(KEY, "group_id", "group_size", "name_key"))
