"""Bounded samples of labelled rows and repeatable splits for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import written


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; a null id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def sample_per_label(labelled: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of each value of ``label``, the same ones on every run.

    Only ids and labels are ordered, and each task passes on its first ``most`` rows of a
    label at most; the texts of the chosen few are read after.
    """
    ids = written(labelled.select("doc_id", "label").where("label is not null and doc_id is not null"), "labelled-ids")
    chosen = ids.limit(0)
    for row in ids.select("label").distinct().collect():
        chosen = chosen.union(ids.where(F.col("label") == F.lit(row.label)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return labelled.join(F.broadcast(chosen.distinct()), ["doc_id", "label"])
