"""Exact duplicate documents, found by comparing recipes of shared chunks.

A text is cut where its content says so (a rolling sum over the last bytes hits
a pattern), so equal passages give equal chunks wherever they stand. Each chunk
gets an identifier, and a document becomes its recipe: the ordered list of its
chunks' identifiers. Chunk contents are shuffled once, to check that no two
different chunks share an identifier; from then on documents are compared by
recipes, about one percent of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import ROW_ID, table, whole_rows, with_row_id, written

WINDOW = 16
SHORTEST, LONGEST = 1_024, 16_384
#: A cut follows one byte in 2,048 on average.
CUT_BITS = 11
ID_BYTES = 16
BYTE_VALUES = np.random.default_rng(2048).integers(1, 2**32, 256, dtype=np.uint32)
RECIPES = ("row_id long, doc_id long, text_sha256 string, recipe binary, "
           "chunk_id binary, content binary")


def chunks(text: bytes) -> list[bytes]:
    """Cut a text into content-defined chunks; joined, they give the text back."""
    if len(text) <= SHORTEST:
        return [text] if text else []
    sums = np.cumsum(BYTE_VALUES[np.frombuffer(text, np.uint8)], dtype=np.uint32)
    window = (sums[WINDOW:] - sums[:-WINDOW]) * np.uint32(2654435761)
    found, start = [], 0
    for cut in [*(np.flatnonzero(window >> np.uint32(32 - CUT_BITS) == 0) + WINDOW + 1).tolist(),
                len(text)]:
        if cut - start < SHORTEST and cut < len(text):
            continue
        while cut - start > LONGEST:
            found.append(text[start:start + LONGEST])
            start += LONGEST
        if cut > start:
            found.append(text[start:cut])
        start = cut
    return found


def normalised(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case; ``bytes.lower`` changes no other letter."""
    return (text or "").encode().lower()


def recipe_rows(frames: Iterable[pd.DataFrame], id_bytes: int) -> Iterator[pd.DataFrame]:
    """One row per document with its recipe, and one per chunk new to this task."""
    seen: set[tuple[bytes, int]] = set()
    for frame in frames:
        documents, contents = [], []
        for row, doc, text in zip(frame["row_id"], frame["doc_id"], frame["text"]):
            data = normalised(text)
            ids = []
            for chunk in chunks(data):
                ids.append(name := hashlib.blake2b(chunk, digest_size=id_bytes).digest())
                if (known := (name, hash(chunk))) not in seen:
                    seen.add(known)
                    contents.append((name, chunk))
            documents.append((row, doc, hashlib.sha256(data).hexdigest(), b"".join(ids)))
        docs = pd.DataFrame(documents, columns=["row_id", "doc_id", "text_sha256", "recipe"])
        docs["doc_id"] = docs["doc_id"].astype("Int64")
        yield docs.assign(chunk_id=None, content=None)
        if contents:
            yield pd.DataFrame(contents, columns=["chunk_id", "content"]).assign(
                row_id=None, doc_id=None, text_sha256=None, recipe=None)[
                    ["row_id", "doc_id", "text_sha256", "recipe", "chunk_id", "content"]]


def exact_groups(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Tell for each row of a stored table (doc_id, text) which equal text stays.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the
    row with the largest doc_id stays; of repeated rows exactly one. A null text
    counts as empty, a null doc_id as smaller than any other. Returns doc_id,
    keep_id, group_size, kept, text_sha256 and row_id.

    Should two different chunks share an identifier, all documents are cut anew
    with identifiers of twice the length.
    """
    while True:
        rows = written(with_row_id(docs.select("doc_id", "text")).mapInPandas(
            lambda frames: recipe_rows(frames, id_bytes), RECIPES), "chunk-recipes")
        shared = (rows.where("chunk_id is not null").groupBy("chunk_id")
                  .agg(F.min("content").alias("first"), F.max("content").alias("last"))
                  .where("first != last"))
        if shared.isEmpty():
            break
        id_bytes *= 2
    recipes = rows.where("row_id is not null").select("row_id", "doc_id", "text_sha256", "recipe")
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row_id")).alias("stays"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("stays.row_id")).alias("kept"), "text_sha256", "row_id")


def keep_one_of_equal(docs: DataFrame) -> DataFrame:
    """The rows of a stored table that stay when equal texts are dropped."""
    kept = exact_groups(docs).where("kept").select(ROW_ID)
    return whole_rows(docs).join(kept, ROW_ID, "left_semi").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents of a folder by equal text."""
    return exact_groups(table(spark, data_dir, "documents"))
