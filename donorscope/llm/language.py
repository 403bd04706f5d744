"""Language identification by compression.

Each language has a dictionary of raw text. A text is compressed with every
dictionary; it is most likely written in the language whose dictionary makes it
smallest. Texts are compressed in blocks, so that all of a long text is held
against the dictionaries and not against its own beginning.
"""

from __future__ import annotations

import random
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import fold, sample_per_label
from .storage import table

UNKNOWN = "und"
DOCUMENTS_PER_LANGUAGE = 150
DICTIONARY_BYTES = 65_536
PIECE_BYTES = 512
BLOCK_BYTES = 4_096
LEVEL = 6
#: A text is rejected when the second best language needs less than this share more.
NARROW = 0.002
FOLDS, HELD_OUT = 4, 2


def build_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Build a dictionary for each label from at most DOCUMENTS_PER_LANGUAGE texts.

    Pieces of these texts are mixed, and the first DICTIONARY_BYTES of them are kept.

    ``labelled`` has doc_id, text and label; rows with a null are left out.
    """
    texts: dict[str, list[str]] = {}
    for row in (sample_per_label(labelled.where("text is not null"), DOCUMENTS_PER_LANGUAGE)
                .orderBy("doc_id", "text").toLocalIterator()):
        texts.setdefault(row.label, []).append(row.text)
    dictionaries = {}
    for label in sorted(texts):
        pieces = [data[i:i + PIECE_BYTES] for text in texts[label]
                  for data in [text.lower().encode()] for i in range(0, len(data), PIECE_BYTES)]
        random.Random(0).shuffle(pieces)
        dictionaries[label] = b"\n".join(pieces)[:DICTIONARY_BYTES]
    return {label: data for label, data in dictionaries.items() if data}


@lru_cache(maxsize=8)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for label, data in dictionaries:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK_BYTES, dict_size=len(data), format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=parameters)
        found.append((label, zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)))
    return found


def guess(text: str | None, languages: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float, bool]:
    """The language of a text, by how much the second best is worse, and whether to reject it."""
    if not languages or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    data = text.lower().encode()
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(tool.compress(block)) for block in blocks), label) for label, tool in languages)
    margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], margin, margin < NARROW


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of lang_pred, score and rejected for each text.

    A text that is null or has no letter is ``und`` and rejected. The score is the
    share by which the second best language needs more bytes.
    """
    content = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        tools = compressors(content)
        return pd.DataFrame([guess(x, tools) for x in texts], columns=["lang_pred", "score", "rejected"])

    return identify(text)


def learn_from(docs: DataFrame) -> dict[str, bytes]:
    """Dictionaries from the documents (doc_id, text, lang) outside the held-out fold."""
    return build_dictionaries(docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
                              .select("doc_id", "text", F.col("lang").alias("label")))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear; the others are rejected."""
    verdict = language_of(F.col("text"), learn_from(docs))
    return docs.where(~verdict["rejected"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document of a folder."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return (docs.withColumn("found", language_of(F.col("text"), learn_from(docs)))
            .select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "found.*"))
