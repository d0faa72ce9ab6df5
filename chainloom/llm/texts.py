"""Helpers for word splitting, shingling and document join keys.

A word is a run of characters other than ASCII whitespace, matching `bytes.split` on UTF-8.
Null text is treated as empty throughout the package.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice, repeat
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chainloom.functions import ColumnOrName, as_column

Word = TypeVar("Word")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Same seed as Spark's xxhash64, so hashes computed in Python tasks and in SQL match.
_HASH_SEED = 42


def utf8(text: ColumnOrName = "text") -> Column:
    """Return the text as UTF-8 bytes, or empty bytes for null."""
    return F.coalesce(as_column(text), F.lit("")).cast("binary")


def word_count(text: ColumnOrName = "text") -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.regexp_count(
        F.coalesce(as_column(text), F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")


def identity() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same id.

    The key sorts by `doc_id`, with nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def iter_shingles(words: Sequence[Word], length: int) -> Iterator[tuple[Word, ...]]:
    """Iterate over all shingles of `length` consecutive words, including duplicates."""
    return zip(*(islice(words, offset, None) for offset in range(length)))


def hash_shingles(words: Sequence[bytes], length: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each shingle, with its words joined by a space."""
    shingles = map(b" ".join, iter_shingles(words, length))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
