"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.batches import make_row_udf
from chainloom.llm.grid_join import find_hamming_edges
from chainloom.llm.texts import identity, hash_shingles, utf8
from chainloom.network.clusters import connected_components
from chainloom.operators.joins import lookup_join, sparse_lookup_join
from chainloom.workspace import keeps_only_its_result, stage

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_HASH_BATCH_SIZE = 1 << 14


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text`: a bit is 1 if it is set in over half of the shingle hashes.

    ASCII letters are lowercased. A text shorter than `shingle_words` forms a single shingle, and
    a text with no words hashes to 0.
    """
    return make_row_udf(partial(_simhash, shingle_words), "long")(utf8())


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the component's lowest id).

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and
    empty texts have fingerprint 0 and are connected like any other. Duplicate rows are all
    returned. Rows with a null id are connected too, but never supply the `component_id`, which is
    null only if no member has an id. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    representative = F.coalesce("first", "identity")
    return members.select(
        "identity.doc_id", "fingerprint", representative["doc_id"].alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the lowest `doc_id`, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Only the texts of documents that
    have a duplicate are shuffled.
    """
    members = _assign_components(docs, shingle_words, max_distance).filter(
        F.col("first").isNotNull()
    )
    keep_flags = members.select(
        "identity", (F.col("identity") == F.col("first")).alias("stays")
    )
    rows = docs.select(identity().alias("identity"), F.struct("*").alias("row"))
    flagged = sparse_lookup_join(rows, stage(keep_flags.distinct()), ["identity"])
    representatives = flagged.filter("stays").dropDuplicates(["identity"])
    return (
        flagged.filter(F.col("stays").isNull())
        .unionByName(representatives)
        .select("row.*")
    )


@keeps_only_its_result
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and component's `first` (null for singletons)."""
    fingerprints = stage(
        docs.select(
            identity().alias("identity"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate identical fingerprints before any pairwise comparison.
    distinct_fingerprints = stage(
        fingerprints.rows.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    groups = components.select(F.col("address").alias("fingerprint"), "group")
    duplicates = stage(
        distinct_fingerprints.rows.join(groups, "fingerprint", "left")
        .filter((F.col("copies") > 1) | F.col("group").isNotNull())
        .select(
            "fingerprint", "first", F.coalesce("group", "fingerprint").alias("group")
        )
    )
    representatives = duplicates.narrowed(
        duplicates.rows.groupBy("group").agg(F.min("first").alias("first"))
    )
    resolved = lookup_join(
        duplicates.rows.drop("first"), representatives, ["group"]
    ).drop("group")
    return lookup_join(
        fingerprints.rows, duplicates.narrowed(resolved), ["fingerprint"]
    )


def _simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    hashes = hash_shingles(words, min(shingle_words, len(words)))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _HASH_BATCH_SIZE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )
