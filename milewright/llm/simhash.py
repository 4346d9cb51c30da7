"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and covering LSH (Pagh, 2016).

For a Hamming radius r there are 2^(r+1) - 1 bit masks, built so that any set of r bits is excluded by at least one
mask. Two fingerprints within the radius therefore collide under some mask, and the search has no false negatives.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from milewright.llm.documents import document_key, select_documents, text_or_empty
from milewright.llm.groups import join_groups
from milewright.operators.graphs import connected_components
from milewright.session import get_task_rows
from milewright.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_LARGE_BUCKET_THRESHOLD = 2000


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns for every row ``document``, ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum id),
    ``component_size`` (its row count) and ``representative`` (true for the document with that id, with ties broken by
    text hash). Null ids are ordered last. Fingerprints are deduplicated before the search.
    """
    hashed_docs = materialize(
        docs.select(
            document_key(),
            compute_simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("document.doc_id").isNull(), "document")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    node_components = connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    )
    labels = node_components.select(col("node").alias("fingerprint"), "component")
    labelled = fingerprints.join(labels, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first")["document"].alias("leader"),
        F.sum("rows").alias("component_size"),
        count("*").alias("members"),
    )
    with_stats = join_groups(
        labelled.drop("first"), materialize(component_stats), "component", "members"
    )
    return join_groups(
        hashed_docs,
        materialize(with_stats.drop("component", "members")),
        "fingerprint",
        "rows",
    ).select(
        "document",
        "document.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "component_size",
        (col("document") == col("leader")).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one representative row, with all its columns, from each group of near duplicates."""
    return select_documents(
        docs,
        group_near_duplicates(docs, shingle_words, max_distance).where(
            "representative"
        ),
    )


def compute_simhash(text: Column, shingle_words: int) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half the XXH64 hashes of the word shingles, duplicates included.

    Text is split on ASCII whitespace and only A to Z are lowercased. Text shorter than a shingle is treated as one
    shingle, and text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_majority_bits(text.as_py().lower().split(), shingle_words)
            for text in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash_udf(text.cast("binary"))


def build_covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Build signed 64-bit masks that all include ``fixed``, such that some mask excludes any ``radius`` other bits.

    Each free bit is assigned a non-zero vector over GF(2) of length ``radius + 1``, and is set in the mask of every
    vector with which its dot product is 1. For any ``radius`` vectors, some non-zero vector is orthogonal to them all.
    """
    vectors = random.Random(_SEED).sample(
        range(1, 2 ** (radius + 1)), 2 ** (radius + 1) - 1
    )
    bit_values = [-(2**63), *(2**position for position in range(63))]
    bit_vectors = list(
        zip((bit for bit in bit_values if not bit & fixed), cycle(vectors))
    )
    return [
        fixed
        | sum(
            bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``src``, ``dst`` edges that give the same connected components as linking all pairs within ``radius``.

    ``fingerprints`` must be distinct and materialized. Tasks compare fingerprints within each bucket and emit a
    spanning forest rather than every matching pair.
    """
    buckets = (
        _assign_buckets(fingerprints, radius)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_iter_spanning_forests, radius=radius), "src long, dst long"
    ).distinct()


def _compute_majority_bits(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign fingerprints to LSH buckets, returning a ``bucket``, ``fingerprint`` row for each assignment.

    Fingerprints in an oversized bucket differ only in the half of the bits that its mask excludes, so the bucket is
    split by a second covering family over those bits. That leaves about 16 free bits, which bounds the bucket size.
    """
    spark = fingerprints.sparkSession
    masks = build_covering_masks(radius)

    def compute_bucket(mask_col: str) -> Column:
        return xxhash64(mask_col, col("fingerprint").bitwiseAND(col(mask_col))).alias(
            "bucket"
        )

    bucketed = fingerprints.withColumn("mask", explode(lit(masks).cast("array<long>")))
    bucketed = bucketed.select(compute_bucket("mask"), "fingerprint", "mask")
    sizes = bucketed.groupBy("bucket").agg(count("*").alias("members"))
    large_buckets = materialize(
        sizes.where(col("members") > min(_LARGE_BUCKET_THRESHOLD, get_task_rows(spark)))
    )
    if large_buckets.isEmpty():
        return bucketed.drop("mask")
    mask_pairs = [
        (mask, refined_mask)
        for mask in masks
        for refined_mask in build_covering_masks(radius, fixed=mask)
    ]
    refined_masks = spark.createDataFrame(
        pa.table(list(zip(*mask_pairs)), ["mask", "finer"])
    )
    with_sizes = join_groups(bucketed, large_buckets, "bucket", "members", "left")
    large_bucket_rows = with_sizes.where(col("members").isNotNull()).join(
        broadcast(refined_masks), "mask"
    )
    small_bucket_rows = with_sizes.where(col("members").isNull())
    return small_bucket_rows.select("bucket", "fingerprint").union(
        large_bucket_rows.select(compute_bucket("finer"), "fingerprint")
    )


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests from (bucket, fingerprint) rows sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            pending, [np.searchsorted(pending[0], pending[0, -1])]
        )
        yield _build_spanning_forest(*complete, radius)
    yield _build_spanning_forest(*pending, radius)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to its component's minimum, using union-find on same-bucket pairs within ``radius``."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    bits = fingerprints.astype(np.uint64)
    remaining_in_bucket = (
        np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
    )
    rows = np.arange(len(buckets))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        while not np.array_equal(
            left := root[node_ids[matches]], right := root[node_ids[matches + offset]]
        ):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"src": nodes[children], "dst": nodes[root[children]]})
