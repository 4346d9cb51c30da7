"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so fixed-length signatures do not
overlap. Instead, an item's smallest shingle hashes are looked up in a sketch that grows with the document: all of its
hashes up to an upper bound (Broder, 1997; Koslicki and Zabeti, 2019). As in LSH Ensemble (Zhu et al., 2016), sets are
partitioned by size and each partition is tuned to its bounds. Signatures have more hashes than a matching document can
be missing, and each document is sketched up to the hash bound of every partition it is long enough to match, so there
are no false negatives. Candidate pairs are then verified against the actual shingles.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from milewright.llm.documents import document_key, text_or_empty
from milewright.operators.joins import lookup_join, narrow_to
from milewright.sources.scratch import materialize

_LETTER = r"\p{L}\p{N}\p{M}"
# Scripts without spaces between words: those of South-East Asia, then kana, Bopomofo, Han and Yi.
_UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{19DF}\x{1A20}-\x{1AAF}\x{1B00}-\x{1B7F}"
    r"\x{A980}-\x{A9FF}\x{AA60}-\x{AADF}"
    r"\x{3000}-\x{312F}\x{31A0}-\x{A4CF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{1AFF0}-\x{1B16F}\x{20000}-\x{3FFFF}"
)
_WORD = rf"[a-z0-9[{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_LETTER}]\p{{M}}*"
# Each hash beyond the allowed misses requires one more hit from a candidate, which filters out chance matches.
_EXTRA_MINHASHES = 3
# Shingles shared by more items than this are template text. Signatures use them last to avoid matching whole groups.
_TEMPLATE_ITEMS = 8


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the document-item pairs where the document has at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so matching ignores
    punctuation and case; in scripts without spaces, each character is a word. An item shorter than one shingle matches
    wherever all of its words appear consecutively, and an item with no words never matches. Duplicate rows in either
    table are counted once.

    Returns ``document``, ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    item_shingles = materialize(
        _build_item_shingles(benchmark, shingle_words, threshold)
    )
    lengths = [
        length
        for (length,) in item_shingles.select(F.size("shingle")).distinct().collect()
    ] or [shingle_words]
    texts = docs.select(document_key(), "text")
    candidates = materialize(
        _find_candidate_pairs(
            texts, materialize(_build_signatures(item_shingles, threshold)), lengths
        )
    )

    candidate_docs = lookup_join(
        texts, candidates.select("document").distinct(), ["document"], "left_semi"
    )
    doc_shingles = candidate_docs.select("document", _tokenize()).select(
        "document", explode(_build_shingles(lengths))
    )
    matched_shingles = narrow_to(
        doc_shingles.toDF("document", "shingle"), item_shingles, ["shingle"]
    )
    overlap_counts = (
        lookup_join(candidates, item_shingles, ["item"], "inner")
        .join(matched_shingles, ["document", "shingle"], "left_semi")
        .groupBy("document", "item")
        .agg(count("*").alias("shared_shingles"))
    )
    return overlap_counts.where(col("shared_shingles") >= col("item.needed")).select(
        "document",
        "document.doc_id",
        "item.item_id",
        "shared_shingles",
        col("item.size").alias("item_shingles"),
        (col("shared_shingles") / col("item.size")).alias("containment"),
    )


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the maximum ``containment`` for each row."""
    matches = find_benchmark_matches(docs, benchmark, shingle_words, threshold).groupBy(
        "document"
    )
    matches = matches.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return lookup_join(docs.select(document_key()), matches, ["document"]).select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("containment").alias("containment"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, shingle_words, threshold)
        .select("document")
        .distinct()
    )
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return lookup_join(keyed_docs, contaminated_keys, ["document"], "left_anti").select(
        "row.*"
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0).alias("words")


def _build_shingles(
    lengths: list[int], transform_fn: Callable[[Column], Column] = lambda words: words
) -> Column:
    """Build the shingles of ``words`` for each length, applying ``transform_fn`` to each shingle's word array."""

    def build_for_length(length: int) -> Column:
        starts = sequence(lit(1), greatest(F.size("words") - length + 1, lit(1)))
        return transform(
            starts, lambda start: transform_fn(F.slice("words", start, length))
        )

    return reduce(concat, map(build_for_length, lengths))


def _build_item_shingles(
    benchmark: DataFrame, length: int, threshold: float
) -> DataFrame:
    """Return one row per distinct ``item`` and ``shingle``. A match requires ``item.needed`` of these shingles."""
    distinct_items = benchmark.select("item_id", "text").distinct()
    tokenized = distinct_items.select(
        "item_id", xxhash64("text").alias("hash"), _tokenize()
    )
    shingled = tokenized.where(F.size("words") > 0).withColumn(
        "shingles", array_distinct(_build_shingles([length]))
    )
    size = F.size("shingles").cast("long")
    item = struct(
        "item_id",
        "hash",
        size.alias("size"),
        ceil(F.round(size * threshold, 9)).alias("needed"),
    )
    return shingled.select(item.alias("item"), "shingles").select(
        "item", explode_outer("shingles").alias("shingle")
    )


def _get_partition_bound() -> Column:
    """Round an item's size up to a power of two, which identifies its size partition."""
    return F.pow(2, ceil(log2("item.size")))


def _build_signatures(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item and ``minhash``, with ``least_hits``, the minimum hit count for a matching document."""
    hashes = item_shingles.select("item", xxhash64("shingle").alias("minhash"))
    template_hashes = (
        hashes.groupBy("minhash").count().where(col("count") > _TEMPLATE_ITEMS)
    )
    slot = row_number().over(Window.partitionBy("item").orderBy("count", "minhash"))
    signature_length = least(
        ceil(_get_partition_bound() * (1 - threshold)) + _EXTRA_MINHASHES,
        col("item.size"),
    )
    min_hits = signature_length - (col("item.size") - col("item.needed"))
    ranked = lookup_join(hashes, template_hashes, ["minhash"]).withColumn("slot", slot)
    return ranked.where(col("slot") <= signature_length).select(
        "item", "slot", "minhash", min_hits.alias("least_hits")
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return ``document`` and ``item`` pairs with enough hits. If ``signatures`` is small, only hits are shuffled."""
    partitions = (
        signatures.groupBy(_get_partition_bound())
        .agg(F.min("item.needed"), F.max("minhash"))
        .collect()
    )
    hash_bounds = [
        when(F.size("words") >= min_words, max_hash)
        for _, min_words, max_hash in partitions
    ]
    tokenized = texts.select("document", _tokenize()).withColumn(
        "ceiling", reduce(greatest, hash_bounds, lit(-(2**63)))
    )
    hashes = tokenized.select(
        "document",
        "ceiling",
        explode(_build_shingles(lengths, xxhash64)).alias("minhash"),
    )
    sketches = hashes.where(col("minhash") <= col("ceiling")).drop("ceiling")
    hits = lookup_join(sketches, signatures, ["minhash"], "inner").groupBy(
        "document", "item", "least_hits"
    )
    hit_counts = hits.agg(count_distinct("slot").alias("hits"))
    return hit_counts.where(col("hits") >= col("least_hits")).select("document", "item")
