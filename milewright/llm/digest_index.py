"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each incoming batch is reduced to its distinct digests and
sort-merge joined to the index bucket by bucket, so finding new texts shuffles neither the index nor the texts.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from milewright.llm.documents import (
    ascii_lower,
    document_key,
    select_documents,
    text_or_empty,
)
from milewright.llm.groups import join_groups
from milewright.session import default_settings, get_shuffle_partitions
from milewright.sources import filesystem
from milewright.sources.scratch import materialize, resolve_output_folder

_LAYOUT_PREFIX = "buckets-"
# Force a bucketed scan of the index, and skip the sort as long as each bucket has at most one file.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class DigestIndex:
    """A persistent mapping from the SHA-256 of every text seen so far to its canonical document id.

    Reopen the same ``folder`` from any session to resume. Concurrent writers are not supported. ``buckets`` applies
    only to a new index and defaults to the number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder, "digest_index")
        layouts = [
            name
            for name in filesystem.names_in(spark, self.folder)
            if name.startswith(_LAYOUT_PREFIX)
        ]
        self.buckets = (
            int(layouts[0].removeprefix(_LAYOUT_PREFIX))
            if layouts
            else buckets or get_shuffle_partitions(spark)
        )
        location = f"{self.folder}/{_LAYOUT_PREFIX}{self.buckets}"
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        filesystem.touch(spark, f"{location}/_CREATED")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :location",
            {"location": location},
        )

    def read(self) -> DataFrame:
        """Return the stored ``digest`` and ``keep_id`` pairs."""
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and flag which of its rows to keep.

        Texts are duplicates if they are identical after ASCII lowercasing. An indexed text keeps its canonical
        document; among new duplicates, the largest ``doc_id`` is kept, with null ids ranked lowest. If rows tie, only
        one is ``kept``. This is idempotent: retrying a batch, e.g. after a crash, stores nothing twice and gives the
        same result.

        Returns ``document``, ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the batch with that text),
        ``kept`` and ``text_sha256`` for every row.
        """
        digest = unhex(sha2(ascii_lower(text_or_empty()), 256))
        entry = struct(document_key(), monotonically_increasing_id().alias("row"))
        rows = materialize(docs.select(digest.alias("digest"), entry.alias("entry")))
        digest_groups = materialize(
            rows.groupBy("digest").agg(
                F.max("entry").alias("last"), count("*").alias("group_size")
            )
        )
        keep_id = when(col("indexed"), col("keep_id")).otherwise(
            col("last.document.doc_id")
        )
        with default_settings(self.spark, _BUCKETED_SCAN_CONF):
            canonical_ids = materialize(
                self._merge(digest_groups, "left").withColumn("keep_id", keep_id)
            )
            self.unseen(
                digest_groups.select("digest", "last.document.doc_id")
            ).write.insertInto(self._table)
        is_kept = (col("entry.row") == col("last.row")) & col(
            "entry.document.doc_id"
        ).eqNullSafe(col("keep_id"))
        return join_groups(rows, canonical_ids, "digest", "group_size").select(
            "entry.document",
            "entry.document.doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return its deduplicated rows, preserving all columns."""
        return select_documents(docs, self.add(docs).where("kept"))

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Return a copy of the index in a new folder, compacted to one sorted file per bucket.

        Every batch adds a file to each bucket, and buckets grow with the corpus, so switch to a compacted copy
        periodically. ``buckets`` defaults to the current bucket count. This index is left unchanged.
        """
        if filesystem.exists(self.spark, str(folder)):
            raise FileExistsError(f"{folder} exists already.")
        new_index = DigestIndex(self.spark, folder, buckets or self.buckets)
        with default_settings(self.spark, _BUCKETED_SCAN_CONF):
            self.read().repartition(new_index.buckets, "digest").write.insertInto(
                new_index._table
            )
        return new_index

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        index = self.read().withColumn("indexed", lit(True))
        return digests.repartition(self.buckets, "digest").join(
            index.hint("merge"), "digest", how
        )
