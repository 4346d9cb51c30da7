"""Extract the main text of web pages using per-host consensus on the container path.

Scoring a page in isolation is unreliable: a long unmarked comment thread can outscore a short article. Since a site's
pages share a template, each page scores its containers and votes for the path of the best one. Spark counts the votes
by host, and each page is then re-extracted from the winning path. Pages are parsed only once; the second pass slices
the parsed blocks.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from milewright.llm.batches import slice_by_bytes
from milewright.llm.documents import text_or_empty
from milewright.llm.page_outline import parse_outline
from milewright.operators.joins import lookup_join
from milewright.sources.scratch import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
_BLOCK_RANGE_TYPE = pa.struct({"first": pa.int32(), "length": pa.int32()})
_OUTLINE_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "best_path": pa.int64(),
        "runs": pa.map_(pa.int64(), _BLOCK_RANGE_TYPE),
    }
)
_SLICE_BYTES = 2**22


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (blocks joined by newlines) and ``n_chars`` for each row.

    ``by_consensus`` is false when a page falls back to its own best container because it has no host or contains none
    of its host's consensus paths. Pages without main text get an empty string. Duplicate rows each cast a vote.
    """
    outlines = materialize(
        parse_page_outlines(pages).withColumn("row", monotonically_increasing_id())
    )
    paths = outlines.select("row", "host", explode(map_keys("runs")).alias("path"))
    ranked_paths = lookup_join(
        paths, find_consensus_paths(outlines), ["host", "path"], "inner"
    )
    with_consensus = lookup_join(
        outlines,
        ranked_paths.groupBy("row").agg(F.max("rank")["path"].alias("winner")),
        ["row"],
    )
    consensus_path = col("winner")
    block_range = try_element_at("runs", coalesce(consensus_path, col("best_path")))
    selected = with_consensus.select(
        "page_id",
        "url",
        "blocks",
        block_range.alias("run"),
        consensus_path.isNotNull().alias("by_consensus"),
    )
    text = coalesce(
        array_join(F.slice("blocks", col("run.first") + 1, col("run.length")), "\n"),
        lit(""),
    )
    return selected.withColumn("text", text).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page and return its ``page_id``, ``url``, ``host`` and ``Outline`` fields."""

    @arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def parse_outline_udf(htmls: pa.Array) -> pa.Array:
        chunks = (
            htmls[row_slice].to_pylist()
            for row_slice in slice_by_bytes(htmls, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.array([tuple(parse_outline(html)) for html in chunk], _OUTLINE_TYPE)
                for chunk in chunks
            ]
        )

    parsed = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        parse_outline_udf(text_or_empty("html")).alias("outline"),
    )
    return parsed.select("page_id", "url", "host", "outline.*")


def find_consensus_paths(outlines: DataFrame) -> DataFrame:
    """Return each ``host`` and ``path`` where the path scores best on over a third of the host's pages that have it.

    A path also needs at least two votes. A host with several templates therefore gets a consensus path for each,
    however small its share of the pages. ``rank`` prefers paths with a majority, then those with the most votes.
    """
    eligible_pages = outlines.where(
        col("host").isNotNull() & col("best_path").isNotNull()
    )
    vote_counts = (
        eligible_pages.select(
            "host", "best_path", explode(map_keys("runs")).alias("path")
        )
        .groupBy("host", "path")
        .agg(
            count_if(col("path") == col("best_path")).alias("votes"),
            count("*").alias("pages"),
        )
        .where((3 * col("votes") > col("pages")) & (col("votes") > 1))
    )
    rank = struct((2 * col("votes") > col("pages")).alias("majority"), "votes", "path")
    return vote_counts.select("host", "path", rank.alias("rank"))


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))
