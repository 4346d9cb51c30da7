"""Deduplicate passages using sliding sentence spans, as in the C4 corpus (Raffel et al., 2020).

Spans start and end at every sentence boundary. Only span hashes are shuffled to find each span's first occurrence,
and every sentence covered by a later occurrence is removed.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    when,
)

from milewright.llm.documents import document_key, text_or_empty
from milewright.llm.groups import join_groups
from milewright.sources.scratch import materialize

_SENTENCE_TERMINATORS = ".!?…。！？"
# Matches a newline, a full-width terminator, or a terminator and optional closing quotes followed by whitespace.
# Any trailing whitespace is included in the match.
_SENTENCE_END = re.compile(
    r"""[.!?…\n。！？](?:(?<=[\n。！？])|["')\]”’»]*(?=\s))\s*"""
)
_CLAUSE_END = re.compile(r"[,;:|，；](?:(?<=[，；])|(?=\s))\s*")
_SPACED_WORD = re.compile(r"\s*\S+\s*")


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for splitting text into spans.

    A span must reach both the ``sentences`` and ``words`` minimums, or ``long_words`` words in fewer sentences. The
    word minimum excludes runs of very short sentences, which repeat by chance. In text with few spaces, ten characters
    count as one word.

    A duplicate passage may start and end mid-sentence, so sentences longer than ``sentence_words`` are split into
    clauses, and clauses that are still too long are split at content-defined boundaries. Two copies are then split
    identically except for up to ``sentence_words`` words at either end, and always share a span if they have at least
    ``certain_words`` words.
    """

    sentences: int = 3
    words: int = 15
    long_words: int = 20
    sentence_words: int = 15

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("All numbers of sentences and words must be at least 1.")

    @property
    def certain_words(self) -> int:
        """The minimum word count at which a duplicate passage is always detected, regardless of line wrapping."""
        return self.long_words + 2 * self.sentence_words

    def read(self, text: str) -> tuple[list[str], Iterator[tuple[int, range]]]:
        """Return the text's segments and an ordered iterator of (span hash, segment index range) pairs.

        A newline without a sentence terminator may end a heading or just wrap a sentence. Text containing one is
        segmented both ways, and the result is the union of the boundaries and spans from both.
        """
        line_segments = self.split(text)
        if all(
            line.rstrip()[-1:] in _SENTENCE_TERMINATORS
            for line in text.rstrip().split("\n")[:-1]
        ):
            return line_segments, self.spans(line_segments)
        segmentations = [line_segments, self.split(text.replace("\n", " "))]
        offsets = [[0, *accumulate(map(len, sentences))] for sentences in segmentations]
        boundaries = sorted(set().union(*offsets))
        all_spans = {
            (
                bisect_left(boundaries, starts[indices.start]),
                bisect_left(boundaries, starts[indices.stop]),
                span_hash,
            )
            for sentences, starts in zip(segmentations, offsets)
            for span_hash, indices in self.spans(sentences)
        }
        segments = [text[start:end] for start, end in pairwise(boundaries)]
        return segments, (
            (span_hash, range(start, end))
            for start, end, span_hash in sorted(all_spans)
        )

    def split(self, text: str) -> list[str]:
        """Split text into sentences, subdividing long ones. Trailing whitespace is kept, so the split is lossless."""
        segments = []
        for sentence in _split_after(_SENTENCE_END, text):
            if (
                _estimate_word_count(_normalize_sentence(sentence))
                <= self.sentence_words
            ):
                segments.append(sentence)
            else:
                for clause in _split_after(_CLAUSE_END, sentence):
                    segments += _winnow(clause, self.sentence_words)
        return segments

    def spans(self, sentences: list[str]) -> Iterator[tuple[int, range]]:
        """Yield the hash and index range of the shortest spans that start or end at each sentence.

        Hashes ignore case and spacing. These spans cover every longer span, so longer ones need no hash.
        """
        normalized = list(map(_normalize_sentence, sentences))
        word_offsets = [0, *accumulate(map(_estimate_word_count, normalized))]
        min_ends = [
            min(
                bisect_left(word_offsets, offset + self.words, start + self.sentences),
                bisect_left(word_offsets, offset + self.long_words, start),
            )
            for start, offset in enumerate(word_offsets)
        ]
        for start, (min_end, next_min_end) in enumerate(pairwise(min_ends)):
            if min_end > len(normalized):
                return
            for end in range(min_end, max(min_end + 1, next_min_end)):
                yield xxhash.xxh3_64_intdigest(
                    " ".join(normalized[start:end]).encode()
                ) - 2**63, range(start, end)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_sentences`` and ``removed_chars`` for every row.

    Each span's earliest occurrence in the document with the lowest id is kept, with null ids ordered last. Rows that
    share an id are not deduplicated against each other. Retained text keeps its original form, null text stays null,
    and text shorter than one span is never modified.
    """

    @arrow_udf("array<struct<span long, occurrences long>>")
    def count_spans_udf(texts: pa.Array) -> pa.Array:
        hash_lists = (
            [span_hash for span_hash, _ in rule.read(text.as_py())[1]] for text in texts
        )
        spans, counts = zip(
            *(
                np.unique(np.array(hashes, np.int64), return_counts=True)
                for hashes in hash_lists
            )
        )
        structs = pa.StructArray.from_arrays(
            [np.concatenate(spans), np.concatenate(counts)], ["span", "occurrences"]
        )
        return pa.ListArray.from_arrays([0, *accumulate(map(len, spans))], structs)

    @arrow_udf("text string, removed_sentences long")
    def remove_spans_udf(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), seen.as_py()) for text, seen in zip(texts, duplicate_hashes)
        )
        results = (
            text and _remove_seen_spans(text, set(seen), rule) for text, seen in pairs
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed_sentences": pa.int64()})
        )

    hashed_docs = materialize(
        docs.select(document_key(), count_spans_udf(text_or_empty()).alias("spans"))
    )
    spans = hashed_docs.select("document", inline("spans"))
    span_stats = spans.groupBy("span").agg(
        F.min("document.doc_id").alias("first_id"), F.sum("occurrences").alias("size")
    )
    duplicate_spans = join_groups(
        spans, materialize(span_stats.where(col("size") > 1)), "span", "size"
    )
    seen_in_earlier_doc = ~col("document.doc_id").eqNullSafe(col("first_id"))
    removals = duplicate_spans.where(
        seen_in_earlier_doc | (col("occurrences") > 1)
    ).groupBy("document")
    removals = materialize(
        removals.agg(
            collect_set(when(seen_in_earlier_doc, col("span"))).alias("repeats")
        )
    )

    texts = docs.select(document_key(), "text").join(removals, "document", "left")
    result = remove_spans_udf(when(col("repeats").isNotNull(), col("text")), "repeats")
    deduped_text = coalesce(result["text"], col("text"))
    return texts.select(
        "document.doc_id",
        deduped_text.alias("text"),
        coalesce(result["removed_sentences"], lit(0)).alias("removed_sentences"),
        coalesce(length("text") - length(deduped_text), lit(0))
        .cast("long")
        .alias("removed_chars"),
    )


def _split_after(delimiter: re.Pattern, text: str) -> list[str]:
    segments, start = [], 0
    for match in delimiter.finditer(text, len(text) - len(text.lstrip())):
        segments.append(text[start : match.end()])
        start = match.end()
    return [*segments, text[start:]] if start < len(text) else segments


def _winnow(clause: str, window: int) -> list[str]:
    """Split a clause into segments of at most ``window`` words by winnowing (Schleimer et al., 2003).

    A boundary is placed after the lexicographically largest word in each sliding window.
    """
    if len(words := clause.lower().split()) <= window:
        return [clause]
    ends = {
        words.index(max(words[start : start + window]), start) + 1
        for start in range(len(words) - window)
    }
    raw_words = _SPACED_WORD.findall(clause)
    return [
        "".join(raw_words[start:end])
        for start, end in pairwise([0, *sorted(ends), len(words)])
    ]


def _normalize_sentence(sentence: str) -> str:
    return " ".join(sentence.lower().split())


def _estimate_word_count(plain: str) -> int:
    return max(plain.count(" ") + 1, len(plain) // 10)


def _remove_seen_spans(text: str, seen: set[int], rule: SpanRule) -> tuple[str, int]:
    """Remove spans that are in ``seen`` or occur earlier in the text. Return the text and the removed sentence count."""
    (sentences, spans), removed_indices = rule.read(text), set()
    for span_hash, indices in spans:
        if span_hash in seen:
            removed_indices.update(indices)
        seen.add(span_hash)
    retained: list[str] = []
    for index, sentence in enumerate(sentences):
        if index not in removed_indices:
            retained.append(sentence)
        elif retained and "\n" in sentence and "\n" not in retained[-1]:
            retained[-1] = retained[-1].rstrip() + "\n"
    deduped_text = "".join(retained)
    return (
        deduped_text.rstrip() if len(sentences) - 1 in removed_indices else deduped_text
    ), len(removed_indices)
