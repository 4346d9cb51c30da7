"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest context it was observed
in, after escaping from every longer one (method C, with exclusions). The model is static after training, so a text's
code length is a sum over its byte n-grams. The predicted language is the one with the shortest code length.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, greatest, lit, octet_length

from milewright.llm.batches import slice_by_bytes, find_key_positions
from milewright.llm.documents import hash_to_uniform, text_or_empty
from milewright.llm.groups import compute_budget_cutoffs
from milewright.operators.joins import lookup_join
from milewright.sources.scratch import materialize

UNDETERMINED = "und"

# Padding byte that never occurs in UTF-8. It fills the context at the start of a text and is not encoded itself.
_START_BYTE = 0xFF
_SPACE = ord(" ")
# Map digits and ASCII punctuation to spaces, since they reflect the source more than the language.
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_WINDOW_BYTES = 2**21


class _ContextLevel(NamedTuple):
    """N-gram code lengths and context escape costs, in bits, for a single context length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language. Each n-gram packs a context and the next byte into a big-endian integer."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def grow(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> "ContextTree":
        """Build the tree from the highest-order n-gram counts, deriving lower orders from their suffixes.

        After an escape, bytes observed in the context are excluded from the next shorter context. The bits saved
        depend only on the context escaped from, so they are subtracted from its escape cost.
        """
        levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                _get_suffix(ngrams, length + 1), return_inverse=True
            )
            frequency = np.bincount(ngram_idx, counts)
            contexts, context_idx = np.unique(level_ngrams >> 8, return_inverse=True)
            escape_counts = np.bincount(context_idx)
            totals = np.bincount(context_idx, frequency) + escape_counts
            if levels:
                lower_order_bits = levels[-1].gram_bits[
                    find_key_positions(
                        levels[-1].grams, _get_suffix(level_ngrams, length)
                    )
                ]
                excluded_prob = np.bincount(context_idx, np.exp2(-lower_order_bits))
            else:
                excluded_prob = escape_counts / 256
            escape_bits = np.log2(totals / escape_counts * (1 - excluded_prob))
            levels.append(
                _ContextLevel(
                    level_ngrams,
                    np.log2(totals[context_idx] / frequency),
                    contexts,
                    escape_bits,
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _get_suffix(ngrams[pending], length + 1)
            ngram_idx = find_key_positions(level.grams, suffixes)
            bits[pending[ngram_idx >= 0]] += level.gram_bits[ngram_idx[ngram_idx >= 0]]
            pending = pending[ngram_idx < 0]
            context_idx = find_key_positions(
                level.contexts, suffixes[ngram_idx < 0] >> 8
            )
            bits[pending[context_idx >= 0]] += level.escape_bits[
                context_idx[context_idx >= 0]
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language. Create one with ``LanguageIdentifier.train``."""

    trees: Mapping[str, ContextTree]
    order: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, sample_bytes: int = 2**24
    ) -> "LanguageIdentifier":
        """Train on documents that have a non-null ``lang`` and contain at least one letter.

        ``sample_bytes`` is split evenly across languages. Each budget is filled by randomly sampling whole texts, at
        least one per language. A sampled byte adds at most one node per tree level, which bounds the size of the model
        sent to tasks.
        """
        if not 0 <= order <= 6:
            raise ValueError(
                "The order must be between 0 and 6, so that a gram fits in 64 bits."
            )
        partial_counts = _sample_documents(docs, sample_bytes).mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, count long"
        )
        counts = (
            partial_counts.groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        trees = {}
        for language in sorted(pc.unique(counts["lang"]).to_pylist()):
            lang_counts = counts.filter(pc.equal(counts["lang"], language))
            trees[language] = ContextTree.grow(
                lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
            )
        return cls(trees, order)

    def predict(self, text: Column) -> Column:
        """Return a struct with the predicted language ``lang_pred``, its ``score`` and its ``bits_per_byte``.

        The score is the posterior probability over all trained languages plus a uniform baseline of 8 bits per byte,
        so it is near 0 for an unseen script. Ties go to the first language in code point order. Texts without letters
        get ``und`` with score 0, as do all texts if the model has no trained languages.
        """
        trees, order = self.trees, self.order

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def identify(texts: pa.Array) -> pa.Array:
            slices = slice_by_bytes(texts, _WINDOW_BYTES)
            return pa.concat_arrays(
                [_predict_languages(texts[rows], trees, order) for rows in slices]
            )

        return identify(coalesce(text, lit("")))

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows whose predicted language is in ``languages`` (default: any) and scores above ``min_score``.

        All columns are preserved. If the model has no trained languages, only texts without letters are dropped.
        """
        if not self.trees:
            return docs.where(_has_letter())
        prediction = self.predict(col("text"))
        allowed_languages = list(self.trees if languages is None else languages)
        return docs.where(
            prediction["lang_pred"].isin(allowed_languages)
            & (prediction["score"] > min_score)
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_documents(docs: DataFrame, sample_bytes: int) -> DataFrame:
    labelled = docs.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string").alias("group"),
        "text",
        hash_to_uniform(0, "doc_id", "text").alias("priority"),
    )
    doc_sizes = materialize(
        labelled.select("group", "priority", octet_length("text").alias("amount"))
    )
    budget = sample_bytes / max(1, doc_sizes.select("group").distinct().count())
    with_cutoffs = lookup_join(
        labelled,
        compute_budget_cutoffs(doc_sizes.withColumn("budget", lit(budget))),
        ["group"],
        "inner",
    )
    return with_cutoffs.where(col("priority") <= greatest("cutoff", "first")).select(
        "group", "text"
    )


def _get_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (256**length - 1)


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each encoded byte and the index of its text, in windows of bounded size.

    Texts are lowercased and normalized to a single space before, between and after words.
    """
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    prefix = bytes([_START_BYTE] * (order + 1) + [_SPACE])
    stream = _LETTERS_ONLY[
        np.frombuffer(b"".join(prefix + text + b" " for text in lowered), np.uint8)
    ]
    stream = stream[np.r_[True, (stream[1:] != _SPACE) | (stream[:-1] != _SPACE)]]
    text_starts = np.flatnonzero(
        (stream[:-1] == _START_BYTE) & (stream[1:] != _START_BYTE)
    )
    for start in range(order, len(stream), 2 * _WINDOW_BYTES):
        window = stream[start - order : start + 2 * _WINDOW_BYTES]
        ngrams = np.zeros(len(window) - order, np.int64)
        for offset in range(order + 1):
            ngrams <<= 8
            ngrams |= window[offset : offset + len(ngrams)]
        bounds = np.r_[0, (text_starts[1:] - start).clip(0, len(ngrams)), len(ngrams)]
        is_text_byte = window[order:] != _START_BYTE
        yield ngrams[is_text_byte], np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(bounds)
        )[is_text_byte]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["group"]):
            for ngrams, _ in _iter_ngram_windows(
                batch["text"].filter(pc.equal(batch["group"], language)), order
            ):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(unique_ngrams)),
                        "gram": unique_ngrams,
                        "count": counts,
                    }
                )


def _predict_languages(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> pa.StructArray:
    bits = np.zeros((len(trees), len(texts)))
    byte_counts = np.zeros(len(texts))
    for ngrams, text_idx in _iter_ngram_windows(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1, dtype=np.int32))
        present = np.flatnonzero(np.diff(bounds))
        byte_counts += np.diff(bounds)
        for language_bits, tree in zip(bits, trees.values()):
            language_bits[present] += np.add.reduceat(
                tree.code_lengths(unique_ngrams)[ngram_idx], bounds[present]
            )

    is_classifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    ) & bool(trees)
    best_language = bits.argmin(axis=0) if trees else np.zeros(len(texts), int)
    candidate_bits = np.vstack([bits, 8 * byte_counts])
    likelihoods = np.exp2(candidate_bits.min(axis=0) - candidate_bits)
    best_idx = (best_language, np.arange(len(texts)))
    return pa.StructArray.from_arrays(
        [
            pa.array([*trees, UNDETERMINED]).take(
                np.where(is_classifiable, best_language, len(trees))
            ),
            pa.array(is_classifiable * likelihoods[best_idx] / likelihoods.sum(axis=0)),
            pa.array(candidate_bits[best_idx] / byte_counts, mask=~is_classifiable),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )
