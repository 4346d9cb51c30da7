"""Count item co-occurrences across baskets without exploding each basket into pairs."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def count_cooccurrences(
    baskets_df: DataFrame, items_col: str, band_width: int = 256
) -> DataFrame:
    """Return each co-occurring pair (``item_a`` < ``item_b``) with the number of ``baskets`` that contain both items.

    ``items_col`` is an array of strings. Each task converts a batch of baskets into a binary incidence matrix and
    multiplies it by its transpose, so it emits only one partial count per pair per batch. The matrix is split into
    bands of ``band_width`` items to bound memory usage regardless of item cardinality.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = pc.list_flatten(batch.column(0))
            distinct_items = pc.unique(items).sort()
            band_idx, col_idx = np.divmod(
                pc.index_in(items, distinct_items).to_numpy(), band_width
            )
            basket_idx = pc.list_parent_indices(batch.column(0)).to_numpy()
            bands = []
            for band in np.unique(band_idx):
                band_baskets, row_idx = np.unique(
                    basket_idx[band_idx == band], return_inverse=True
                )
                matrix = np.zeros((len(band_baskets), band_width))
                matrix[row_idx, col_idx[band_idx == band]] = 1
                bands.append((band * band_width, band_baskets, matrix))
            for (offset_a, baskets_a, a), (
                offset_b,
                baskets_b,
                b,
            ) in combinations_with_replacement(bands, 2):
                _, rows_a, rows_b = np.intersect1d(
                    baskets_a, baskets_b, assume_unique=True, return_indices=True
                )
                pair_counts = np.triu(
                    a[rows_a].T @ b[rows_b], offset_a - offset_b + 1
                ).astype(np.int64)
                idx_a, idx_b = np.nonzero(pair_counts)
                yield pa.record_batch(
                    {
                        "item_a": distinct_items.take(idx_a + offset_a),
                        "item_b": distinct_items.take(idx_b + offset_b),
                        "baskets": pair_counts[idx_a, idx_b],
                    }
                )

    counts_df = baskets_df.select(items_col).mapInArrow(
        count_pairs, "item_a string, item_b string, baskets bigint"
    )
    return (
        counts_df.groupBy("item_a", "item_b")
        .sum("baskets")
        .toDF("item_a", "item_b", "baskets")
    )
