"""Exact margin statistics over all pairs, without materialising the pairs.

A margin is the sum of a user term and a product term. Each side's distinct terms are sorted and packed
into blocks, and a tile pairs one user block with one product block. Margins are computed only inside the
task that processes their tile, which emits just a few aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.logit import PROBABILITY_FLOOR
from shelfrank.operators.joins import Dimension
from shelfrank.operators.numbering import number_rows, cross_join_numbered
from shelfrank.operators.pairs import PairSpace
from shelfrank.session import checkpoint, run_concurrently, compute_task_count

# Maximum distinct terms per user or product block, and distinct margins per range of purchased pairs.
BLOCK_TERMS = 2048
RANGE_MARGINS = 131_072

_MAX_TILES_PER_TASK = 256
_TILE_SCHEMA = "terms array<double>, counts array<long>, product_terms array<double>, products array<long>"


class Tile:
    """User and product terms in ascending order, with the number of users or products for each term."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.row = row
        self.user_terms = row["terms"]
        self.users = row["counts"]
        self.product_terms = row["product_terms"]
        self.products = row["products"]

    def cells(
        self, product_selector: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened margins and pair counts for the selected product terms (all by default)."""
        margins = np.add.outer(self.product_terms[product_selector], self.user_terms)
        return (
            margins.ravel(),
            np.outer(self.products[product_selector], self.users).ravel(),
        )

    def reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum margin for each product term."""
        return (
            self.user_terms[0] + self.product_terms,
            self.user_terms[-1] + self.product_terms,
        )


@dataclass(frozen=True)
class MarginGrid:
    """The tiles covering a pair space with `user_term` and `product_term` columns."""

    tiles: DataFrame

    @classmethod
    def of(cls, scored: PairSpace) -> MarginGrid:
        """Pack the user and product terms into blocks and cross join them."""
        spark = scored.users.sparkSession
        product_blocks = _build_blocks(
            scored.products.rows, "product_term", BLOCK_TERMS
        )
        users, products = run_concurrently(
            spark,
            lambda: Dimension.build(
                _build_blocks(scored.users, "user_term", BLOCK_TERMS)
            ),
            lambda: number_rows(checkpoint(product_blocks), ["low"]),
        )
        products = products.select(
            "position", "terms AS product_terms", "counts AS products"
        )
        num_partitions = compute_task_count(
            spark, users.count * products.count, 1, _MAX_TILES_PER_TASK
        )
        return cls(
            cross_join_numbered(users.rows, products)
            .repartition(num_partitions, "low", "position")
            .drop("low")
        )

    def pairs_passing(self, thresholds: Sequence[float]) -> DataFrame:
        """Return partial `pairs` counts by how many ascending `thresholds` the margin exceeds (`passed`)."""

        def count_pairs(tile: Tile) -> dict:
            suffix_sums = np.append(np.cumsum(tile.users[::-1])[::-1], 0)
            user_thresholds = np.subtract.outer(
                [-np.inf, *thresholds, np.inf], tile.product_terms
            )
            pairs_above = (
                suffix_sums[
                    np.searchsorted(tile.user_terms, user_thresholds, side="right")
                ]
                @ tile.products
            )
            return {
                "passed": np.arange(len(thresholds) + 1),
                "pairs": -np.diff(pairs_above),
            }

        return _map_tiles(self.tiles, count_pairs, "passed long, pairs long")

    def likelihood_bands(self, num_bins: int) -> DataFrame:
        """Return partial `pairs` counts and `likelihoods` sums per equal-width bin (`band`, 1-based)."""

        def aggregate_bins(tile: Tile) -> dict:
            margins, pair_counts = tile.cells()
            probabilities = 1 / (1 + np.exp(-margins))
            bin_indices = np.minimum(
                (probabilities * num_bins).astype(int), num_bins - 1
            )
            counts = np.zeros(num_bins, np.int64)
            np.add.at(counts, bin_indices, pair_counts)
            sums = np.bincount(bin_indices, pair_counts * probabilities, num_bins)
            return {
                "band": np.arange(1, num_bins + 1, dtype=np.int32),
                "pairs": counts,
                "likelihoods": sums,
            }

        return _map_tiles(
            self.tiles, aggregate_bins, "band int, pairs long, likelihoods double"
        )

    def as_negatives(self, threshold: float) -> DataFrame:
        """Return partial `negatives`, `fp` (margin above `threshold`) and `loss`, treating all labels as 0."""

        def aggregate_negatives(tile: Tile) -> dict:
            margins, pair_counts = tile.cells()
            probabilities = np.clip(
                1 / (1 + np.exp(-margins)), PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR
            )
            loss = -np.sum(pair_counts * np.log(1 - probabilities))
            return {
                "negatives": [pair_counts.sum()],
                "fp": [pair_counts[margins > threshold].sum()],
                "loss": [loss],
            }

        return _map_tiles(
            self.tiles, aggregate_negatives, "negatives long, fp long, loss double"
        )

    def wins_of(self, positives: DataFrame) -> DataFrame:
        """Return partial `wins` sums: how often a positive's `margin` exceeds a pair's, with ties as 0.5.

        The positive margins are split into ranges, and each tile is joined only to the ranges that
        overlap its own margins. One summary row per range is collected to the driver.
        """
        ranges = Dimension.build(
            _build_blocks(positives, "margin", RANGE_MARGINS).toDF(
                "low", "margins", "bought"
            )
        )
        summary = ranges.rows.selectExpr(
            "low", "aggregate(bought, 0L, (sum, n) -> sum + n)"
        )
        summary = summary.toArrow().sort_by("low")
        range_starts, sizes = (column.to_numpy() for column in summary.columns)
        if len(range_starts) == 0:
            return positives.limit(0).selectExpr("0D AS wins")
        bounds = np.array([-np.inf, *range_starts[1:], np.inf])
        positives_above = sizes.sum() - np.cumsum(sizes)

        def assign_ranges(tile: Tile) -> dict:
            first_indices, last_indices = (
                np.searchsorted(bounds, margins, side="right") - 1
                for margins in tile.reach()
            )
            overlapping = np.unique(
                np.concatenate(list(map(np.arange, first_indices, last_indices + 1)))
            )
            return {
                name: [values]
                for name, values in {
                    **tile.row,
                    "lows": range_starts[overlapping],
                }.items()
            }

        def count_wins(tile: Tile) -> dict:
            positive_margins, (min_margins, max_margins) = (
                tile.row["margins"],
                tile.reach(),
            )
            range_index = np.searchsorted(range_starts, positive_margins[0])
            start, end = bounds[range_index : range_index + 2]
            margins, pair_counts = tile.cells(
                (max_margins >= start) & (min_margins < end)
            )
            suffix_sums = (
                np.append(np.cumsum(tile.row["bought"][::-1])[::-1], 0)
                + positives_above[range_index]
            )
            win_counts = (
                sum(
                    suffix_sums[np.searchsorted(positive_margins, margins, side)]
                    for side in ("left", "right")
                )
                / 2
            )
            return {
                "wins": [
                    np.sum(
                        pair_counts * win_counts,
                        where=(margins >= start) & (margins < end),
                    )
                ]
            }

        tiles_with_ranges = _map_tiles(
            self.tiles, assign_ranges, f"{_TILE_SCHEMA}, lows array<double>"
        )
        exploded_tiles = tiles_with_ranges.withColumn("low", F.explode("lows")).drop(
            "lows"
        )
        return _map_tiles(
            ranges.attach(exploded_tiles, "low", "inner"), count_wins, "wins double"
        )


def _build_blocks(df: DataFrame, column: str, block_size: int) -> DataFrame:
    """Pack a column's sorted distinct values into blocks of `terms`, with `counts` and minimum `low`."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_size):
            terms, counts = (values.to_numpy() for values in block.columns)
            yield pa.record_batch(
                {"low": terms[:1], "terms": [terms], "counts": [counts]}
            )

    histogram = df.groupBy(column).count().orderBy(column)
    return histogram.mapInArrow(
        pack_blocks, "low double, terms array<double>, counts array<long>"
    )


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= batch_size:
            yield table[:batch_size]
            table = table[batch_size:]
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _map_tiles(
    tiles: DataFrame, kernel: Callable[[Tile], dict], schema: str
) -> DataFrame:
    array_columns = [name for name, dtype in tiles.dtypes if dtype.startswith("array")]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.record_batch(
                    kernel(
                        Tile(
                            {
                                name: batch[name][row_index].values.to_numpy()
                                for name in array_columns
                            }
                        )
                    )
                )

    return tiles.select(*array_columns).mapInArrow(apply_kernel, schema)
