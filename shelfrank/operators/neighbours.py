"""Nearest neighbour search, either exact or approximate using an inverted file (IVF) index.

The index clusters points into cells by direction, and each query is scored only against its
nearest cells. The number of cells to probe depends on the data, so it is calibrated: an exact
search on a sample of queries provides the ground truth, and the probe counts are chosen to reach
the target recall on that sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import draws
from shelfrank.functions.cells import CellIndex
from shelfrank.functions.matrices import find_indices, to_lists, to_matrix
from shelfrank.operators import tiles
from shelfrank.operators.joins import Dimension
from shelfrank.operators.numbering import with_exclusive_prefix_sum
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.session import (
    checkpoint,
    run_concurrently,
    compute_task_count,
    repartition_small_scan,
)

# The target cell size is the square root of the point count, capped at this value.
CELL_POINTS = 1024

# Sample size for fitting the centroids: points per centroid and an overall cap. All points are
# still indexed.
SAMPLES_PER_CENTROID = 128
MAX_SAMPLE_SIZE = 500_000

CALIBRATION_QUERIES = 512

_MIN_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 500_000


def find_nearest_neighbours(
    vectors: DataFrame,
    neighbour_key: str,
    k: int,
    recall: float | None = None,
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Return each vector's `k` nearest neighbours by cosine `similarity`, rounded to nine decimals.

    Zero vectors and self-matches are excluded. The search is exact unless a target `recall` is given.
    """
    key = vectors.columns[0]
    unit_expr = "aggregate(factors, 0D, (sum, x) -> sum + x * x, sum -> transform(factors, x -> x / sqrt(sum)))"
    nonzero = vectors.filter("exists(factors, x -> x * x > 0)")
    normalised = checkpoint(
        repartition_small_scan(nonzero).selectExpr(key, f"{unit_expr} AS factors")
    )
    # Ties are broken by ascending id, so only the first k + 1 duplicates of a vector can be returned.
    points = top_k_per_group(
        normalised.selectExpr("*", "string(factors) AS text"), ["text"], [key], k + 1
    )
    points = checkpoint(points.selectExpr(f"{key} AS {neighbour_key}", "factors"))
    if recall is None:
        nearest = tiles.top_k_points(normalised, points, k + 1, decimals=9)
    else:
        # Adjust the target so that the trivial self-match does not count towards recall.
        recall = (k * recall + 1) / (k + 1)
        nearest = approx_top_k_points(
            normalised, points, k + 1, recall, seed, decimals=9
        )
    neighbours = nearest.filter(f"{key} != {neighbour_key}")
    return top_k_per_group(neighbours, [key], ["rank"], k).withColumnRenamed(
        "score", "similarity"
    )


def approx_top_k_points(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    recall: float,
    seed: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Approximate `tiles.top_k_points` with the given target `recall`.

    Scores are exact, and result lists are never incomplete: a query whose probed cells contain
    too few points falls back to exact search.
    """
    spark = queries.sparkSession
    query_key = queries.columns[0]
    point_count, query_count = run_concurrently(spark, points.count, queries.count)
    if point_count == 0 or query_count == 0:
        return tiles.top_k_points(queries, points, k)
    if excluded is not None:
        excluded = checkpoint(excluded.select(query_key, points.columns[0]))

    def run_exact_search(query_subset: Dimension) -> DataFrame:
        subset_excluded = None
        if excluded is not None:
            subset_excluded = query_subset.select(query_key).attach(
                excluded, query_key, "left_semi"
            )
        return tiles.top_k_points(
            query_subset.rows, points, k, subset_excluded, decimals
        )

    def fit_index() -> CellIndex:
        centroid_count = math.ceil(
            math.sqrt(point_count / min(CELL_POINTS, math.sqrt(point_count)))
        )
        size = min(MAX_SAMPLE_SIZE, SAMPLES_PER_CENTROID * centroid_count)
        return CellIndex.fit(
            to_matrix(
                _sample_vectors(points, point_count, size, seed, "centre").toArrow()[
                    "factors"
                ]
            ),
            centroid_count,
        )

    sample = Dimension.build(
        _sample_vectors(queries, query_count, CALIBRATION_QUERIES, seed, "calibration")
    )
    index, ground_truth = run_concurrently(
        spark, fit_index, lambda: checkpoint(run_exact_search(sample))
    )
    broadcast_index = spark.sparkContext.broadcast((index.regions, index.offsets))
    point_cells = _assign_nearest_cells(points, point_count, broadcast_index, 1, 1)
    query_cells = _assign_nearest_cells(
        queries,
        query_count,
        broadcast_index,
        *_calibrate_probe_counts(recall, sample.rows, ground_truth, point_cells, index),
    )

    results = checkpoint(
        _tile_cells(query_cells, point_cells, excluded).best(k, decimals)
    )
    fallback_queries = Dimension.build(
        queries.join(results.filter(f"rank = {int(k)}"), query_key, "left_anti")
    )
    if fallback_queries.count == 0:
        return results
    complete_results = fallback_queries.select(query_key).attach(
        results, query_key, "left_anti", skewed=False
    )
    return complete_results.unionByName(run_exact_search(fallback_queries))


def _sample_vectors(
    vectors: DataFrame, vector_count: int, sample_size: int, seed: int, salt: str
) -> DataFrame:
    """Randomly sample `sample_size` vectors, pre-filtering to bound the rows sent to a single task."""
    random_expr = draws.uniform(seed, salt, vectors.columns[0])
    return (
        vectors.filter(f"{random_expr} * {vector_count} < {2 * sample_size + 50}")
        .orderBy(F.expr(random_expr))
        .limit(sample_size)
    )


def _assign_nearest_cells(
    vectors: DataFrame,
    vector_count: int,
    broadcast_index: Broadcast,
    region_count: int,
    cell_count: int,
) -> DataFrame:
    """Emit a row for each vector's `cell_count` nearest cells within its `region_count` nearest regions."""
    key = vectors.columns[0]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CellIndex(*broadcast_index.value)
        for batch in batches:
            yield batch.append_column(
                "cells",
                to_lists(
                    index.nearest(to_matrix(batch["factors"]), region_count, cell_count)
                ),
            )

    # Size partitions by the exploded row count, since each task later writes every copy of its vectors.
    num_tasks = compute_task_count(
        vectors.sparkSession,
        vector_count * cell_count,
        _MIN_ROWS_PER_TASK,
        _MOST_ROWS_PER_TASK,
    )
    schema = f"{key} string, factors array<double>, cells array<long>"
    assigned = checkpoint(
        vectors.repartition(num_tasks, key).mapInArrow(assign_cells, schema)
    )
    return assigned.selectExpr(key, "factors", "explode(cells) AS cell")


def _calibrate_probe_counts(
    recall: float,
    sample: DataFrame,
    ground_truth: DataFrame,
    point_cells: DataFrame,
    index: CellIndex,
) -> tuple[int, int]:
    """Return the number of regions and cells the sampled queries must probe to reach `recall`.

    One third of the allowed recall loss is allocated to region selection. The fixed sample size bounds
    the amount of data broadcast and collected here.
    """
    query_key = sample.columns[0]
    point_key = point_cells.columns[0]
    matches = (
        point_cells.join(F.broadcast(ground_truth), point_key)
        .select(query_key, "cell")
        .toArrow()
    )
    if len(matches) == 0:
        return 1, 1
    queries = sample.toArrow()
    target_cells = np.asarray(matches["cell"])
    vectors = to_matrix(queries["factors"])[
        find_indices(matches[query_key], queries[query_key])
    ]
    region_count = int(
        np.quantile(
            index.region_ranks(vectors, target_cells), (2 + recall) / 3, method="higher"
        )
    )
    return region_count, int(
        np.quantile(
            index.cell_ranks(vectors, target_cells, region_count),
            recall,
            method="higher",
        )
    )


def _tile_cells(
    query_cells: DataFrame, point_cells: DataFrame, excluded: DataFrame | None
) -> tiles.Tiling:
    """Build a separate tile grid for each cell, so that large cells are split across tiles."""
    query_key = query_cells.columns[0]
    point_key = point_cells.columns[0]
    shard_counts = query_cells.groupBy("cell").agg(
        F.expr(f"int(ceil(count(*) / {tiles.SHARD_QUERIES})) AS shards")
    )
    block_counts = point_cells.groupBy("cell").agg(
        F.expr(f"int(ceil(count(*) / {tiles.BLOCK_POINTS})) AS blocks")
    )
    grid_sizes = shard_counts.join(block_counts, "cell").selectExpr(
        "*", "shards * blocks AS area"
    )
    grid_sizes = with_exclusive_prefix_sum(grid_sizes, ["cell"], "area", "first_tile")
    cell_grids = Dimension.measure(grid_sizes)

    grid = tiles.TileGrid(query_key, point_key, "shards", "blocks", "int(first_tile)")
    if excluded is not None:
        excluded_with_cells = Dimension.measure(
            point_cells.select(point_key, "cell")
        ).attach(excluded, point_key, "inner")
        excluded = grid.at_pair(cell_grids.attach(excluded_with_cells, "cell", "inner"))
    return tiles.Tiling(
        grid.along_shard(cell_grids.attach(query_cells, "cell", "inner").drop("cell")),
        grid.along_block(cell_grids.attach(point_cells, "cell", "inner").drop("cell")),
        excluded,
        tile_count=grid_sizes.selectExpr("coalesce(sum(area), 0)").first()[0],
    )
