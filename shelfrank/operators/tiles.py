"""Dot products between two sets of vectors using tiled matrix multiplication.

Queries are hashed into shards and points into blocks. A tile consists of one shard, one block and
their marked query-point pairs (e.g. purchases). Spark shuffles the vectors to their tiles, and each
task multiplies its tiles and emits only the requested results. Nothing is broadcast, no score matrix
is shuffled, and the marked pairs of a hot query or point are distributed across all of its tiles.

A vector table has two columns: a unique id, with a name chosen by the caller, and `factors`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.functions.matrices import top_k_per_row, find_indices, to_matrix
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.session import run_concurrently, compute_task_count

# Tile dimensions, which bound task memory. Blocks are scaled up when there are few queries.
BLOCK_POINTS = 2048
SHARD_QUERIES = 4096

_MIN_QUERIES_PER_SHARD = 512
_MAX_STRETCH_FACTOR = 16
_MAX_TILES_PER_TASK = 64
_MIN_CANDIDATES_PER_TASK = 100_000
_MOST_CANDIDATES_PER_TASK = 1_000_000
_TARGETS_PER_STEP = 256
_CELLS_PER_BATCH = 65_536


class Tile:
    """The score matrix of one tile, with columns sorted by point id."""

    def __init__(self, vectors: pa.Table, pairs: pa.Table):
        queries = vectors.filter(pc.invert(vectors["is_point"])).sort_by("id")
        points = vectors.filter(vectors["is_point"]).sort_by("id")
        self.query_ids = queries["id"]
        self.point_ids = points["id"]
        if len(queries) and len(points):
            self.scores = to_matrix(queries["factors"]) @ to_matrix(points["factors"]).T
        else:
            self.scores = np.zeros((len(queries), len(points)))
        self.pairs = pairs

    def find(self, pairs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the `pairs` that belong to this tile."""
        rows = find_indices(pairs["query"], self.query_ids)
        columns = find_indices(pairs["point"], self.point_ids)
        in_tile = (rows >= 0) & (columns >= 0)
        return rows[in_tile], columns[in_tile]

    def cells(
        self, rows: np.ndarray, columns: np.ndarray, **extra_cols: np.ndarray
    ) -> pa.Table:
        """Return the ids and scores at the given indices. Adding 0.0 normalises negative zero."""
        ids = {
            "query": self.query_ids.take(rows),
            "point": self.point_ids.take(columns),
        }
        return pa.table(
            {**ids, "score": self.scores[rows, columns] + 0.0, **extra_cols}
        )

    def all_scores(self) -> pa.Table:
        """Return all scores, in batches sized for Arrow and the JVM."""
        indices = np.indices(self.scores.shape).reshape(2, self.scores.size)
        batches = np.array_split(
            indices, 1 + self.scores.size // _CELLS_PER_BATCH, axis=1
        )
        return pa.concat_tables(self.cells(*batch) for batch in batches)

    def pair_scores(self) -> pa.Table:
        """Return the scores of the marked pairs."""
        return self.cells(*self.find(self.pairs))

    def best(self, k: int, decimals: int | None) -> pa.Table:
        """Return the top `k` points per query, excluding the marked pairs."""
        if decimals is not None:
            self.scores.round(decimals, out=self.scores)
        self.scores[self.find(self.pairs)] = -np.inf
        rows, columns, ranks = top_k_per_row(self.scores, k)
        return self.cells(rows, columns, rank=ranks)

    def standings(self) -> pa.Table:
        """For each target pair, count this tile's candidate points and those that rank above it."""
        self.scores[
            self.find(self.pairs.filter(pc.invert(self.pairs["is_target"])))
        ] = -np.inf
        targets = self.pairs.filter(self.pairs["is_target"])
        targets = targets.filter(find_indices(targets["query"], self.query_ids) >= 0)
        rows = find_indices(targets["query"], self.query_ids)
        columns = find_indices(targets["point"], self.point_ids).copy()

        # Targets from other blocks use precomputed scores and break ties by their id's insertion index.
        scores = np.asarray(targets["score"]).copy()
        in_tile = columns >= 0
        scores[in_tile] = self.scores[rows[in_tile], columns[in_tile]]
        external_ids = np.asarray(targets["point"].filter(~in_tile))
        columns[~in_tile] = np.searchsorted(np.asarray(self.point_ids), external_ids)

        higher_ranked_counts = np.zeros(len(targets), dtype=np.int64)
        column_indices = np.arange(len(self.point_ids))
        for start in range(0, len(targets), _TARGETS_PER_STEP):
            batch = slice(start, start + _TARGETS_PER_STEP)
            candidate_scores = self.scores[rows[batch]]
            target_scores = scores[batch, None]
            wins_tie = (candidate_scores == target_scores) & (
                column_indices < columns[batch, None]
            )
            higher_ranked_counts[batch] = (
                (candidate_scores > target_scores) | wins_tie
            ).sum(axis=1)
        candidate_counts = np.isfinite(self.scores).sum(axis=1)[rows]
        result = targets.select(["query", "point", "weight"])
        result = result.append_column("ahead", [higher_ranked_counts]).append_column(
            "candidates", [candidate_counts]
        )
        return result.filter(~np.isnan(scores))


@dataclass(frozen=True)
class Tiling:
    """Queries, points and marked pairs, with each row assigned a tile id."""

    queries: DataFrame
    points: DataFrame
    pairs: DataFrame | None
    tile_count: int

    def apply(self, kernel: Callable[[Tile], pa.Table], extra_schema: str) -> DataFrame:
        """Run `kernel` on every tile. It must return `query`, `point` and the columns in `extra_schema`."""
        spark = self.queries.sparkSession
        query_key = self.queries.columns[0]
        point_key = self.points.columns[0]
        vectors = self.queries.selectExpr(
            f"{query_key} AS id", "factors", "false AS is_point", "tile"
        )
        vectors = vectors.union(
            self.points.selectExpr(point_key, "factors", "true", "tile")
        )
        if self.pairs is None:
            pairs = spark.range(0).selectExpr(
                "'' AS query", "'' AS point", "int(id) AS tile"
            )
        else:
            pairs = self.pairs.withColumnsRenamed(
                {query_key: "query", point_key: "point"}
            )
        num_tasks = compute_task_count(
            spark, self.tile_count, least=1, most=_MAX_TILES_PER_TASK
        )
        return (
            vectors.repartitionById(num_tasks, "tile")
            .groupBy("tile")
            .cogroup(pairs.repartitionById(num_tasks, "tile").groupBy("tile"))
            .applyInArrow(
                lambda vectors, pairs: kernel(Tile(vectors, pairs)),
                f"query string, point string, {extra_schema}",
            )
            .withColumnsRenamed({"query": query_key, "point": point_key})
        )

    def best(self, k: int, decimals: int | None, *, merge: bool = True) -> DataFrame:
        """Return the top `k` points per query. `merge` can be False if each query is in only one tile."""
        query_key = self.queries.columns[0]
        point_key = self.points.columns[0]
        top_points = self.apply(
            lambda tile: tile.best(k, decimals), "score double, rank int"
        )
        if merge:
            spark = top_points.sparkSession
            candidate_count = self.tile_count * SHARD_QUERIES * min(k, BLOCK_POINTS)
            num_tasks = compute_task_count(
                spark,
                candidate_count,
                _MIN_CANDIDATES_PER_TASK,
                _MOST_CANDIDATES_PER_TASK,
            )
            top_points = top_points.repartition(num_tasks, query_key)
            top_points = top_k_per_group(
                top_points, [query_key], [F.desc("score"), point_key], k
            )
        return top_points.select(query_key, "rank", point_key, "score")


@dataclass(frozen=True)
class TileGrid:
    """A grid of tiles whose dimensions and offset are integer literals or column names."""

    query_key: str
    point_key: str
    shards: int | str
    blocks: int | str
    first_tile: int | str = 0

    def along_shard(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every tile that contains its query."""
        first = f"{self.first_tile} + {self._shard} * {self.blocks}"
        last = f"{first} + {self.blocks} - 1"
        return df.selectExpr("*", f"explode(sequence({first}, {last})) AS tile")

    def along_block(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every tile that contains its point."""
        first = f"{self.first_tile} + {self._block}"
        last = f"{first} + ({self.shards} - 1) * {self.blocks}"
        return df.selectExpr(
            "*", f"explode(sequence({first}, {last}, {self.blocks})) AS tile"
        )

    def at_pair(self, df: DataFrame) -> DataFrame:
        """Assign each row to the single tile that contains both its query and its point."""
        tile_expr = f"{self.first_tile} + {self._shard} * {self.blocks} + {self._block}"
        return df.selectExpr("*", f"{tile_expr} AS tile")

    @property
    def _shard(self) -> str:
        return f"int(pmod(xxhash64({self.query_key}), {self.shards}))"

    @property
    def _block(self) -> str:
        return f"int(pmod(xxhash64({self.point_key}), {self.blocks}))"


def all_scores(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the `score` of every query-point pair."""
    return _build_full_tiling(queries, points)[1].apply(Tile.all_scores, "score double")


def top_k_points(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top `k` points per query with `rank` and `score`, omitting the distinct `excluded` pairs.

    Ties are broken by ascending id. If `decimals` is set, scores are rounded before comparison.
    """
    grid, tiling = _build_full_tiling(queries, points)
    if excluded is not None:
        excluded = excluded.select(grid.query_key, grid.point_key)
        tiling = replace(tiling, pairs=grid.at_pair(excluded))
    return tiling.best(k, decimals, merge=grid.blocks > 1)


def list_positions(
    queries: DataFrame,
    points: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Compute each target pair's rank among all of its query's candidates, without sorting them.

    `targets` contains both ids and a `weight`, which is passed through. Targets with a missing vector
    are dropped. The result adds `candidate_count`, the number of points not `excluded` for the query,
    and `list_position`, the target's one-based rank among them.
    """
    grid, tiling = _build_full_tiling(queries, points)
    keys = [grid.query_key, grid.point_key]
    targets = targets.selectExpr(*keys, "double(weight) AS weight", "true AS is_target")
    if grid.blocks > 1:
        target_tiling = replace(tiling, pairs=grid.at_pair(targets))
        targets = targets.join(
            target_tiling.apply(Tile.pair_scores, "score double"), keys
        )
    else:
        targets = targets.selectExpr("*", "double(NULL) AS score")
    pairs = grid.along_shard(targets)
    if excluded is not None:
        excluded = grid.at_pair(excluded.selectExpr(*keys, "false AS is_target"))
        pairs = pairs.unionByName(excluded, allowMissingColumns=True)

    rank_counts = replace(tiling, pairs=pairs).apply(
        Tile.standings, "weight double, ahead bigint, candidates bigint"
    )
    if grid.blocks > 1:
        rank_counts = rank_counts.groupBy(*keys, "weight").agg(
            *exprs("sum(ahead) AS ahead", "sum(candidates) AS candidates")
        )
    return rank_counts.selectExpr(
        *keys, "candidates AS candidate_count", "ahead + 1 AS list_position", "weight"
    )


def _build_full_tiling(
    queries: DataFrame, points: DataFrame
) -> tuple[TileGrid, Tiling]:
    """Build a tiling that covers every query-point pair exactly once."""
    spark = queries.sparkSession
    query_count, point_count = run_concurrently(spark, queries.count, points.count)
    num_shards = compute_task_count(
        spark, query_count, least=_MIN_QUERIES_PER_SHARD, most=SHARD_QUERIES
    )
    block_scale = min(_MAX_STRETCH_FACTOR, max(1, SHARD_QUERIES // max(1, query_count)))
    num_blocks = compute_task_count(
        spark, point_count, least=BLOCK_POINTS, most=block_scale * BLOCK_POINTS
    )
    grid = TileGrid(queries.columns[0], points.columns[0], num_shards, num_blocks)
    return grid, Tiling(
        grid.along_shard(
            _repartition_for_replication(queries, query_count, copies=num_blocks)
        ),
        grid.along_block(
            _repartition_for_replication(points, point_count, copies=num_shards)
        ),
        pairs=None,
        tile_count=num_shards * num_blocks,
    )


def _repartition_for_replication(
    vectors: DataFrame, vector_count: int, copies: int
) -> DataFrame:
    """Repartition `vectors` before heavy replication so that no single task writes every copy."""
    if copies <= _MAX_TILES_PER_TASK:
        return vectors
    max_rows_per_task = _MAX_TILES_PER_TASK * BLOCK_POINTS
    num_tasks = compute_task_count(
        vectors.sparkSession,
        vector_count * copies,
        least=BLOCK_POINTS,
        most=max_rows_per_task,
    )
    return vectors.repartition(max(1, min(num_tasks, vector_count)), vectors.columns[0])
