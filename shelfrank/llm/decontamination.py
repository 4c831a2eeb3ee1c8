"""Fuzzy matching of benchmark passages against a corpus. The search is implemented in `qgram_filter`.

The benchmark is split into blocks of bounded size. Each block is indexed and broadcast in turn, and
documents are searched map-side, which avoids both shuffling their text and key skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions import exprs
from shelfrank.llm.arrays import find_runs
from shelfrank.llm.corpus import ROW_KEY, PortableBroadcast
from shelfrank.llm.qgram_filter import MatchRule, QGramIndex
from shelfrank.llm.texts import slice_batches
from shelfrank.operators.joins import Dimension
from shelfrank.operators.numbering import with_exclusive_prefix_sum
from shelfrank.session import checkpoint

# Benchmark text per block, exceeded by at most one item. A block's index is about 100 times as large.
BLOCK_BYTES = 2**19


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) with a matching passage.

    `distance` is the minimum edit distance of any match, and `coverage` is the fraction of the item's
    passages matched. Documents are keyed by `doc_id` and `text_hash`, so ids may be null or duplicated. Null
    and empty texts never match, duplicate rows in either table count once, and other columns are ignored.
    """
    items = (
        benchmark.filter("text IS NOT NULL")
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
    )
    items = items.selectExpr("*", "octet_length(text) + 1 AS size")
    items = with_exclusive_prefix_sum(items, ["item_id", "text"], "size", "before")
    items = items.selectExpr("item_id", "text", f"before div {BLOCK_BYTES} AS block")
    (max_block_id,) = items.selectExpr("max(block)").first()
    texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")

    empty_df = texts.limit(0).selectExpr(
        "doc_id", "text_hash", "0L AS item_id", "0L AS distance", "0D AS coverage"
    )
    block_matches = [
        _find_block_matches(texts, block, rule, empty_df)
        for block_id in range(0 if max_block_id is None else max_block_id + 1)
        if (block := items.filter(f"block = {block_id}").toArrow())
    ]
    by_pair = reduce(lambda a, b: a.union(b), block_matches, empty_df).groupBy(
        "doc_id", "text_hash", "item_id"
    )
    return by_pair.agg(*exprs("min(distance) AS distance", "max(coverage) AS coverage"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the matched item count `n_items` for every row.

    `item_id`, `coverage` and `distance` describe the highest-coverage item, and are null for clean rows.
    """
    doc_matches = _aggregate_by_document(find_benchmark_matches(docs, benchmark, rule))
    return doc_matches.attach(
        docs.selectExpr("doc_id", f"{ROW_KEY} AS row_key"), "row_key"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0L) AS n_items",
        "best.item_id",
        "best.coverage",
        "best.distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_matches`, preserving all columns."""
    contaminated_keys = _aggregate_by_document(
        find_benchmark_matches(docs, benchmark, rule)
    ).select("row_key")
    keyed_docs = docs.selectExpr(f"{ROW_KEY} AS row_key", "struct(*) AS row")
    return contaminated_keys.attach(
        keyed_docs, "row_key", "left_anti", skewed=False
    ).select("row.*")


def _aggregate_by_document(matches: DataFrame) -> Dimension:
    keyed_matches = matches.selectExpr(
        "struct(doc_id, text_hash) AS row_key", "item_id", "distance", "coverage"
    )
    best_match = (
        "min(struct(-coverage AS shortfall, distance, item_id, coverage)) AS best"
    )
    return Dimension.build(
        keyed_matches.groupBy("row_key").agg(*exprs("count(*) AS n_items", best_match))
    )


def _find_block_matches(
    texts: DataFrame, block: pa.Table, rule: MatchRule, template_df: DataFrame
) -> DataFrame:
    index = QGramIndex(block["text"].combine_chunks(), rule)
    broadcast_index = PortableBroadcast(
        texts.sparkSession, (index, block["item_id"].combine_chunks())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = broadcast_index.value
        for batch in slice_batches(batches):
            rows, passages, distances = index.search(batch["text"])
            items = index.passage_item[passages]
            run_starts, match_counts = find_runs(rows, items)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows[run_starts]),
                    "text_hash": batch["text_hash"].take(rows[run_starts]),
                    "item_id": item_ids.take(items[run_starts]),
                    "distance": np.minimum.reduceat(distances, run_starts),
                    "coverage": match_counts
                    / np.diff(index.first_passage)[items[run_starts]],
                }
            )

    matches = checkpoint(
        texts.mapInArrow(search_partition, template_df.schema.toNullable())
    )
    broadcast_index.destroy()
    return matches
