"""Near-duplicate detection using a grouped prefix join on the Jaccard similarity of word shingles.

Documents with the same prefix and size form a group. Group pairs are pruned by the prefix, length and
positional filters before being expanded into member pairs and verified (Bouros, Ge and Mamoulis,
"Spatio-Textual Similarity Joins", 2012).

A cluster of a million near duplicates has too many edges to enumerate, so the join runs in two passes.
The first pairs each group only with the leader of each of its prefix tokens, which connects most of a
cluster with linear work. The second checks all remaining candidate pairs that span different
components. A pair is therefore skipped only if its documents are already connected.

Joins on set, group, token and component are salted because any of these keys may be heavily skewed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from shelfrank.functions import exprs
from shelfrank.llm.components import connected_components
from shelfrank.llm.corpus import deduplicate_by_id, quote_columns, stored
from shelfrank.llm.shingles import build_shingle_sets
from shelfrank.operators.joins import (
    grid_join,
    find_hot_keys,
    join_with_salts,
    salted_join,
)
from shelfrank.session import checkpoint, compute_task_count

_MIN_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 500_000


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest id in its cluster).

    Clusters are connected components, where two documents share an edge if the Jaccard similarity of
    their shingle sets is at least `threshold`. Shingles are compared by hash. Words are split on ASCII
    whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is a single shingle,
    and null or blank text matches nothing. Rows with a null id are dropped, rows sharing an id are
    deduplicated by keeping the greatest text, and other columns are ignored.
    """
    return _compute_clusters(deduplicate_by_id(docs), shingle_words, threshold)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the smallest-id row of each `cluster_near_duplicates` cluster, plus all rows with a null id."""
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _compute_clusters(unique_docs, shingle_words, threshold)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    deduplicated = unique_docs.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return deduplicated.select(*quote_columns(docs.columns)).union(
        docs.filter("doc_id IS NULL")
    )


def _compute_clusters(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = stored(
        build_shingle_sets(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"), shingle_words, ratio
        )
    )
    candidate_sets = shingle_sets.filter("n_prefix > 0")
    n_sets, n_postings = candidate_sets.selectExpr(
        "count(*)", "coalesce(sum(n_prefix), 0)"
    ).first()

    distinct_sets = candidate_sets.groupBy("group_key", "set_key").agg(
        *exprs("min(doc_id) AS member")
    )
    group_heads = distinct_sets.groupBy("group_key").agg(*exprs("min(member) AS head"))
    members = _materialize_rows(
        salted_join(distinct_sets, group_heads, "group_key").drop("group_key"), n_sets
    )
    postings = _build_group_postings(candidate_sets, members, ratio, n_postings)

    leader_edges = _verify_pairs(
        _materialize_rows(_pairs_with_leaders(postings, members, ratio), n_sets),
        candidate_sets,
        ratio,
    )
    members = _materialize_rows(
        _merge_components(members.selectExpr("*", "member AS component"), leader_edges),
        n_sets,
    )
    remaining_pairs = _materialize_rows(
        _cross_component_candidates(postings, members, ratio, n_postings), n_sets
    )
    if not remaining_pairs.isEmpty():
        remaining_edges = _verify_pairs(
            _expand_part_pairs(remaining_pairs, members), candidate_sets, ratio
        )
        members = _merge_components(
            members,
            remaining_edges.selectExpr(
                "a_part.component AS a", "b_part.component AS b"
            ),
        )

    clustered = salted_join(
        candidate_sets.select("doc_id", "n_shingles", "set_key"), members, "set_key"
    )
    clustered = clustered.selectExpr(
        "doc_id", "n_shingles", "component AS component_id"
    )
    return clustered.union(
        shingle_sets.filter("n_prefix = 0").select("doc_id", "n_shingles", "doc_id")
    )


def _materialize_rows(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Checkpoint a narrow DataFrame for reuse, sizing partitions by row count rather than corpus size."""
    n_partitions = compute_task_count(
        df.sparkSession, estimated_rows, _MIN_ROWS_PER_TASK, _MOST_ROWS_PER_TASK
    )
    return checkpoint(df.repartition(n_partitions))


def _build_group_postings(
    candidate_sets: DataFrame, members: DataFrame, ratio: Fraction, n_postings: int
) -> DataFrame:
    """Build prefix token postings for each group, identified by its smallest member id, `head`.

    `rest` counts a set's shingles from the token onward. A token's `leader` is the group with the fewest
    shingles rarer than that token, which is closest to the cluster centre. Tokens outside every group's
    index prefix are dropped. Tokens unique to one group are also dropped, except for the group's first
    token, which is needed to pair the group with itself.
    """
    group_heads = members.filter("member = head").select("head")
    prefixes = candidate_sets.selectExpr(
        "doc_id AS head",
        "n_shingles AS size",
        "size(tokens) AS n_tokens",
        "slice(tokens, 1, n_prefix) AS prefix",
    )
    postings = (
        _materialize_rows(prefixes.join(group_heads, "head", "left_semi"), n_postings)
        .selectExpr("head", "size", "n_tokens", "posexplode(prefix) AS (place, token)")
        .selectExpr(
            "token", "head", "size", "n_tokens - place AS rest", "place = 0 AS is_first"
        )
    )
    leaders = postings.groupBy("token").agg(
        *exprs(
            "min(struct(size - rest, head, size, rest)) AS leader",
            f"bool_or({_in_index_prefix(ratio)}) AND (count(*) > 1 OR bool_or(is_first)) AS used",
        )
    )
    with_leaders = salted_join(postings, leaders.filter("used"), "token").selectExpr(
        "token",
        "head",
        "size",
        "rest",
        "struct(leader.head, leader.size, leader.rest) AS leader",
    )
    return _materialize_rows(with_leaders, n_postings)


def _positional_filter(a_prefix: str, b_prefix: str, ratio: Fraction) -> str:
    """Build a predicate checking that enough shingles remain on both sides. Implies the length filter."""
    scaled_min_overlap = f"{ratio.numerator} * ({a_prefix}size + {b_prefix}size)"
    return f"{ratio.numerator + ratio.denominator}L * least({a_prefix}rest, {b_prefix}rest) >= {scaled_min_overlap}"


def _in_index_prefix(ratio: Fraction) -> str:
    """Build a predicate for postings in the shorter index prefix, used to match equal or larger sets.

    Pages whose shared boilerplate is too small to meet the threshold have none of it in this prefix, so
    they are never paired, regardless of how many there are.
    """
    return _positional_filter("", "", ratio)


def _pairs_with_leaders(
    postings: DataFrame, members: DataFrame, ratio: Fraction
) -> DataFrame:
    """Pair each member `a` with the head `b` of its own group and of each of its tokens' leader groups."""
    leader_pairs = postings.filter(_positional_filter("", "leader.", ratio)).selectExpr(
        "head", "leader.head AS b"
    )
    group_pairs = leader_pairs.union(members.select("head", "head")).distinct()
    return (
        salted_join(members, group_pairs, "head")
        .selectExpr("member AS a", "b")
        .filter("a <> b")
    )


def _cross_component_candidates(
    postings: DataFrame, members: DataFrame, ratio: Fraction, n_postings: int
) -> DataFrame:
    """Return pairs of parts from different components that pass the filters.

    A part is the subset of a group's members in one component. The left side of the join holds only
    index prefix postings and is the smaller set of each pair. Those in a token's largest component get a
    separate join key (`lane`) that the component does not probe, which avoids joining it with itself.
    """
    parts = salted_join(
        members.select("head", "component").distinct(), postings.drop("leader"), "head"
    )
    counts_by_token = parts.groupBy("token", "component").count().groupBy("token")
    token_stats = counts_by_token.agg(
        *exprs(
            "max(struct(count, component)).component AS largest", "count(*) AS parties"
        )
    )
    parts = salted_join(parts, token_stats.filter("parties > 1"), "token").selectExpr(
        "token",
        "struct(head, component) AS part",
        "size",
        "rest",
        "component = largest AS in_largest",
    )
    parts = _materialize_rows(parts, n_postings)

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {side}_{column}" for column in ("part", "size", "rest")
        )
        return df.selectExpr("struct(token, lane) AS meeting", *aliased_columns)

    indexed = parts.filter(_in_index_prefix(ratio)).selectExpr(
        "*", "in_largest AS lane"
    )
    probes = parts.selectExpr(
        "*", "explode(if(in_largest, array(false), array(false, true))) AS lane"
    )
    is_smaller = (
        "a_size < b_size OR a_size = b_size AND a_part.component < b_part.component"
    )
    return (
        grid_join(
            prepare_join_side(indexed, "a"), prepare_join_side(probes, "b"), "meeting"
        )
        .filter(
            f"a_part.component <> b_part.component AND ({is_smaller}) AND {_positional_filter('a_', 'b_', ratio)}"
        )
        .select("a_part", "b_part")
        .distinct()
    )


def _expand_part_pairs(part_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of parts into all of its member pairs (`a`, `b`)."""
    pairs = part_pairs
    for side in "ab":
        side_members = members.selectExpr(
            f"member AS {side}", f"struct(head, component) AS {side}_part"
        )
        pairs = checkpoint(grid_join(pairs, side_members, f"{side}_part"))
    return pairs


def _verify_pairs(
    pairs: DataFrame, candidate_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Filter materialized pairs to those meeting the Jaccard threshold. Both joins use the same salts."""
    hot_keys = find_hot_keys(
        pairs.selectExpr("explode(array(a, b)) AS doc_id"), "doc_id"
    )
    # Spark would infer this filter for only one side, which would prevent reusing the shuffle for both.
    with_sets = pairs
    shingle_sets = candidate_sets.select("doc_id", "n_shingles", "tokens").filter(
        "n_shingles IS NOT NULL"
    )
    for side in "ab":
        joined = join_with_salts(
            with_sets.selectExpr("*", f"{side} AS doc_id"),
            shingle_sets,
            "doc_id",
            hot_keys,
        )
        with_sets = joined.selectExpr(
            *with_sets.columns, f"n_shingles AS {side}_size", f"tokens AS {side}_set"
        )
    overlap = "size(array_intersect(a_set, b_set))"
    meets_threshold = f"{ratio.numerator + ratio.denominator}L * {overlap} >= {ratio.numerator} * (a_size + b_size)"
    return with_sets.filter(meets_threshold).select(*pairs.columns)


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components `a` and `b` of every edge and update each member's `component`."""
    roots = connected_components(edges).withColumnRenamed("node", "component")
    return salted_join(members, roots, "component", "left").selectExpr(
        "set_key", "member", "head", "coalesce(root, component) AS component"
    )
