"""An exact Jaccard self-join on word shingles, using prefix trees distributed across Spark tasks.

Text is lowercased (A to Z only) and split on ASCII whitespace. A document's set contains its distinct
shingles, or its whole word sequence if that is shorter than one shingle. Null or blank text yields the
empty set and matches nothing. The similarity threshold is inclusive.

Each set is indexed in one tree, keyed by its smallest shared shingle; oversized trees are split into
partitions of bounded size. Two similar sets share a token early in the global order, so a set only has
to probe the trees that contain one of its prefix tokens (prefix filtering).

Ids are integers. Rows with the same id are treated as one document, represented by its largest set. Rows
with a null id can't be referenced in a pair and are excluded from the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from hearthlake.llm.bloom import build_bloom_filter
from hearthlake.llm.columns import named, sanitize_text, unique_column_name
from hearthlake.llm.prefix_tree import OrderedSet, PrefixTree
from hearthlake.llm.shingles import (
    SET_KEY,
    SimilarityConfig,
    fingerprint_sets,
    build_ordered_sets,
)
from hearthlake.llm.tasks import batch_by_weight, map_batches
from hearthlake.operators.components import with_component
from hearthlake.operators.joins import join_group_summary, skew_join
from hearthlake.storage.scratch import materialize

# Trees above this size are partitioned. Each set counts as its tokens plus a fixed overhead for the nodes it adds.
TREE_TOKENS = 400_000
TOKENS_PER_SET = 1000
# Memory budget for one batch of probes.
SEARCH_BYTES = 16 << 20


def find_near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per document: doc_id, n_shingles and component_id, the smallest id in its connected component.

    Pairs that are already connected are skipped, so the cost of a large near-duplicate cluster is roughly linear
    in its size rather than quadratic. The first pass self-joins each tree, which connects nearly all of such a
    cluster. The second pass searches wherever different components still share a prefix token.
    """
    members, sets = _prepare_candidate_sets(docs, id_col, text_col, similarity)
    nodes = sets.select("doc_id")
    # A second, independent tree key reconnects clusters that the first key splits up.
    placed = _place(sets, array_min("tokens.token"), array_max("tokens.token"))
    leaders = (
        placed.where(col("parts") > 1)
        .select("home", "part", col("leader").alias("doc_id"))
        .distinct()
    )
    assignments = _assign_to_trees(placed, leaders).withColumn("label", col("doc_id"))
    labels = materialize(
        with_component(
            nodes,
            "doc_id",
            _find_links(assignments, sets, similarity, spanning=True),
            "label",
        )
    )

    assignments = _assign_cross_label_candidates(
        sets, placed.where(col("choice") == 0).join(labels, "doc_id"), similarity
    )
    merged = with_component(
        nodes.toDF("label"),
        "label",
        _find_links(assignments, sets, similarity, spanning=True),
        "root",
    )
    roots = skew_join(labels, merged, ["label"]).select(
        col("doc_id").alias("representative"), "root"
    )
    component = coalesce("root", "representative").alias("component_id")
    return skew_join(members, roots, ["representative"]).select(
        "doc_id", "n_shingles", component
    )


def find_similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives (low_id, high_id) and the members (doc_id, n_shingles, representative).

    Documents with identical sets all match each other and share one representative, the smallest of their ids.
    """
    members, sets = _prepare_candidate_sets(docs, id_col, text_col, similarity)
    placed = _place(sets, array_min("tokens.token")).withColumn("label", col("doc_id"))
    links = _find_links(
        _assign_cross_label_candidates(sets, placed, similarity),
        sets,
        similarity,
        spanning=False,
    )
    pairs = links.select(
        least("one", "other").alias("low_id"), greatest("one", "other").alias("high_id")
    )
    return pairs.distinct(), members


def count_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other documents each one matches, to the members from `find_similar_pairs`.

    Each pair is weighted by the number of exact duplicates on its other side, so duplicates are never exploded into pairs.
    """
    copy_counts = materialize(
        members.groupBy("representative").agg(count("*").alias("copies"))
    )
    edges = pairs.selectExpr(
        "stack(2, low_id, high_id, high_id, low_id) AS (representative, other)"
    )
    neighbor_counts = skew_join(
        materialize(edges), copy_counts.toDF("other", "copies"), ["other"], "inner"
    ).drop("other")
    link_counts = neighbor_counts.unionByName(
        copy_counts.withColumn("copies", col("copies") - 1)
    )
    totals = link_counts.groupBy("representative").agg(F.sum("copies").alias("n_links"))
    return skew_join(members, totals, ["representative"]).select(
        *members.columns, "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Deduplicate by keeping rows whose id is the smallest in their component, or null. Columns are unchanged.

    A Bloom filter of the duplicate ids limits the shuffle to rows that might be duplicates.
    """
    components = find_near_duplicate_components(docs, id_col, text_col, similarity)
    key = unique_column_name(docs, "key")
    duplicates = materialize(
        components.where(col("doc_id") != col("component_id")).select(
            col("doc_id").alias(key)
        )
    )
    keyed = docs.withColumn(key, named(id_col).cast("long"))
    is_candidate = build_bloom_filter(duplicates, xxhash64(key)).might_hold(
        xxhash64(key)
    ) & isnotnull(key)
    return (
        keyed.where(~is_candidate)
        .drop(key)
        .unionAll(
            keyed.where(is_candidate).join(duplicates, key, "left_anti").drop(key)
        )
    )


def _prepare_candidate_sets(
    docs: DataFrame, id_col: str, text_col: str, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative, and the ordered sets of the representatives that may have a match."""
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    fingerprints = materialize(fingerprint_sets(texts, similarity))
    non_empty = fingerprints.where(col("n_shingles") > 0)
    representatives = non_empty.groupBy(*SET_KEY, "n_shingles").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_ids = representatives.select(*SET_KEY, col("doc_id").alias("first_id"))
    representative = coalesce("first_id", "doc_id").alias("representative")
    members = skew_join(fingerprints, first_ids, SET_KEY).select(
        "doc_id", "n_shingles", representative
    )
    return members, materialize(build_ordered_sets(texts, representatives, similarity))


def _place(sets: DataFrame, *tree_keys: Column) -> DataFrame:
    """Assign each set to one tree (home, part) per distinct tree key, numbered by `choice`.

    The `leader` of a partitioned key is its set with the highest mean shingle frequency.
    """
    total_frequency = aggregate(
        "tokens",
        lit(0.0),
        lambda acc, token: acc + token["frequency"] * token["weight"],
    )
    keyed = sets.select(
        "doc_id",
        (F.size("tokens") + TOKENS_PER_SET).alias("load"),
        (total_frequency / col("n_shingles")).alias("typicality"),
        posexplode(array_distinct(array(*tree_keys))).alias("choice", "home"),
    )
    keyed = materialize(keyed)
    key_stats = keyed.groupBy("home").agg(
        ceil(F.sum("load") / TREE_TOKENS).alias("parts"),
        F.max(struct("typicality", "doc_id"))["doc_id"].alias("leader"),
    )
    placed = join_group_summary(
        keyed, key_stats.where(col("parts") > 1), ["home"]
    ).fillna({"parts": 1})
    return placed.withColumn("part", pmod(xxhash64("doc_id"), "parts"))


def _assign_to_trees(stored: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the distinct set-to-tree assignments with a `stored` flag. A stored set also probes its own tree."""
    build_side = stored.select(*probes.columns, lit(True).alias("stored"))
    assignments = build_side.unionAll(probes.withColumn("stored", lit(False)))
    return assignments.groupBy(*probes.columns).agg(bool_or("stored").alias("stored"))


def _prefix_length(max_unmatched: Column) -> Column:
    """Count the tokens that start within the first `max_unmatched` + 1 shingles. Unshared shingles sort first."""

    def make_state(length: Column, remaining: Column) -> Column:
        return struct(length.alias("length"), remaining.alias("room"))

    def update_state(acc: Column, weight: Column) -> Column:
        return make_state(
            acc["length"] + (acc["room"] >= 0).cast("int"), acc["room"] - weight
        )

    n_unshared = aggregate(
        "tokens.weight", col("n_shingles"), lambda acc, weight: acc - weight
    )
    return aggregate(
        "tokens.weight", make_state(lit(0), max_unmatched - n_unshared), update_state
    )["length"]


def _assign_cross_label_candidates(
    sets: DataFrame, placed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return tree assignments that co-locate every candidate pair of sets with different labels.

    Similar sets share a token that is in both of their prefixes and in the short prefix of the smaller set.
    Sets with a token's most common label don't probe other trees for it, since every pair has a side with another label.
    """
    size = col("n_shingles")
    prefixes = sets.select(
        "doc_id",
        F.slice("tokens.token", 1, _prefix_length(similarity.spare(size))).alias(
            "prefix"
        ),
        _prefix_length(similarity.spare_as_smaller(size)).alias("short_length"),
    )
    postings = (
        materialize(
            prefixes.join(placed.select("doc_id", "home", "part", "label"), "doc_id")
        )
        .select("*", posexplode("prefix").alias("position", "token"))
        .select(
            "token",
            "doc_id",
            "home",
            "part",
            "label",
            (col("position") < col("short_length")).alias("early"),
        )
    )
    label_stats = postings.groupBy("token", "label").agg(
        count("*").alias("sets"), bool_or("early").alias("early")
    )
    cross_label_tokens = (
        label_stats.groupBy("token")
        .agg(
            F.max(struct("sets", "label"))["label"].alias("commonest"),
            ((count("*") > 1) & bool_or("early")).alias("open"),
        )
        .where("open")
    )
    postings = materialize(
        join_group_summary(postings, cross_label_tokens, ["token"]).where("open")
    )
    trees = postings.groupBy("token", "home", "part").agg(
        bool_or("early").alias("early_there")
    )
    probe_tokens = postings.where(col("label") != col("commonest")).select(
        "token", "doc_id", "label", "early"
    )
    # A token outside the probe's short prefix only joins to trees where it is in a stored set's short prefix.
    tree_lookup = trees.withColumn(
        "early", explode(array_distinct(array(lit(True), ~col("early_there"))))
    )
    probes = skew_join(probe_tokens, tree_lookup, ["token", "early"], "inner").select(
        "home", "part", "doc_id", "label"
    )
    return _assign_to_trees(postings, probes)


def _find_links(
    assignments: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return links (one, other) between labels. If `spanning`, a tree skips links between already connected labels."""
    array_cols = [
        col("tokens")[name].alias(name) for name in ("frequency", "token", "weight")
    ]
    joined = assignments.join(
        sets.select("doc_id", "n_shingles", *array_cols), "doc_id"
    )
    sorted_df = joined.repartition("home", "part").sortWithinPartitions(
        "home", "part", desc("stored"), "doc_id"
    )
    return map_batches(
        sorted_df,
        partial(_search_trees, similarity.percent, spanning),
        "one long, other long",
    )


class _TreeAssignment(NamedTuple):
    tree: tuple[int, int]
    stored: bool
    label: int
    set: OrderedSet


def _read_assignments(batch: pa.RecordBatch) -> Iterator[_TreeAssignment]:
    scalars = [
        batch[name].to_pylist()
        for name in ("home", "part", "stored", "label", "doc_id", "n_shingles")
    ]
    arrays = [
        batch[name].flatten().to_numpy() for name in ("frequency", "token", "weight")
    ]
    ends = np.cumsum(batch["token"].value_lengths()).tolist()
    for tree_key, part, is_stored, label, doc_id, size, start, end in zip(
        *scalars, [0, *ends], ends
    ):
        yield _TreeAssignment(
            (tree_key, part),
            is_stored,
            label,
            OrderedSet(doc_id, size, *(values[start:end] for values in arrays)),
        )


def _search_trees(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    assignments = chain.from_iterable(map(_read_assignments, batches))
    by_tree = groupby(assignments, key=lambda row: row.tree)
    links = chain.from_iterable(
        _search_tree(tree_assignments, percent, spanning)
        for _, tree_assignments in by_tree
    )
    for batch in batch_by_weight(links, lambda link: 1, 10_000):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*batch)],
            ["one", "other"],
        )


def _search_tree(
    assignments: Iterator[_TreeAssignment], percent: int, spanning: bool
) -> Iterator[tuple[int, int]]:
    """Build one tree from the stored sets, which must come first, then probe it with all assigned sets in batches."""
    for is_stored, probes in groupby(assignments, key=lambda row: row.stored):
        if is_stored:
            probes = stored = list(probes)
            tree = PrefixTree([row.set for row in stored])
        for batch in batch_by_weight(
            probes, lambda row: len(tree) + 64 * len(row.set.tokens), SEARCH_BYTES
        ):
            labels = np.array([row.label for row in (*stored, *batch)])
            yield from _probe_tree(
                tree, [row.set for row in batch], labels, percent, spanning
            )


def _probe_tree(
    tree: PrefixTree,
    probes: list[OrderedSet],
    labels: np.ndarray,
    percent: int,
    spanning: bool,
) -> Iterator[tuple[int, int]]:
    stored_labels, probe_labels = np.split(labels, [len(tree.sets)])

    def labels_differ(set_indices: np.ndarray, active_probes: np.ndarray) -> np.ndarray:
        subtree_labels = stored_labels[set_indices]
        return (probe_labels[active_probes] != subtree_labels[0]) | (
            subtree_labels != subtree_labels[0]
        ).any()

    for set_idx, matches in tree.search(probes, percent, labels_differ):
        stored_label = int(stored_labels[set_idx])
        for label in set(probe_labels[matches].tolist()) - {stored_label}:
            yield stored_label, label
            if spanning:
                labels[labels == label] = stored_label
