from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hearthlake.llm import jaccard_join
from hearthlake.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    find_near_duplicate_components,
    find_similar_pairs,
)
from hearthlake.llm.prefix_tree import OrderedSet, PrefixTree
from hearthlake.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)


def shingles(text, width):
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * (
        len(left) + len(right) - len(left & right)
    )


def expected_components(sets, percent):
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right in combinations(sets, 2):
        if components[left] is not components[right] and meets_jaccard_threshold(
            sets[left], sets[right], percent
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def generate_adversarial_texts():
    """Generate clusters straddling the threshold, a long transitive chain, shared passages, ties and edge cases."""
    rng = random.Random(5)
    tokens = [f"w{i}" for i in range(700)]
    passages = [generate_text(100 + i, 30) for i in range(7)]
    long_text = generate_text(3, 60_000)
    texts = [
        *(
            replace_random_words(generate_text(1, 150), seed, seed % 7)
            for seed in range(90)
        ),
        *(" ".join(tokens[start : start + 104]) for start in range(0, 400, 13)),
        *(" ".join(rng.sample(passages, rng.randint(4, 7))) for _ in range(50)),
        *(f"{passages[0]} {generate_text(200 + seed, seed)}" for seed in range(1, 40)),
        *(" ".join(tokens[600:end]) for end in (644, 634, 626)),
        *(
            long_text,
            replace_random_words(long_text, 1, 300),
            "TWO words",
            "É",
            "é",
            "la la la la la la la",
            "la la la la la",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def tiny_trees(monkeypatch):
    monkeypatch.setattr(jaccard_join, "TREE_TOKENS", 12 * jaccard_join.TOKENS_PER_SET)


def test_components_match_brute_force_when_oversized_trees_are_split(
    spark, as_if_large, tiny_trees
):
    texts = generate_adversarial_texts()
    sets = {doc_id: shingles(text, 5) for doc_id, text in enumerate(texts)}
    docs_df = with_conflicting_columns(
        table(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])]),
        "n_shingles",
        "label",
    )
    expected = [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in expected_components(sets, 75).items()
    ]
    assert (
        sorted(map(tuple, find_near_duplicate_components(docs_df).collect()))
        == expected
    )


def test_pairs_and_link_counts_match_brute_force_with_custom_config(spark, tiny_trees):
    texts = generate_adversarial_texts()
    sets = [shingles(text, 2) for text in texts]
    representatives = [
        sets.index(doc_set) if doc_set else doc_id
        for doc_id, doc_set in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        table(spark, enumerate(texts)), similarity=SimilarityConfig(2, 85)
    )
    expected = [
        (a, b)
        for a, b in combinations(sorted(set(representatives)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 85)
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert [
        row.representative for row in sorted(members_df.collect())
    ] == representatives
    n_links = [
        sum(meets_jaccard_threshold(doc_set, other, 85) for other in sets)
        - bool(doc_set)
        for doc_set in sets
    ]
    assert [
        row.n_links for row in sorted(count_links(pairs_df, members_df).collect())
    ] == n_links


def test_keeps_one_document_per_component(spark):
    base = generate_text(1, 200)
    rows = [
        (7, base),
        (5, replace_random_words(base, 1, 1)),
        (9, base),
        (None, base),
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "key", "component_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in deduped_df.where("key = 'key'").collect()
    ) == Counter([5, None, 1, 2, 3, 3])


def build_ordered_sets(sets):
    token_counts = Counter(token for token_set in sets for token in token_set)
    for set_id, token_set in enumerate(sets):
        frequencies, tokens = np.array(
            sorted((token_counts[token], token) for token in token_set)
        ).T
        yield OrderedSet(
            set_id,
            len(token_set),
            frequencies,
            tokens,
            np.ones(len(token_set), np.int64),
        )


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_prefix_tree_search_matches_brute_force(percent):
    rng = random.Random(percent)
    sets = [frozenset(rng.sample(range(12), rng.randint(1, 10))) for _ in range(150)]
    ordered_sets = list(build_ordered_sets(sets))
    matches = PrefixTree(ordered_sets[:80]).search(
        ordered_sets, percent, lambda _, active: np.ones(len(active), bool)
    )
    actual = {
        (indexed_id, probe_id)
        for indexed_id, probe_ids in matches
        for probe_id in probe_ids.tolist()
    }
    assert actual == {
        (a, b)
        for a in range(80)
        for b in range(150)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    }


def test_prunes_subtree_when_probe_cannot_reach_threshold():
    prefix = np.arange(20)
    indexed = [
        OrderedSet(
            n, 21, np.append(prefix, 99), np.append(prefix, 100 + n), np.ones(21, int)
        )
        for n in range(50)
    ]
    probe = OrderedSet(50, 21, prefix[:5], prefix[:5], np.ones(5, int))
    visited_sizes = []

    def record_visit(sets, active):
        visited_sizes.append(len(sets))
        return np.ones(len(active), bool)

    assert list(PrefixTree(indexed).search([probe], 75, record_visit)) == []
    assert visited_sizes == [50]


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(5, 0)
