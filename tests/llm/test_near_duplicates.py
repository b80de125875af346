import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from renewlens.llm.components import connected_components
from renewlens.llm.forest import LSHForest, assign_leaf_ids
from renewlens.llm.near_duplicates import group_near_duplicates
from renewlens.llm.prefix_filter import PrefixFilter
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_multiset, make_df, collect_tuples


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def find_similar_pairs(shingle_sets, percent):
    return {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    }


def brute_force_deduplicate(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]
    roots = find_component_roots(
        range(len(rows)), find_similar_pairs(shingle_sets, percent)
    )
    return Counter(
        (doc_id, len(shingle_sets[n]), rows[roots[n]][0], doc_id == rows[roots[n]][0])
        for n, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, "stuvwxyz")
    return " ".join(words)


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    included_base, excluded_base, shared_prefix, chained_text = (
        generate_text(rng, 120) for _ in range(4)
    )
    texts = [included_base] * 30 + [included_base.upper().replace(" ", " \n")]
    texts += [
        apply_random_edits(rng, included_base, rng.randint(1, 5)) for _ in range(90)
    ]
    texts += [
        apply_random_edits(rng, excluded_base, rng.randint(1, 3)) for _ in range(40)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 60))}" for _ in range(60)
    ]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(30)
    ]
    texts += [
        long_text := generate_text(rng, 60_000),
        apply_random_edits(rng, long_text, 300),
        "two words",
        "Two  words",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    grouped = group_near_duplicates(
        make_documents_df(spark, rows),
        shingle_words=width,
        threshold=percent / 100,
        forest=LSHForest(block_rows=32),
    )
    assert collect_multiset(grouped.drop("text_hash")) == brute_force_deduplicate(
        rows, width, percent
    )


def test_prefix_filter_has_no_false_negatives_and_skips_connected_pairs(spark):
    rng = random.Random(9)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(80)]
    shingles_df = make_df(
        spark,
        "node long, shingles array<long>",
        list(enumerate(map(sorted, shingle_sets))),
    )
    roots = make_df(spark, "node long, root long", [(node, 0) for node in range(1, 20)])
    candidates = set(
        collect_tuples(PrefixFilter(shingles_df, Fraction(7, 10)).pairs_across(roots))
    )
    assert {
        (a, b) for a, b in find_similar_pairs(shingle_sets, 70) if b >= 20
    } <= candidates
    assert all(b >= 20 for _, b in candidates) and len(candidates) < 80 * 79 / 4


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(10).sample(range(1000), 90)
    edges = [*zip(nodes[:39], nodes[1:40]), *((nodes[40], leaf) for leaf in nodes[40:])]
    roots = connected_components(make_df(spark, "a long, b long", edges))
    expected = find_component_roots(nodes, edges)
    assert collect_multiset(roots) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_only_oversized_leaves_are_split():
    common_prefix_lengths = np.array([4, 9, -1, 4, 6, 8, 5, 7, 4])
    assert assign_leaf_ids(common_prefix_lengths, leaf_size=3).tolist() == [
        0,
        0,
        0,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
    ]
