import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import queries
from riskframe.llm.components import connected_components, find_local_roots
from riskframe.llm.jaccard_join import drop_near_duplicates, jaccard_join
from riskframe.llm.lsh_forest import DIGITS, MIN_DEPTH, LshForest
from riskframe.llm.shingles import jaccard_similarities
from riskframe.operators import joins
from tests.llm.support import (
    make_edge_case_documents,
    replace_random_words,
    collect_doc_ids,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, make_df


def expected_similar_pairs(
    texts: dict[int, str | None], shingle_words: int = 5, threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    words_by_id = {
        doc_id: (text or "").lower().split() for doc_id, text in sorted(texts.items())
    }
    shingles = {
        doc_id: {
            tuple(w[i : i + shingle_words])
            for i in range(max(len(w) - shingle_words + 1, 1))
        }
        for doc_id, w in words_by_id.items()
        if w
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in itertools.combinations(shingles, 2)
    }
    jaccard = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in jaccard.items()
        if similarity >= threshold
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def expected_clusters(texts: dict[int, str | None], **options) -> list[tuple]:
    edges = expected_similar_pairs(texts, **options)
    cluster_ids = reference_connected_components(texts, edges)
    degrees = Counter(itertools.chain(*edges))
    return [
        (doc_id, cluster_ids[doc_id], degrees[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id in texts
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus with a dense cluster plus outliers, a chain of successive edits, a shared passage and short texts."""
    base_text = generate_text(0, 220)
    shared_passage = generate_text(1, 100)
    texts = [
        replace_random_words(base_text, 1 + (seed % 4 == 0) * (seed % 5), seed)
        for seed in range(70)
    ] + [base_text, base_text.upper()] * 3
    texts += itertools.accumulate(
        range(100, 130),
        lambda text, seed: replace_random_words(text, 3, seed),
        initial=generate_text(2, 200),
    )
    texts += [
        f"{shared_passage} {generate_text(seed, 4 + seed % 30)}"
        for seed in range(200, 260)
    ]
    texts += [*texts[60:130:7], "two words", "Two\nwords", "two", "", None, None]
    texts += [generate_text(seed, 40) for seed in range(300, 330)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("block_sets", "broadcast_bytes"), [(500, 2**26), (9, 0)])
def test_clusters_and_pairs_match_brute_force(
    spark, monkeypatch, block_sets, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = dict(enumerate(make_near_duplicate_corpus()))
    join_result = jaccard_join(
        make_documents_df(spark, list(texts.values())), block_sets=block_sets
    )
    assert_rows_equal(join_result.classes(), expected_clusters(texts))

    expected_pairs = expected_similar_pairs(texts)
    actual_pairs = {
        (left, right): similarity
        for left, right, similarity in join_result.pairs().collect()
    }
    members = sorted(join_result.membership().collect())
    implied_pairs = {
        (a.doc_id, b.doc_id)
        for a, b in itertools.combinations(members, 2)
        if a.set_id == b.set_id
        or (a.clique_id is not None and a.clique_id == b.clique_id)
        or tuple(sorted((a.set_id, b.set_id))) in actual_pairs
    }
    assert implied_pairs == set(expected_pairs) and all(
        expected_pairs[pair] == similarity for pair, similarity in actual_pairs.items()
    )
    assert any(member.clique_id is not None for member in members) == (block_sets == 9)


def test_large_clique_is_counted_without_pairwise_comparison(spark):
    base_text = generate_text(0, 150)
    join_result = jaccard_join(
        make_documents_df(
            spark, [replace_random_words(base_text, 1, seed) for seed in range(3000)]
        ),
        block_sets=100,
    )
    assert join_result.cells.count() == 0
    assert_rows_equal(
        join_result.classes(),
        [(doc_id, 0, 2999, doc_id == 0) for doc_id in range(3000)],
    )


def test_large_sparse_component_is_clustered_with_linear_work(spark):
    base_text = generate_text(0, 150)
    texts = [
        *(replace_random_words(base_text, 3, seed) for seed in range(3000)),
        base_text,
    ]
    assert not expected_similar_pairs(dict(enumerate(texts[:2])))
    join_result = jaccard_join(
        make_documents_df(spark, texts), block_sets=100, all_links=False
    )
    # Only a few outliers are compared with the star cluster. An all-pairs comparison would replicate each set to 30 cells.
    assert join_result.cells.count() < 4 * len(texts)
    assert_rows_equal(
        join_result.classes(), [(doc_id, 0, doc_id == 0) for doc_id in range(3001)]
    )


def test_star_clustering_keeps_same_documents_as_brute_force(spark):
    texts = make_near_duplicate_corpus()
    expected_ids = [
        doc_id
        for doc_id, _, _, is_representative in expected_clusters(dict(enumerate(texts)))
        if is_representative
    ]
    assert (
        collect_doc_ids(
            drop_near_duplicates(make_documents_df(spark, texts), block_sets=9)
        )
        == expected_ids
    )


def test_includes_pair_exactly_at_threshold_with_custom_settings(spark):
    texts = ["a b c d", "a b c e", "a b f g", "x y", "x"]
    join_result = jaccard_join(
        make_documents_df(spark, texts), shingle_words=2, threshold=0.5
    )
    assert join_result.pairs().collect() == [(0, 1, 0.5)]


def test_query_matches_brute_force(spark, small_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small_data, "documents")
    }
    assert_rows_equal(
        queries.near_duplicate_classes(spark, small_data), expected_clusters(texts)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    extra_df = make_df(
        spark,
        [
            (8, replace_random_words(generate_text(4, 200_000), 50, 0)),
            (9, "one"),
            (9, "another"),
        ],
        "doc_id long, text string",
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.unionByName(extra_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == docs_df.columns and collect_doc_ids(
        deduplicated_df
    ) == [1, 2, 3, 4, 5, 5, 6, 9, 9, None, None]
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_lsh_forest_meets_target_recall_and_keeps_high_collision_trees_deep():
    forest = LshForest(0.8, 0.95)
    rng = np.random.default_rng(0)
    depths = forest.depths(
        {(0, depth): 10.0 ** (14 - depth) for depth in range(MIN_DEPTH, DIGITS + 1)},
        sets=1000,
    )
    assert depths[0] == DIGITS > max(depths[1:])
    assert 0.95 <= 1 - math.prod(1 - 0.8**depth for depth in depths) < 0.96

    def similar_pair_collides() -> bool:
        shingles = rng.integers(-(2**63), 2**63, 100)
        shifts = 8 * (DIGITS - np.array(depths))
        return (
            forest.labels(shingles[:90]) >> shifts
            == forest.labels(shingles[10:]) >> shifts
        ).any()

    assert np.mean([similar_pair_collides() for _ in range(4000)]) == pytest.approx(
        0.955, abs=0.015
    )


def test_similarities_are_exact_across_multiple_matrix_products():
    rng = np.random.default_rng(1)
    shingle_sets = [
        np.unique(rng.integers(0, 9000, size)) for size in (1, 40, 5000, 7000, 9000)
    ]
    expected = np.array(
        [
            [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    assert np.array_equal(jaccard_similarities(shingle_sets), np.triu(expected, 1))
    assert np.array_equal(
        jaccard_similarities(shingle_sets[:3], shingle_sets[3:]), expected[:3, 3:]
    )


def test_connected_components_of_long_chain_and_random_graph(spark):
    rng = random.Random(4)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *(rng.sample(range(60, 300), 2) for _ in range(150)),
    ]
    expected = reference_connected_components(range(300), edges)
    components_df = connected_components(
        make_df(
            spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
        )
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )
    assert find_local_roots(300, *np.array(edges).T).tolist() == list(expected.values())
