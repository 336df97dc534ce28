import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import jaccard_join
from shelfline.llm.crosscheck import NEAR_DUPLICATES_SQL
from shelfline.llm.jaccard_join import cluster_near_duplicates, similar_pairs
from shelfline.llm.parity_sketch import Similarity, bit_sketches
from shelfline.llm.queries import near_duplicates
from tests.llm.support import (
    assert_matches_corpus_sql,
    create_documents_df,
    edge_case_documents,
    create_edge_case_df,
    generate_text,
)
from tests.support import data_dir, collect_sorted_rows


def get_shingles(text, width=5):
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(texts, width=5, percent=75):
    shingles = {
        doc_id: get_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    return {
        (high_id, low_id)
        for low_id, high_id in combinations(shingles, 2)
        if shingles[low_id]
        and 100 * len(shingles[low_id] & shingles[high_id])
        >= percent * len(shingles[low_id] | shingles[high_id])
    }


def brute_force_clusters(texts, width=5, percent=75):
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for pair in find_similar_pairs(texts, width, percent):
        low_id, high_id = sorted(cluster_ids[doc_id] for doc_id in pair)
        if low_id != high_id:
            cluster_ids = {
                doc_id: low_id if cluster_id == high_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return {
        (doc_id, len(get_shingles(text, width)), cluster_ids[doc_id])
        for doc_id, text in texts.items()
    }


def generate_near_duplicates(seed):
    """Generate texts with lengths near band boundaries, each with variants above and below the similarity threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_text(999, 25).split()
    for text_seed, size in enumerate(
        [1, 3, 6, 7, 8, 12, 30, 60, 200, 240, 262, 300, 900, 1100]
    ):
        words = generate_text(text_seed, size).split()
        for _ in range(9):
            variant = words[: rng.randint(size * 2 // 3 + 1, size + size // 4)]
            for _ in range(rng.randint(0, size // 40)):
                variant[rng.randrange(len(variant))] = f"edit{rng.random()}"
            texts.append(
                rng.choice([" ", "\n", " \t"]).join(
                    variant + boilerplate * (rng.random() < 0.3)
                )
            )
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = list(generate_near_duplicates(1).values())[:50]
    similarity = Similarity()
    shingle_sets = similarity.shingle_sets(pa.array(texts))
    sketches = bit_sketches(shingle_sets)
    blocks = [similarity.blocks(shingles, 1)[0] for shingles in shingle_sets]
    exact_sets = [get_shingles(text) for text in texts]
    assert list(map(len, shingle_sets)) == list(map(len, exact_sets))
    for i, j in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            exact_sets[i] ^ exact_sets[j]
        )
        assert np.count_nonzero(blocks[i] != blocks[j]) <= len(
            exact_sets[i] ^ exact_sets[j]
        )


@pytest.mark.parametrize(
    "seed, width, percent, tile_bytes",
    [(1, 5, 75, 1 << 20), (2, 5, 75, 3000), (3, 2, 90, 5000)],
)
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, seed, width, percent, tile_bytes
):
    texts = generate_near_duplicates(seed)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts.items()),
        Similarity(width, percent),
        tile_bytes,
    )
    assert set(collect_sorted_rows(clusters_df)) == brute_force_clusters(
        texts, width, percent
    )


def test_finds_all_similar_pairs_of_representatives(spark):
    texts = generate_near_duplicates(4)
    pairs_df, members_df = similar_pairs(
        create_documents_df(spark, texts.items()), tile_bytes=6000
    )
    representative_ids = dict(
        collect_sorted_rows(members_df, "doc_id", "representative")
    )
    assert all(texts[doc_id] == texts[representative_ids[doc_id]] for doc_id in texts)
    assert sorted(collect_sorted_rows(pairs_df)) == sorted(
        find_similar_pairs(
            {doc_id: texts[doc_id] for doc_id in representative_ids.values()}
        )
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = generate_text(1, 20).split()
    texts = {
        1: " ".join(words[:13]),
        2: " ".join(words).upper(),
        3: " ".join(words[:16]),
        4: " ".join(words[:10]),
    }
    texts |= {5: "Émile was", 6: "émile was", 7: "Émile\tWAS "}
    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts.items()))
    assert collect_sorted_rows(clusters_df) == [
        (1, 9, 1),
        (2, 16, 1),
        (3, 12, 1),
        (4, 6, 4),
        (5, 1, 5),
        (6, 1, 6),
        (7, 1, 5),
    ]


def test_matches_shorter_text_with_fewer_probes(spark):
    # Synthetic words from the sample corpus. The last two shingles fall in blocks that the shorter text probes.
    words = "That this eredsh for, onhe stount onth the anes ntea tioninger reeder. For the".split()
    docs_df = create_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(words[:12]))]
    )
    assert sorted(collect_sorted_rows(cluster_near_duplicates(docs_df))) == [
        (1, 10, 1),
        (2, 8, 1),
    ]
    assert collect_sorted_rows(similar_pairs(docs_df)[0]) == [(2, 1)]


def test_templated_pages_avoid_all_pairs_comparison_without_losing_matches(
    spark, monkeypatch
):
    tile_row_counts = []
    original_links = jaccard_join._SimilarityJoin.links

    def links_spy(join, tiles_df, spanning):
        tile_row_counts[-1] += tiles_df.count()
        return original_links(join, tiles_df, spanning)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "links", links_spy)
    for num_pages in (300, 600):
        tile_row_counts.append(0)
        # Only the few short pages have matches: each other and the medium-length pages.
        body_lengths = {17: 20, 140: 30, 290: 30, 77: 50, 201: 52}
        texts = {
            page: f"{generate_text(-1, 240)} {generate_text(page + 2, body_lengths.get(page, 62))}"
            for page in range(num_pages)
        }
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark, texts.items()), tile_bytes=60_000
        )
        assert set(collect_sorted_rows(clusters_df)) == brute_force_clusters(texts)
        assert clusters_df.filter("component_id = 17").count() == len(body_lengths)
    assert tile_row_counts[1] < 2.5 * tile_row_counts[0]


def test_large_cluster_yields_one_edge_per_near_duplicate():
    texts = pa.chunked_array(
        [[f"{generate_text(1, 100)} copy {i}" for i in range(500)]]
    )
    assert len(list(Similarity().links(texts, np.arange(500)))) == 499


def test_handles_edge_case_rows_and_empty_input(spark):
    assert sorted(
        collect_sorted_rows(cluster_near_duplicates(create_edge_case_df(spark)))
    ) == sorted(brute_force_clusters(edge_case_documents()))
    assert collect_sorted_rows(
        cluster_near_duplicates(create_documents_df(spark, [(1, None), (2, "")]))
    ) == [(1, 0, 1), (2, 0, 2)]
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    assert_matches_corpus_sql(
        near_duplicates(spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
        NEAR_DUPLICATES_SQL,
    )
