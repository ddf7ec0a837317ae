"""Test the prefix-filter join and connected components against a brute-force all-pairs baseline."""

import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from formcurve.llm import jaccard, queries
from formcurve.llm.components import connected_components
from formcurve.llm.jaccard import jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    WORD_PATTERN,
    create_documents_df,
    generate_prose,
    read_sample_rows,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_clusters(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    shingles, min_similarity = {}, Fraction(threshold)
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted(
        (key, len(shingles[key]), min(clusters[key]), degrees[key]) for key in shingles
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choices(
            ["x", "y"], k=rng.randrange(2)
        )
    return " ".join(words)


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (1, "0.5")])
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, width, threshold
):
    rng = random.Random(5)
    passage = generate_prose(0, 70)
    long_text = generate_prose(1, 150_000)
    near_duplicates = [
        apply_random_edits(generate_prose(2, 120), rng, rng.randrange(5))
        for _ in range(120)
    ]
    chain = [
        " ".join(generate_prose(3, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_prose(seed, rng.randrange(20))}" for seed in range(10, 70)
    ]
    short_texts = [
        generate_prose(seed, rng.randrange(9), vocabulary=4) for seed in range(80)
    ]
    threshold_texts = [
        " ".join(generate_prose(4, 23).split()[:num_words])
        for num_words in (23, 20, 19)
    ]
    texts = [
        *near_duplicates,
        *chain,
        *shared_prefix_texts,
        *short_texts,
        *threshold_texts,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    texts += [long_text, apply_random_edits(long_text, rng, 40)]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_rows = list(texts_by_id.items())[::7]
    ids, input_texts = zip(
        *texts_by_id.items(), *duplicate_rows, (None, near_duplicates[0])
    )
    docs_df = create_documents_df(spark, input_texts, ids)
    expected = brute_force_jaccard_clusters(texts_by_id, width, threshold)
    result_df = jaccard_components(docs_df, width, float(threshold), 16)
    assert sorted(map(tuple, result_df.collect())) == expected
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 2)
    result_df = jaccard_components(
        docs_df, width, float(threshold), 2, count_links=False
    )
    assert sorted(map(tuple, result_df.collect())) == [row[:3] for row in expected]


def test_large_cluster_verifies_few_pairs_without_link_counts(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, min_similarity)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    docs_df = create_documents_df(
        spark, [f"{generate_prose(2, 100)} copy{index}" for index in range(2000)]
    )
    result_df = jaccard_components(docs_df, block_members=4, count_links=False)
    assert result_df.groupBy("component_id").count().collect() == [(0, 2000)]
    assert sum(pair_counts) <= 2 * 2000 / 4


def test_fallback_finds_links_missed_by_neighbour_pass(spark, monkeypatch):
    original_neighbours = jaccard._neighbours
    monkeypatch.setattr(
        jaccard, "_neighbours", lambda index_df: original_neighbours(index_df).limit(0)
    )
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 1)
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_prose(n % 2, 120), rng, rng.randrange(6))
        for n in range(90)
    ]
    result_df = jaccard_components(
        create_documents_df(spark, texts), block_members=1, count_links=False
    )
    expected = brute_force_jaccard_clusters(dict(enumerate(texts)), 5, "0.8")
    assert sorted(map(tuple, result_df.collect())) == [row[:3] for row in expected]


def test_clusters_documents_sharing_both_hot_and_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "HOT_SHINGLES", 200)
    rng = random.Random(2)
    passage = generate_prose(0, 40)
    texts = [
        apply_random_edits(f"{passage} {generate_prose(1 + n // 3, 60)}", rng, n % 3)
        for n in range(60)
    ]
    expected = brute_force_jaccard_clusters(dict(enumerate(texts)), 5, "0.8")
    assert 20 <= len({component for _, _, component, _ in expected}) < 40
    assert (
        sorted(
            map(tuple, jaccard_components(create_documents_df(spark, texts)).collect())
        )
        == expected
    )


def test_sample_data_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    result_df = queries.near_duplicates(spark, SAMPLE_DIR)
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_clusters(
        texts, 4, "0.85"
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 300),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 201), 100)


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_table(spark, count_links):
    assert (
        jaccard_components(
            create_documents_df(spark, []), count_links=count_links
        ).collect()
        == []
    )
