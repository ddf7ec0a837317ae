"""Test source targets against an iterative reference allocation, and verify the sampling design."""

import random
from collections import Counter, defaultdict

import pytest

from formcurve.llm import queries
from formcurve.llm.mixing import mix_sources, apply_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    WORD_PATTERN,
    by_id,
    create_documents_df,
    read_sample_rows,
)


def allocate_iteratively(sizes: dict, weights: dict, total_share: float) -> dict:
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        budget_per_weight = (
            total_share * sum(sizes.values()) - sum(capped.values())
        ) / sum(map(weights.get, uncapped))
        newly_capped = {
            s: 2 * sizes[s]
            for s in uncapped
            if budget_per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


def assert_mix_matches_targets(
    actual: dict, rows: list[tuple], tolerance: float
) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in rows:
        num_words = len(WORD_PATTERN.findall(text or ""))
        assert actual[doc_id]["size"] == num_words and actual[doc_id]["taken"] in (
            0,
            num_words,
            2 * num_words,
        )
        source_sizes[source] += num_words
        sampled_sizes[source] += actual[doc_id]["taken"]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = allocate_iteratively(
        source_sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted_sources)}, 1.5
    )
    for doc_id, _, source in rows:
        assert actual[doc_id]["source_size"] == source_sizes[source]
        assert actual[doc_id]["target"] == pytest.approx(targets[source])
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)


def test_sample_data_mix_matches_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_mix_matches_targets(
        by_id(queries.source_mix(spark, SAMPLE_DIR)), rows, tolerance=0.02
    )


def test_mix_handles_edge_cases_and_is_deterministic(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 100_000,
        *("w " * rng.randrange(400) for _ in range(1500)),
    ]
    sources = [
        "wordless",
        *rng.choices(["a", "a", "Z", "é", "😀", "", None], k=len(texts) - 1),
    ]
    ids = [*range(len(texts) - 1), None]
    docs_df = create_documents_df(spark, texts, ids, sources=sources)
    actual = by_id(mix_sources(docs_df, (3, 1, 2), 1.5))
    assert_mix_matches_targets(actual, list(zip(ids, texts, sources)), tolerance=0.02)
    assert (
        by_id(mix_sources(docs_df.union(docs_df).repartition(5), (3, 1, 2), 1.5))
        == actual
    )


def test_samples_have_a_fixed_size_and_unequal_probabilities(spark):
    sizes = [1, 2, 3, 4, 5, 6, 7, 8, 30] * 600
    docs_df = create_documents_df(
        spark, ["w " * n for n in sizes], sources=[f"s{n // 9}" for n in range(5400)]
    )
    actual = by_id(mix_sources(docs_df, [1], total_share=0.7, draws=1)).values()
    copies_by_source = Counter()
    copies_by_probability = defaultdict(list)
    for row in actual:
        copies_by_source[row["source"]] += row["copies"]
        copies_by_probability[round(row["probability"], 6)].append(row["copies"])
    assert len(copies_by_probability) == 9 and set(copies_by_probability[1]) == {1}
    assert set(copies_by_source.values()) == {round(sum(copies_by_probability))}
    for probability, outcomes in copies_by_probability.items():
        assert sum(outcomes) / 600 == pytest.approx(probability, abs=0.08)


def test_named_source_weights_upsample_and_drop_rows(spark):
    docs_df = create_documents_df(
        spark, ["a b", "c d", "e f"], ids=[1, None, 3], sources=["x", None, "y"]
    )
    mixed_df = apply_mix(docs_df, mix_sources(docs_df, {"x": 1, None: 2}))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.text for row in mixed_df.collect()) == {"a b": 1, "c d": 2}


def test_empty_table(spark):
    assert mix_sources(create_documents_df(spark, []), [1]).collect() == []
