"""Test text statistics and perplexity against Python references, and filtering against labels."""

import math
from collections import Counter, defaultdict
from statistics import median

import pytest

from formcurve.llm import queries
from formcurve.llm.kneser_ney import train_kneser_ney
from formcurve.llm.quality import evaluate_quality
from formcurve.llm.text_statistics import STATISTIC_COLUMNS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    WORD_PATTERN,
    by_id,
    create_documents_df,
    generate_noisy_text,
    generate_prose,
    read_sample_rows,
)


def compute_reference_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the Kneser-Ney recursion."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self._grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = self._discounts(Counter(counts.values()))
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == b"\xff" else 1
            counts = lower_order_counts

    def perplexity(self, text: str) -> float | None:
        content_chars = sum(not c.isascii() or c.isalnum() for c in text)
        neg_log_likelihood = -sum(
            math.log(self.probability(ngram)) for ngram in self._grams(text)
        )
        return math.exp(neg_log_likelihood / content_chars) if content_chars else None

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (followers := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            g: self.discounts[len(ngram)][min(c, 3) - 1] for g, c in followers.items()
        }
        discounted_count = followers.get(ngram, 0) - discounts.get(ngram, 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            followers.values()
        )

    def _grams(self, text: str) -> list[bytes]:
        data = b"\xff" * (self.order - 1) + text.encode()
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[k] for k in (1, 2, 3)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(0 < discount < k for k, discount in enumerate(discounts, 1)):
                return discounts
        return [0.5, 1.0, 1.5]


@pytest.mark.parametrize("frequent_entries", [1_000_000, 300])
def test_perplexity_matches_reference_regardless_of_model_split(
    spark, frequent_entries
):
    rows = [
        row for row in read_sample_rows("documents")[:60] if row["lang"] in ("en", "fr")
    ]
    texts, langs = [row["text"][:400] for row in rows], [row["lang"] for row in rows]
    model = train_kneser_ney(
        create_documents_df(spark, texts, langs=langs), 4, frequent_entries
    )
    assert len(model.frequent_part().hashes) <= frequent_entries
    reference_models = {
        lang: ReferenceKneserNey(
            [text for text, text_lang in zip(texts, langs) if text_lang == lang], 4
        )
        for lang in ("en", "fr", None)
    }
    assert sum(
        reference_models["en"].probability(b" th" + bytes([b])) for b in range(256)
    ) == pytest.approx(1)
    texts += [*EDGE_CASE_TEXTS, "in no language"]
    langs += ["en"] * len(EDGE_CASE_TEXTS) + [None]
    results = by_id(
        evaluate_quality(create_documents_df(spark, texts, langs=langs), model=model)
    )
    for doc_id, (text, lang) in enumerate(zip(texts, langs)):
        expected = reference_models[lang].perplexity(text or "")
        assert results[doc_id]["perplexity"] == (
            expected and pytest.approx(expected, rel=1e-4)
        )


def test_edge_case_rows_and_both_perplexity_bounds(spark):
    clean_texts = [generate_prose(seed, 300) for seed in range(40)] + [
        generate_prose(99, 300_000)
    ]
    repetitive_text = " ".join("ka" * length for length in range(20, 90))
    repeated_lines = "a b c\n\na b c\n \n \na b c\r\n#*$%&|<>"
    edge_cases = [
        *EDGE_CASE_TEXTS,
        repeated_lines,
        "a " * 200,
        generate_noisy_text(1, 2000),
        repetitive_text,
    ]
    texts = [*clean_texts, *edge_cases, clean_texts[0], clean_texts[0]]
    ids = [*range(len(texts) - 2), 0, None]
    result_df = evaluate_quality(
        create_documents_df(spark, texts, ids, langs=[None] * len(texts))
    )
    assert Counter(
        map(tuple, result_df.select("doc_id", *STATISTIC_COLUMNS, "kept").collect())
    ) == Counter(
        (doc_id, *compute_reference_statistics(text), text in clean_texts)
        for doc_id, text in zip(ids, texts)
    )
    noisy_row, repetitive_row = (
        result_df.filter(f"doc_id >= {len(texts) - 4}").orderBy("doc_id").collect()
    )
    assert not noisy_row.base_failed and noisy_row.perplexity > noisy_row.max_perplexity
    assert (
        not repetitive_row.base_failed
        and repetitive_row.perplexity < repetitive_row.min_perplexity
    )


def generate_corrupted_prose(seed: int) -> str:
    """Generate synthetic test prose that is deliberately corrupted with symbols."""
    return " ".join(f"{word} #*$%&" for word in generate_prose(seed, 300).split())


def test_results_are_unchanged_when_a_third_of_rows_are_duplicates(spark):
    clean_texts = [generate_prose(seed, 300) for seed in range(200)]
    corrupted_texts = [generate_corrupted_prose(seed) for seed in (200, 201)]
    texts = [*clean_texts, *corrupted_texts]
    baseline = by_id(evaluate_quality(create_documents_df(spark, texts)))
    texts += [clean_texts[0]] * (len(texts) // 2)
    results = by_id(evaluate_quality(create_documents_df(spark, texts)))
    assert [results[i]["kept"] for i in range(len(texts))] == [
        text in clean_texts for text in texts
    ]
    for doc_id, text in enumerate(texts):
        assert not results[doc_id]["base_failed"]
        assert results[doc_id] == baseline[texts.index(text)] | {"doc_id": doc_id}


@pytest.mark.parametrize("common", [40, 6])
def test_rare_languages_fall_back_to_pooled_model(spark, common):
    clean_texts = [generate_prose(seed, 300) for seed in range(common + 1)]
    texts = [
        *clean_texts,
        generate_corrupted_prose(100),
        *[generate_noisy_text(1, 2000)] * 12,
    ]
    langs = ["en"] * common + ["eu", "eu"] + [None] * 12
    results = by_id(evaluate_quality(create_documents_df(spark, texts, langs=langs)))
    assert [results[i]["kept"] for i in range(len(clean_texts) + 1)] == [True] * len(
        clean_texts
    ) + [False]
    pooled_model = ReferenceKneserNey(list(set(texts)), 5)
    median_perplexity = median(map(pooled_model.perplexity, set(texts)))
    models_by_lang = (
        {"en": ReferenceKneserNey(clean_texts[:common], 5)} if common >= 10 else {}
    )
    for doc_id, (text, lang) in enumerate(zip(texts, langs)):
        expected = models_by_lang.get(lang, pooled_model).perplexity(text)
        assert not results[doc_id]["base_failed"]
        assert results[doc_id]["perplexity"] == pytest.approx(expected, rel=1e-4)
        if lang not in models_by_lang:
            low = results[doc_id]["min_perplexity"]
            high = results[doc_id]["max_perplexity"]
            assert math.sqrt(low * high) == pytest.approx(median_perplexity, rel=1e-3)
            assert results[doc_id]["kept"] == (
                median_perplexity / 1.25 <= expected <= 1.25 * median_perplexity
            )


def test_rare_languages_get_perplexity_bounds_with_pretrained_model(spark):
    training_texts = [generate_prose(seed, 300) for seed in range(100, 140)]
    model = train_kneser_ney(
        create_documents_df(spark, training_texts, langs=["en", "eu"] * 20)
    )
    texts = [
        *(generate_prose(seed, 300) for seed in range(21)),
        generate_corrupted_prose(21),
    ]
    docs_df = create_documents_df(spark, texts, langs=["en"] * 20 + ["eu"] * 2)
    results = by_id(evaluate_quality(docs_df, model=model))
    assert [results[i]["kept"] for i in range(22)] == [True] * 21 + [False]


def test_sample_keeps_good_documents_and_rejects_poor_ones(spark):
    results = by_id(queries.perplexity_quality(spark, SAMPLE_DIR))
    for row in read_sample_rows("documents"):
        counts, result = (
            compute_reference_statistics(row["text"]),
            results[row["doc_id"]],
        )
        assert tuple(result[name] for name in STATISTIC_COLUMNS) == counts
        assert result["base_failed"] == (
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        )
    labelled = [
        (label["quality"], results[label["doc_id"]])
        for label in read_sample_rows("labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"]) for quality, row in labelled if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
