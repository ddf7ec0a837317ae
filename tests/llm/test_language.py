"""Test language identification on held-out documents and proportions in mixed-language text."""

from collections import Counter
from random import Random
from zlib import crc32

import pytest

from formcurve.llm import queries
from formcurve.llm.language import identify_languages, train_language_model
from tests.llm.corpus import SAMPLE_DIR, by_id, create_documents_df, read_sample_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = read_sample_rows("documents")[:600]
    texts, langs = ([row[column] for row in rows] for column in ("text", "lang"))
    return train_language_model(
        create_documents_df(spark, [*texts, None, "x"], langs=[*langs, "xx", None])
    )


def generate_unseen_text(lang: str, num_bytes: int) -> str:
    """Randomly sample held-out words of ``lang``, as whole documents may quote other languages."""
    rows = [row for row in read_sample_rows("documents")[600:] if row["lang"] == lang]
    words = " ".join(
        row["text"] for row in rows if not set(row["text"]) & set("*|!")
    ).split()
    return (
        " ".join(Random(0).choices(words, k=num_bytes))
        .encode()[:num_bytes]
        .decode(errors="ignore")
    )


def test_held_out_accuracy(spark):
    predictions = by_id(queries.language_mixtures(spark, SAMPLE_DIR))
    held_out = [
        row
        for row in read_sample_rows("documents")
        if crc32(b"%d" % row["doc_id"]) % 4 == 2
    ]
    assert [row["doc_id"] for row in held_out] == sorted(
        doc_id for doc_id in predictions if predictions[doc_id]["held_out"]
    )
    num_correct = sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert num_correct >= 0.98 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"de": 1.0},
        {"fr": 0.7, "en": 0.3},
        {"es": 0.5, "de": 0.35, "en": 0.15},
    ]
    texts = [
        "\n".join(
            generate_unseen_text(lang, int(8000 * share)) for lang, share in mix.items()
        )
        for mix in mixtures
    ]
    predictions = by_id(identify_languages(create_documents_df(spark, texts), model))
    for doc_id, expected_shares in enumerate(mixtures):
        shares = {
            entry["lang"]: entry["share"] for entry in predictions[doc_id]["languages"]
        }
        assert list(shares) == list(expected_shares)
        assert shares == pytest.approx(expected_shares, abs=0.03)


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["de", "en", "es", "fr"]
    french_with_english_prefix = (
        generate_unseen_text("en", 50_000) * 20
        + generate_unseen_text("fr", 50_000) * 40
    )
    german = generate_unseen_text("de", 300)
    texts = [None, "", "12 + 3 !", french_with_english_prefix, german, german, german]
    docs_df = create_documents_df(
        spark, texts, ids=[0, 1, 2, 3, 4, 4, None], langs=[None] * 7
    )
    predictions = identify_languages(docs_df, model).collect()
    assert Counter(
        (row.doc_id, row.lang_pred, row.score > 0) for row in predictions
    ) == Counter(
        [*((n, "und", False) for n in range(3)), (3, "fr", True)]
        + [(doc_id, "de", True) for doc_id in (4, 4, None)]
    )


def test_equally_likely_languages_are_ordered_by_name(spark):
    tied_model = train_language_model(
        create_documents_df(spark, ["same text"] * 2, langs=["b", "a"])
    )
    row = identify_languages(create_documents_df(spark, ["same"]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_empty_table(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )
    assert (
        identify_languages(create_documents_df(spark, ["word"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
