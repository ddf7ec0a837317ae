"""End-to-end pipeline tests: each stage applies its transformation and changes nothing else."""

from collections import Counter
from hashlib import sha256

import corpus_pipeline
from formcurve.llm.tasks import checkpoint_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_noisy_text,
    generate_prose,
)

# Synthetic email address used as test PII.
EMAIL_ADDRESS = "kim.lee@example.com"


def test_each_stage_produces_expected_output(spark):
    clean_texts = [generate_prose(seed, 200) for seed in range(30)] + [
        generate_prose(50, 100_000)
    ]
    pii_text = f"{generate_prose(40, 200)} {EMAIL_ADDRESS}"
    texts = [
        *clean_texts,
        pii_text,
        clean_texts[0],
        clean_texts[1] + " kalo",
        generate_noisy_text(1, 2000),
        *EDGE_CASE_TEXTS,
    ]
    input_texts = [*texts, clean_texts[2], generate_prose(60, 200)]
    ids = [*range(len(texts)), 2, None]
    docs_df = create_documents_df(
        spark, input_texts, ids, langs=[None] * len(input_texts)
    )
    stage_outputs = []
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = checkpoint_rows(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, anonymized, mixed, encoded = stage_outputs
    assert sorted(row.doc_id for row in filtered) == sorted([*range(34), 2])
    assert sorted(row.doc_id for row in deduplicated) == list(range(32))
    (changed_row,) = [row for row in anonymized if row.text not in clean_texts]
    assert (
        len(anonymized) == 32
        and EMAIL_ADDRESS not in changed_row.text
        and "@" in changed_row.text
    )
    assert set(mixed) == set(anonymized) and set(Counter(mixed).values()) == {1, 2}
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
