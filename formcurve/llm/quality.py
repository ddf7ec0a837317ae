"""Quality filters based on word count, repetition and a per-language n-gram perplexity band."""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import literal, aliased_columns
from formcurve.llm import arrays
from formcurve.llm.kneser_ney import UNITS_PER_NAT, KneserNeyModel, train_kneser_ney
from formcurve.llm.ngrams import split_by_language
from formcurve.llm.tasks import (
    TEXT_BYTES,
    ColumnBatch,
    checkpoint_rows,
    map_batches,
    scratch,
    slice_batches,
)
from formcurve.llm.text_statistics import STATISTIC_COLUMNS, text_statistics
from formcurve.operators.skew import broadcast_or_salted_join

UNKNOWN_LANGUAGE = "und"
ALL_LANGUAGES = "mul"

# Leading bytes of content characters: ASCII letters and digits, and all non-ASCII characters.
ALPHANUMERIC_BYTES = arrays.byte_lookup_table(
    f"{string.ascii_letters}{string.digits}".encode()
)
ALPHANUMERIC_BYTES[0xC0:] = True

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Number of 64-bit words in the bitmap that flags the hashes of duplicate texts.
BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept.

    A language's band is centered on the median log perplexity of its documents that pass the base
    rules. It extends ``deviations`` robust standard deviations on each side, and by at least a
    factor of ``min_factor`` in perplexity. For documents shorter than the median, it widens by
    sqrt(median length / length) to account for sampling error. Languages with fewer than
    ``min_documents`` passing documents use the band pooled across all languages.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 5.0
    min_factor: float = 1.25
    min_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Evaluate the quality rules on each row of ``doc_id``, ``text`` and ``lang``.

    If no ``model`` is given, one is trained on ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words in repeated trigrams), ``base_failed``, ``kept``, and ``perplexity``
    with its bounds ``min_perplexity`` and ``max_perplexity``. Perplexity is computed over the whole
    text and normalized by the number of content characters. Padding a text with symbols therefore
    raises it, even if such padding is so common in the corpus that the model predicts it well.

    Exact duplicates within a language count once in both the default model and the band, so adding
    duplicates does not change which documents are kept. A language too rare for its own band is
    evaluated as if the whole corpus were one language. Unless ``model`` is given, this requires a
    second model and another pass over all texts.

    Null and empty texts have no words, fail the base rules and have null perplexity; any other text
    without content characters is also rejected. Null languages are evaluated as one group.
    Duplicate rows and null ids each produce an output row, band bounds are inclusive, and other
    columns are ignored.
    """
    lang_expr = f"coalesce(CAST(lang AS STRING), '{UNKNOWN_LANGUAGE}')"
    texts = docs.selectExpr(
        "doc_id", f"{lang_expr} AS lang", f"{lang_expr} AS own_lang", TEXT_BYTES
    )
    is_rare_language = f"documents < {rules.min_documents}"
    with scratch() as materialize:
        scored = _compute_quality_metrics(texts, rules, model, materialize)
        bands = materialize(_compute_perplexity_bands(scored, rules))
        scored_with_bands = broadcast_or_salted_join(
            scored, bands, bands.count(), ["lang"], "doc_id"
        )
        rare_languages = bands.filter(is_rare_language).selectExpr(
            "lang AS own_lang", "documents"
        )
        if rare_language_count := rare_languages.count():
            lang_override = {"lang": F.lit(ALL_LANGUAGES)}
            if model:
                pooled = scored.withColumns(lang_override)
            else:
                pooled = _compute_quality_metrics(
                    texts.withColumns(lang_override), rules, None, materialize
                )
            pooled_band = materialize(
                _compute_perplexity_bands(pooled, rules).drop("documents")
            )
            scored_with_bands = scored_with_bands.filter(
                f"({is_rare_language}) IS NOT TRUE"
            ).unionByName(
                broadcast_or_salted_join(
                    pooled, rare_languages, rare_language_count, ["own_lang"], "doc_id"
                )
                .filter(is_rare_language)
                .join(F.broadcast(pooled_band), "lang")
            )
        length_ratio = "greatest(1, try_divide(usual_chars, content_chars))"
        return checkpoint_rows(
            scored_with_bands.selectExpr("*", f"{length_ratio} AS shortfall")
            .selectExpr("*", "reach * sqrt(shortfall) AS room")
            .selectExpr(
                "doc_id",
                *STATISTIC_COLUMNS,
                "base_failed",
                "NOT base_failed AND entropy IS NOT NULL AND abs(entropy - centre) <= room AS kept",
                "exp(entropy) AS perplexity",
                "exp(centre - room) AS min_perplexity",
                "exp(centre + room) AS max_perplexity",
            )
        )


def _compute_quality_metrics(
    texts: DataFrame,
    rules: QualityRules,
    model: KneserNeyModel | None,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Score each row and add ``base_failed`` and ``entropy``, training on ``texts`` if no model is given."""
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    scored = _score_texts(
        texts,
        model or train_kneser_ney(_deduplicate_texts(texts, materialize)),
        materialize,
    )
    return scored.drop("missing").selectExpr(
        "*",
        f"n_words < {rules.min_words} OR {too_repetitive} AS base_failed",
        f"try_divide(-units / {UNITS_PER_NAT}D, content_chars) AS entropy",
    )


def _deduplicate_texts(
    texts: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the distinct ``lang`` and ``text`` pairs.

    Only texts whose hash is flagged in the duplicate bitmap are shuffled. These are compared in
    full, so a false positive costs time but never drops a text.
    """
    hashed = texts.selectExpr("lang", "text", "xxhash64(lang, text) AS hash")
    word_index = aliased_columns(word=f"pmod(hash >> 6, {BITMAP_WORDS})")
    bit_mask = "shiftleft(1L, int(hash & 63))"
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(*word_index).agg(
            *aliased_columns(bits=f"bit_or({bit_mask})")
        )
    )
    with_bitmap = hashed.select("*", *word_index).join(
        F.broadcast(bitmap), "word", "left"
    )
    maybe_duplicate = F.expr(f"(coalesce(bits, 0) & {bit_mask}) <> 0")
    unique_texts = with_bitmap.filter(~maybe_duplicate).select("lang", "text")
    return unique_texts.union(
        with_bitmap.filter(maybe_duplicate).select("lang", "text").distinct()
    )


def _score_texts(
    texts: DataFrame,
    model: KneserNeyModel,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute each row's statistics and log probability in a single pass over the texts."""
    frequent_files = model.frequent_files()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        frequent_table = frequent_files.load()
        for batch in slice_batches(batches):
            for _, rows in split_by_language(batch):
                log_prob_units, missing_hashes = frequent_table.score(
                    rows["text"], rows["lang_hash"][0].as_py()
                )
                data, offsets = arrays.flatten_binary(rows["text"])
                yield text_statistics(rows["text"]) | {
                    "doc_id": rows["doc_id"],
                    "lang": rows["lang"],
                    "own_lang": rows["own_lang"],
                    "text_hash": rows["text_hash"],
                    "content_chars": arrays.segment_sums(
                        ALPHANUMERIC_BYTES[data], offsets
                    ),
                    "units": log_prob_units,
                    "missing": missing_hashes,
                }

    long_columns = ("doc_id", "text_hash", *STATISTIC_COLUMNS, "content_chars", "units")
    long_fields = ", ".join(f"{name} long" for name in long_columns)
    hashed = texts.selectExpr(
        "*", "xxhash64(lang) AS lang_hash", "xxhash64(text) AS text_hash"
    )
    schema = f"{long_fields}, lang string, own_lang string, missing array<long>"
    scored = map_batches(hashed, score_partition, schema)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    if frequent_files.complete:
        return scored
    rare_scores = (
        scored.selectExpr("row", "explode(missing) AS hash")
        .join(model.rare_entries(), "hash")
        .groupBy("row")
        .agg(F.sum("weight").alias("rest"))
    )
    return materialize(
        scored.drop("missing")
        .join(rare_scores, "row", "left")
        .withColumn("units", F.expr("units + coalesce(rest, 0)"))
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's band from histograms of its distinct texts that pass the base rules."""
    quartiles = "percentile(step / 1000D, array(0.25, 0.5, 0.75), count)"
    half_width = (
        f"{literal(rules.deviations / NORMAL_IQR)} * (quartiles[2] - quartiles[0])"
    )
    bins = aliased_columns(
        step="rint(1000 * entropy)", size="rint(8 * ln(content_chars))"
    )
    return (
        scored.filter("NOT base_failed AND entropy IS NOT NULL")
        .select("lang", "text_hash", *bins)
        .distinct()
        .groupBy("lang", "step", "size")
        .count()
        .groupBy("lang")
        .agg(
            *aliased_columns(
                quartiles=quartiles,
                usual_chars="exp(percentile(size, 0.5, count) / 8)",
                documents="sum(count)",
            )
        )
        .selectExpr(
            "lang",
            "documents",
            "usual_chars",
            "quartiles[1] AS centre",
            f"greatest({half_width}, {literal(math.log(rules.min_factor))}) AS reach",
        )
    )
