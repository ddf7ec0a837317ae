"""Language identification with support for multilingual documents.

Each language is a distribution over hashed byte n-grams. A document is a sequence of short segments,
each written in one language. Expectation-maximisation finds the proportions under which the
segments are most likely, and a language is selected for a document only if it raises that likelihood
by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.llm import arrays
from formcurve.llm.ngrams import (
    count_ngrams,
    iter_ngram_windows,
    ngram_mask,
    clip_offsets,
)
from formcurve.llm.tasks import (
    SLICE_BYTES,
    TEXT_BYTES,
    ColumnBatch,
    map_batches,
    scratch,
    slice_batches,
)

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
SEGMENT_BYTES = 32

# Prime sizes for the n-gram hash table. A model uses the largest that fits within MAX_CELLS.
TABLE_ROWS = (262_139, 65_521, 16_381, 4_093)
MAX_CELLS = 1 << 23

# Interpolation weight of the cross-language average, which makes unseen n-grams neutral.
SMOOTHING = 0.02

# Expectation-maximisation stops for a document when an iteration gains less than this many nats.
CONVERGENCE_TOLERANCE_NATS = 0.01

PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double,"
    " languages array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probability table with one row per n-gram hash bucket and one column per language."""

    languages: list[str]
    table: np.ndarray

    def segment_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log likelihoods by segment and language, and each text's segment offsets."""
        data, offsets = arrays.flatten_binary(texts)
        segment_counts = np.maximum(-(-np.diff(offsets) // SEGMENT_BYTES), 1)
        relative_starts = SEGMENT_BYTES * arrays.expand_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        segment_bounds = np.append(
            np.repeat(offsets[:-1], segment_counts) + relative_starts, len(data)
        )
        log_likelihoods = np.zeros(
            (len(relative_starts), len(self.languages)), np.float32
        )
        for window, ngrams in iter_ngram_windows(data, offsets, max(NGRAM_ORDERS)):
            for order in NGRAM_ORDERS:
                buckets = (
                    (ngrams & ngram_mask(order)) * len(NGRAM_ORDERS) + order
                ) % len(self.table)
                for start in range(0, len(self.languages), 8):
                    log_probs = self.table[:, start : start + 8].take(buckets, axis=0)
                    log_probs = arrays.segment_sums(
                        log_probs, clip_offsets(segment_bounds, window), np.float32
                    )
                    log_likelihoods[:, start : start + 8] += log_probs
        return log_likelihoods / len(NGRAM_ORDERS), arrays.lengths_to_offsets(
            segment_counts
        )


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows that are missing either.

    Only the hashed counts are collected to the driver, at most ``MAX_CELLS`` values.
    """
    texts = labelled_docs.selectExpr("CAST(lang AS STRING) AS lang", "text").filter(
        "lang IS NOT NULL"
    )
    with scratch() as materialize:
        counts = materialize(count_ngrams(texts, max(NGRAM_ORDERS)))
        max_languages = MAX_CELLS // min(TABLE_ROWS)
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"A model holds at most {max_languages} languages")
        num_buckets = next(
            num_rows
            for num_rows in TABLE_ROWS
            if num_rows * len(languages) <= MAX_CELLS
        )
        bucket_exprs = ", ".join(
            f"((gram & {ngram_mask(n)}L) * {len(NGRAM_ORDERS)} + {n}) % {num_buckets}"
            for n in NGRAM_ORDERS
        )
        bucket_counts = (
            counts.selectExpr("lang", "seen", f"explode(array({bucket_exprs})) AS row")
            .groupBy("lang", "row")
            .agg(F.sum("seen").alias("seen"))
            .toArrow()
        )
    table = np.zeros((num_buckets, len(languages)), np.float32)
    language_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    table[bucket_counts["row"].to_numpy(), language_indices] = bucket_counts[
        "seen"
    ].to_numpy()
    table /= table.sum(axis=0, dtype=np.float64)
    average = (
        table.sum(axis=1, keepdims=True) / max(len(languages), 1)
        + SMOOTHING / num_buckets
    )
    return LanguageModel(
        languages, np.log((1 - SMOOTHING) * table + SMOOTHING * average)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 6.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``languages`` per row, using only its text.

    ``languages`` lists the selected languages by descending share, with ties broken by name. Each
    additional language must improve the log likelihood by ``penalty`` times the log of the text
    length, in nats. ``lang_pred`` is the top language, and ``score`` is its share times its
    probability relative to all unselected languages.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is empty. Duplicate rows and null ids are preserved, and other columns are ignored. No shuffle
    is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        local_model = broadcast_model.value
        for batch in slice_batches(
            batches, size=SLICE_BYTES // (1 + len(local_model.languages) // 32)
        ):
            is_scorable = pc.and_(batch["has_letter"], bool(local_model.languages))
            undetermined_ids = batch["doc_id"].filter(pc.invert(is_scorable))
            defaults = {
                "lang_pred": UNDETERMINED_LANGUAGE,
                "score": 0.0,
                "languages": [],
            }
            yield {
                name: [value] * len(undetermined_ids)
                for name, value in defaults.items()
            } | {"doc_id": undetermined_ids}
            if rows := batch.filter(is_scorable):
                yield {"doc_id": rows["doc_id"]} | _predict(
                    local_model, rows["text"], penalty
                )

    has_letter = r"coalesce(CAST(text AS STRING) RLIKE r'\p{L}', false) AS has_letter"
    return map_batches(
        docs.selectExpr("doc_id", has_letter, TEXT_BYTES),
        predict_batches,
        PREDICTION_SCHEMA,
    )


def _predict(model: LanguageModel, texts: pa.Array, penalty: float) -> ColumnBatch:
    log_likelihoods, offsets = model.segment_likelihoods(texts)
    shares = select_mixtures(log_likelihoods, offsets, penalty)
    ranking = np.argsort(-shares, axis=1, kind="stable")
    ranked_shares = np.take_along_axis(shares, ranking, axis=1)
    doc_log_likelihoods = arrays.segment_sums(log_likelihoods, offsets, np.float64)
    log_ratios = doc_log_likelihoods - np.take_along_axis(
        doc_log_likelihoods, ranking[:, :1], axis=1
    )
    unselected_odds = np.exp(log_ratios.clip(max=50)).sum(axis=1, where=shares == 0)
    language_names = pa.array(model.languages)
    is_selected = ranked_shares > 0
    language_structs = pa.StructArray.from_arrays(
        [language_names.take(ranking[is_selected]), ranked_shares[is_selected]],
        ["lang", "share"],
    )
    return {
        "lang_pred": language_names.take(ranking[:, 0]),
        "score": (ranked_shares[:, 0] / (1 + unselected_odds)).clip(0, 1),
        "languages": arrays.list_array(
            language_structs, arrays.lengths_to_offsets(is_selected.sum(axis=1))
        ),
    }


def select_mixtures(
    log_likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each document's language proportions, with 0 for unselected languages.

    Uses greedy forward selection: languages are ranked by a fit over all of them, then added in
    that order, refitting each time, until the log likelihood gain no longer exceeds the penalty.
    """
    log_ratios = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    likelihoods = np.exp(log_ratios.clip(min=-60), dtype=np.float64)
    lengths = np.diff(offsets)
    shape = (len(lengths), likelihoods.shape[1])
    full_shares, _ = fit_mixtures(likelihoods, offsets, np.ones(shape, bool))
    ranks = np.argsort(np.argsort(-full_shares, axis=1, kind="stable"), axis=1)
    shares, best_scores = fit_mixtures(likelihoods, offsets, ranks == 0)
    active_docs = np.arange(len(lengths))
    for num_languages in range(2, shape[1] + 1):
        active_likelihoods = likelihoods[
            arrays.expand_ranges(offsets[active_docs], lengths[active_docs])
        ]
        active_offsets = arrays.lengths_to_offsets(lengths[active_docs])
        trial_shares, trial_scores = fit_mixtures(
            active_likelihoods, active_offsets, ranks[active_docs] < num_languages
        )
        is_accepted = trial_scores - best_scores[active_docs] > penalty * np.log(
            SEGMENT_BYTES * lengths[active_docs]
        )
        active_docs = active_docs[is_accepted]
        shares[active_docs], best_scores[active_docs] = (
            trial_shares[is_accepted],
            trial_scores[is_accepted],
        )
        if not len(active_docs):
            break
    return shares


def fit_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a mixture of each document's allowed languages by expectation-maximisation.

    Returns the shares and log likelihoods. Convergence is checked per document, so a result does
    not depend on the other documents in the same task.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    log_likelihoods = np.full(len(shares), -np.inf)
    lengths = np.diff(offsets)
    active_docs = np.arange(len(shares))
    while len(active_docs):
        weighted = likelihoods * np.repeat(shares[active_docs], lengths, axis=0)
        marginals = weighted.sum(axis=1, keepdims=True)
        shares[active_docs] = (
            arrays.segment_sums(weighted / marginals, offsets, np.float64)
            / lengths[:, None]
        )
        new_log_likelihoods = arrays.segment_sums(
            np.log(marginals[:, 0]), offsets, np.float64
        )
        is_improving = (
            new_log_likelihoods - log_likelihoods[active_docs]
            > CONVERGENCE_TOLERANCE_NATS
        )
        log_likelihoods[active_docs] = new_log_likelihoods
        likelihoods = likelihoods.compress(np.repeat(is_improving, lengths), axis=0)
        active_docs = active_docs[is_improving]
        lengths = lengths[is_improving]
        offsets = arrays.lengths_to_offsets(lengths)
    return shares, log_likelihoods
