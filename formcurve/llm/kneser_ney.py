"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998) over bytes, one per language.

Spark counts the n-grams and estimates the model. It is stored so that a text's log probability is
a sum of weights: each known context adds its log back-off weight, and each known n-gram adds its
log probability gain over backing off. Weights are stored in arrays sorted by a 64-bit hash.

Because the weights are additive, the model can be split. Tasks search the frequent entries, whose
number is capped, in memory. Misses are resolved by a join against the remaining entries.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    aliased_columns,
    window_clause,
)
from formcurve.llm import arrays
from formcurve.llm.ngrams import (
    START_BYTE,
    count_ngrams,
    iter_ngram_windows,
    ngram_mask,
    clip_offsets,
)
from formcurve.llm.tasks import file_system, checkpoint_rows, scratch
from formcurve.operators.skew import broadcast_or_salted_join

# Weights are fixed-point integers at this scale, so sums do not depend on summation order.
UNITS_PER_NAT = 1 << 20
UNIFORM_BYTE_LOG_PROB = round(-math.log(256) * UNITS_PER_NAT)

# Discounts for counts of 1, 2 and 3+, used when a language has too little text to estimate them.
FALLBACK_DISCOUNTS = "array(0.5D, 1D, 1.5D)"

ARRAY_ENTRIES = 1 << 16

# An entry packs its bytes into the low 56 bits, and its order and context flag into the top byte.
ORDER_SHIFT = 56
CONTEXT_FLAG = 8 << ORDER_SHIFT


@dataclass(frozen=True)
class HashArrays:
    """In-memory lookup table of a model's frequent entries; the whole model if ``complete``."""

    order: int
    hashes: np.ndarray
    weights: np.ndarray
    complete: bool

    def score(self, texts: pa.Array, language_hash: int) -> tuple[np.ndarray, pa.Array]:
        """Return each text's partial fixed-point log probability and its unresolved hashes."""
        data, offsets = arrays.flatten_binary(texts)
        log_probs = UNIFORM_BYTE_LOG_PROB * np.diff(offsets)
        seed = np.array([language_hash])
        misses = [np.empty((2, 0), np.int64)]
        for window, ngrams in iter_ngram_windows(data, offsets, self.order):
            encoded_ngrams = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded_ngrams.dictionary.to_numpy()
            ngram_indices = encoded_ngrams.indices.to_numpy()
            gains = np.zeros(len(unique_ngrams), np.int64)
            for entries in _expand_entries(unique_ngrams, self.order):
                encoded_entries = pa.array(entries).dictionary_encode()
                hashes = arrays.hash_longs(encoded_entries.dictionary.to_numpy(), seed)
                weights, is_found = self._find(hashes)
                entry_indices = encoded_entries.indices.to_numpy()
                gains += weights[entry_indices]
                if not self.complete:
                    positions = np.flatnonzero(~is_found[entry_indices][ngram_indices])
                    misses.append(
                        np.stack(
                            [
                                window.start + positions,
                                hashes[entry_indices[ngram_indices[positions]]],
                            ]
                        )
                    )
            log_probs += arrays.segment_sums(
                gains[ngram_indices], clip_offsets(offsets, window)
            )
        positions, hashes = np.concatenate(misses, axis=1)
        sort_order = np.argsort(positions)
        return log_probs, arrays.list_array(
            hashes[sort_order], np.searchsorted(positions[sort_order], offsets)
        )

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and a match mask, binary searching in sorted order for cache locality."""
        weights = np.zeros(len(hashes), np.int64)
        is_found = np.zeros(len(hashes), bool)
        if len(self.hashes):
            sort_order = np.argsort(hashes)
            positions = np.searchsorted(self.hashes, hashes[sort_order]).clip(
                max=len(self.hashes) - 1
            )
            hits = self.hashes[positions] == hashes[sort_order]
            is_found[sort_order], weights[sort_order] = (
                hits,
                self.weights[positions] * hits,
            )
        return weights, is_found


@dataclass(frozen=True)
class HashArrayFiles:
    """Files backing :class:`HashArrays`. Tasks read them directly, so the driver never loads them."""

    order: int
    files: list[str]
    complete: bool

    def load(self) -> HashArrays:
        ranges = {}
        for filesystem, path in map(file_system, self.files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                for row in file.iter_batches(batch_size=1, use_threads=False):
                    columns = [
                        row[name].flatten().to_numpy() for name in ("hashes", "weights")
                    ]
                    ranges[row["hash_range"][0].as_py()] = columns
        empty_arrays = np.empty(0, np.int64), np.empty(0, np.int32)
        hashes, weights = map(
            np.concatenate, zip(empty_arrays, *map(ranges.pop, sorted(ranges)))
        )
        return HashArrays(self.order, hashes, weights, self.complete)


@dataclass(frozen=True)
class KneserNeyModel:
    """Kneser-Ney models for all languages. ``arrays`` can be saved to Parquet and reloaded.

    Each row holds one hash range: ``frequent``, ``hash_range``, sorted ``hashes`` and ``weights``.
    """

    order: int
    arrays: DataFrame

    def frequent_files(self) -> HashArrayFiles:
        """Write the frequent entries, as capped by :func:`train_kneser_ney`, to shared storage."""
        checkpointed = checkpoint_rows(self.arrays.filter("frequent").hint("rebalance"))
        is_complete = self.arrays.filter("NOT frequent").isEmpty()
        return HashArrayFiles(self.order, checkpointed.inputFiles(), is_complete)

    def frequent_part(self) -> HashArrays:
        """Load the frequent entries into this process, for inspection or to score a few texts."""
        return self.frequent_files().load()

    def rare_entries(self) -> DataFrame:
        """Return ``hash`` and ``weight`` for all entries not marked as frequent."""
        rare = self.arrays.filter("NOT frequent")
        return rare.selectExpr("inline(arrays_zip(hashes, weights)) AS (hash, weight)")


def train_kneser_ney(
    docs: DataFrame, order: int = 5, frequent_entries: int = 6_000_000
) -> KneserNeyModel:
    """Train a model for each ``lang`` on all of its texts. ``lang`` must not be null.

    Nothing is pruned. At most ``frequent_entries`` entries, of 12 bytes each, are marked as
    frequent; this limit affects the cost of scoring but never the scores.
    """
    with scratch() as materialize:
        counts = materialize(
            _adjusted_counts(materialize(count_ngrams(docs, order)), order)
        )
        entries = materialize(
            _compute_weights(_apply_discounts(counts, materialize), order)
        )
        bucket_expr = "floor(log2(seen))"
        running_total_expr = f"sum(count) {window_clause([], 'octave DESC', FRAME_THROUGH_CURRENT_ROW)} AS total"
        histogram = entries.groupBy(*aliased_columns(octave=bucket_expr)).count()
        running_totals = histogram.selectExpr("octave", running_total_expr).collect()
        min_bucket = min(
            (row.octave for row in running_totals if row.total <= frequent_entries),
            default=64,
        )
        range_bits = (
            max((row.total for row in running_totals), default=0) // ARRAY_ENTRIES + 1
        ).bit_length()
        ranges = entries.groupBy(
            *aliased_columns(
                frequent=f"{bucket_expr} >= {min_bucket}",
                hash_range=f"shiftright(hash, {64 - range_bits})",
            )
        ).agg(
            *aliased_columns(entries="sort_array(collect_list(struct(hash, weight)))")
        )
        columns = (
            "frequent",
            "hash_range",
            "entries.hash AS hashes",
            "entries.weight AS weights",
        )
        return KneserNeyModel(order, checkpoint_rows(ranges.selectExpr(*columns)))


def _expand_entries(ngrams: np.ndarray, order: int) -> list[np.ndarray]:
    """Expand highest-order n-grams into the n-gram and context entries of every order."""
    suffixes = {length: ngrams & ngram_mask(length) for length in range(1, order + 1)}
    return [
        entry | length << ORDER_SHIFT
        for length, suffix in suffixes.items()
        for entry in (suffix, suffix >> 8 | CONTEXT_FLAG)
    ]


def _adjusted_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Return counts for all orders, using continuation counts below the highest order.

    A continuation count is the number of distinct preceding bytes. An n-gram at the start of a
    text has no preceding byte and keeps its raw count.
    """
    levels = [
        top_order_counts.selectExpr(
            "lang", "gram", f"{order} AS length", "seen", "seen AS count"
        )
    ]
    for length in range(order - 1, 0, -1):
        at_start = f"shiftright(gram, {8 * (length - 1)}) = {START_BYTE}"
        levels.append(
            levels[-1]
            .selectExpr("lang", f"gram & {ngram_mask(length)}L AS gram", "seen")
            .groupBy("lang", "gram")
            .agg(F.sum("seen").alias("seen"), F.count("*").alias("count"))
            .withColumns(
                {
                    "length": F.lit(length),
                    "count": F.expr(f"if({at_start}, seen, count)"),
                }
            )
        )
    return reduce(DataFrame.unionByName, levels)


def _apply_discounts(
    counts: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add each n-gram's discounted probability (``share``) and its context's ``backoff`` weight.

    A context has at most 256 continuations, which bounds the window partition size.
    """
    y = "try_divide(n1, n1 + 2 * n2)"
    estimates = ", ".join(
        f"{k} - {k + 1} * {y} * try_divide(n{k + 1}, n{k})" for k in (1, 2, 3)
    )
    is_valid = (
        "forall(transform(estimates, (d, i) -> d > 0 AND d < i + 1), fits -> fits)"
    )
    discounts = materialize(
        counts.groupBy("lang", "length")
        .agg(
            *aliased_columns(
                **{f"n{k}": f"count_if(count = {k})" for k in (1, 2, 3, 4)}
            )
        )
        .selectExpr("lang", "length", f"array({estimates}) AS estimates")
        .selectExpr(
            "lang",
            "length",
            f"if({is_valid}, estimates, {FALLBACK_DISCOUNTS}) AS discounts",
        )
    )
    context_window = window_clause(["lang", "length", "context"])
    return materialize(
        broadcast_or_salted_join(
            counts, discounts, discounts.count(), ["lang", "length"], "gram"
        )
        .selectExpr(
            "*",
            "shiftright(gram, 8) AS context",
            "discounts[CAST(least(count, 3) AS INT) - 1] AS discount",
        )
        .selectExpr(
            *("lang", "length", "gram", "seen"),
            f"(count - discount) / sum(count) {context_window} AS share",
            f"sum(discount) {context_window} / sum(count) {context_window} AS backoff",
            f"if(gram = min(gram) {context_window}, sum(seen) {context_window}, NULL) AS context_seen",
        )
    )


def _compute_weights(ngrams: DataFrame, order: int) -> DataFrame:
    """Return ``hash``, ``weight`` and ``seen`` for all entries. Join fan-out is at most 256."""
    probability_expr = "share + backoff * lower AS probability"
    levels = [
        ngrams.filter("length = 1").selectExpr(
            "*", "1D / 256 AS lower", probability_expr
        )
    ]
    for length in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "lang", "gram AS suffix", "probability AS lower"
        )
        levels.append(
            ngrams.filter(f"length = {length}")
            .selectExpr("*", f"gram & {ngram_mask(length - 1)}L AS suffix")
            .join(lower_order, ["lang", "suffix"])
            .selectExpr("* EXCEPT (suffix)", probability_expr)
        )
    order_tag = f"shiftleft(CAST(length AS LONG), {ORDER_SHIFT})"
    entries_expr = f"""stack(2,
        gram | {order_tag}, ln(probability / (backoff * lower)), seen,
        shiftright(gram, 8) | {order_tag} | {CONTEXT_FLAG}L, ln(backoff), context_seen
    ) AS (entry, nats, seen)"""
    return (
        reduce(DataFrame.unionByName, levels)
        .selectExpr("lang", entries_expr)
        .filter("seen IS NOT NULL")
        .selectExpr(
            "xxhash64(lang, entry) AS hash",
            f"CAST(rint(nats * {UNITS_PER_NAT}) AS INT) AS weight",
            "seen",
        )
    )
