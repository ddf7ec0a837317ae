"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), in pure Spark SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    literal,
    aliased_columns,
    window_clause,
)
from formcurve.llm.tasks import checkpoint_rows, scratch
from formcurve.operators.skew import salted_join, with_position

WORD_COUNT = r"coalesce(regexp_count(CAST(text AS STRING), r'[^\x20\x09-\x0D]+'), 0)"

# Non-null join key for a source. Sorts by code point, with the null source last.
SOURCE_KEY = "coalesce(concat('0', source), '1')"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_copies: int = 2,
    draws: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_share`` times the corpus word count is split across sources by weight.
    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence cycled
    over the sorted sources, null last. Each target is capped at ``max_copies`` times the source's
    word count, and the excess is redistributed by weight.

    Every document first gets as many whole copies as its source's target allows. The remainder is
    filled by a fixed-size sample with inclusion probabilities proportional to word count. Documents
    with probability 1 are always selected; the others are ranked by the ratio of random odds to
    inclusion odds, and the lowest ratios are selected. Out of ``draws`` such samples, each source
    keeps the one whose word count is closest to its target.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``probability``
    (of the sampled copy), ``copies`` and ``taken`` (words). Random numbers are hashes of the id, so
    results are deterministic across reruns and task retries; ties go to the smaller id. A null
    source is treated as its own source. Null and empty texts have size 0 and only get the whole
    copies. Rows are deduplicated by id, including null, keeping the longest. Other columns are
    ignored.
    """
    if total_share < 0 or max_copies < 1 or draws < 1:
        raise ValueError(
            "total_share must not be negative; max_copies and draws must be positive"
        )
    with scratch() as materialize:
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                *aliased_columns(size=f"CAST({WORD_COUNT} AS LONG)", key=SOURCE_KEY),
            )
            .groupBy("doc_id")
            .agg(F.max(F.struct("size", "key")).alias("longest"))
            .select("doc_id", "longest.*")
        )
        size_histogram = materialize(
            doc_sizes.groupBy("key", "size").agg(F.count("*").alias("documents"))
        )
        targets = materialize(
            _compute_source_targets(size_histogram, weights, total_share, max_copies)
        )
        sampling_plan = materialize(
            salted_join(
                doc_sizes,
                _compute_sampling_designs(size_histogram, targets),
                ["key"],
                "doc_id",
            ).withColumn("probability", F.expr("least(1D, size * scale)"))
        )
        samples = materialize(_draw_pareto_samples(sampling_plan, draws, seed))
        sampled_ids = _select_nearest_draws(samples).selectExpr(
            "doc_id AS chosen_id", "1 AS sampled"
        )
        return checkpoint_rows(
            sampling_plan.join(
                sampled_ids, F.expr("doc_id <=> chosen_id"), "left"
            ).selectExpr(
                "doc_id",
                "if(key = '1', NULL, substr(key, 2)) AS source",
                "size",
                "source_size",
                "target",
                "probability",
                "whole_copies + if(probability = 1, 1, coalesce(sampled, 0)) AS copies",
                "copies * size AS taken",
            )
        )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies :func:`mix_sources` assigned to its id."""
    packed_docs = docs.select("doc_id", F.struct("*").alias("document"))
    copy_counts = mix.filter("copies > 0").selectExpr("doc_id AS taken_id", "copies")
    return packed_docs.join(
        copy_counts.hint("shuffle_hash"), F.expr("doc_id <=> taken_id")
    ).selectExpr("inline(array_repeat(document, CAST(copies AS INT)))")


def _compute_source_targets(
    size_histogram: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's target word count by water-filling over one row per source.

    Sources reach their cap in order of cap / weight. Assuming that all preceding sources are capped
    gives each source a candidate level (words per unit of weight). No candidate is too high and
    one is exact, so the maximum is the true level.
    """
    if isinstance(weights, Mapping):
        weights_by_key = {
            "1" if name is None else f"0{name}": weight
            for name, weight in weights.items()
        }
        map_entries = ", ".join(
            f"{literal(key)}, {literal(float(w))}" for key, w in weights_by_key.items()
        )
        weight_expr = f"coalesce(try_element_at(map({map_entries}), key), 0D)"
    else:
        weight_literals = ", ".join(literal(float(weight)) for weight in weights)
        weight_expr = f"array({weight_literals})[(row_number() {window_clause([], 'key')} - 1) % {len(weights)}]"
    capped_window = window_clause(
        [], "try_divide(cap, weight) NULLS LAST, key", FRAME_BEFORE_CURRENT_ROW
    )
    remaining_words = (
        f"{literal(float(total_share))} * sum(source_size) {window_clause([])}"
    )
    remaining_words += f" - coalesce(sum(cap) {capped_window}, 0)"
    remaining_weight = (
        f"sum(weight) {window_clause([])} - coalesce(sum(weight) {capped_window}, 0)"
    )
    return (
        size_histogram.groupBy("key")
        .agg(*aliased_columns(source_size="sum(size * documents)"))
        .selectExpr(
            "*", f"{weight_expr} AS weight", f"{max_copies}D * source_size AS cap"
        )
        .selectExpr(
            "*",
            f"if(weight > 0, try_divide({remaining_words}, {remaining_weight}), 0) AS level",
        )
        .selectExpr(
            "key",
            "source_size",
            f"least(cap, weight * max(level) {window_clause([])}) AS target",
        )
        .selectExpr(
            "*",
            "coalesce(floor(try_divide(target, source_size)), 0) AS whole_copies",
            "target - whole_copies * source_size AS remainder",
        )
    )


def _compute_sampling_designs(
    size_histogram: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute each source's inclusion probability per word, sample size and expected sample words.

    Probabilities are capped at 1 with the same water-filling approach as the targets. The windows
    stay small: a source has one row per distinct length, at most sqrt(2 * its word count).
    """
    bin_words = "1D * size * documents"
    capped_words = f"coalesce(sum({bin_words}) {window_clause(['key'], 'size DESC', FRAME_BEFORE_CURRENT_ROW)}, 0)"
    uncapped_sum_squares = f"sum({bin_words} * size) {window_clause(['key'], 'size', FRAME_THROUGH_CURRENT_ROW)}"
    expected_docs = "if(size * scale < 1, size * scale * documents, 0)"
    return (
        size_histogram.join(targets, "key")
        .selectExpr(
            "*",
            f"try_divide(remainder - {capped_words}, {uncapped_sum_squares}) AS trial",
        )
        .selectExpr("*", f"greatest(max(trial) {window_clause(['key'])}, 0D) AS scale")
        .groupBy("key", "source_size", "target", "whole_copies", "scale")
        .agg(
            *aliased_columns(
                sample_size=f"round(sum(CAST({expected_docs} AS DECIMAL(28, 9))))",
                sample_words=f"sum(CAST({expected_docs} * size AS DECIMAL(28, 9)))",
                resolution="sqrt(sum(documents))",
            )
        )
    )


def _draw_pareto_samples(sampling_plan: DataFrame, draws: int, seed: int) -> DataFrame:
    """Return the documents selected in each draw.

    Ranking is split into many narrow buckets so that no single task sorts a whole source.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}L, draw, doc_id), 12) + 0.5D) / pow(2, 52)"
    )
    candidates = (
        sampling_plan.filter("probability > 0 AND probability < 1")
        .selectExpr("*", f"explode(sequence(1, {draws})) AS draw")
        .selectExpr("*", f"{uniform_expr} AS uniform")
        .selectExpr(
            *(
                "doc_id",
                "size",
                "key",
                "draw",
                "sample_size",
                "sample_words",
                "resolution",
            ),
            "uniform / (1 - uniform) / (probability / (1 - probability)) AS odds_ratio",
        )
    )
    bucket_expr = "floor(resolution * ln(odds_ratio))"
    ranked = with_position(
        candidates, ["key", "draw"], bucket_expr, "odds_ratio, doc_id"
    )
    return ranked.filter("position <= sample_size").select(
        "doc_id", "size", "key", "draw", "sample_words"
    )


def _select_nearest_draws(samples: DataFrame) -> DataFrame:
    draw_errors = samples.groupBy("key", "draw").agg(
        *aliased_columns(miss="abs(sum(size) - max(sample_words))")
    )
    nearest_draws = draw_errors.groupBy("key").agg(
        *aliased_columns(nearest="min(struct(miss, draw)).draw")
    )
    return salted_join(samples, nearest_draws, ["key"], "doc_id").filter(
        "draw = nearest"
    )
