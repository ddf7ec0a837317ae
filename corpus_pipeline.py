"""Training corpus pipeline: quality filtering, deduplication, PII replacement, mixing and encoding.

Every stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcurve.llm import queries
from formcurve.llm.byte_bpe import bpe_encode
from formcurve.llm.jaccard import jaccard_components
from formcurve.llm.mixing import mix_sources, apply_mix
from formcurve.llm.pii import replace_personal_data
from formcurve.llm.quality import evaluate_quality
from formcurve.llm.tasks import checkpoint_rows, scratch
from formcurve.llm.vocabulary import vocabulary_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules (including null or empty text) or have a null id.

    Rows that share an id are kept only if all of them pass.
    """
    quality_df = (
        evaluate_quality(docs).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"))
    )
    return _filter_by_ids(docs, quality_df.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    canonical_df = jaccard_components(docs, count_links=False).filter(
        "doc_id = component_id"
    )
    return _filter_by_ids(docs, canonical_df).dropDuplicates(["doc_id"])


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` to match. No rows are dropped."""
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("rest")
    )
    replaced_df = replace_personal_data(nested_df, queries.get_surrogate_secret(spark))
    document = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.expr("if(array_size(entities) > 0, length(text), rest.n_chars)")
        document = document.withField("n_chars", length)
    return replaced_df.select(document.alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep the original id."""
    mix = mix_sources(
        docs, queries.SOURCE_WEIGHTS, queries.TOTAL_SHARE, queries.MAX_COPIES
    )
    return apply_mix(docs, mix)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into little-endian 32-bit ids, with SHA-256 digests of the ids and decoded bytes."""
    ranks_path = vocabulary_path(queries.BYTE_RANKS)
    return bpe_encode(docs, ranks_path, packed=True, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", protect_personal_data),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch() as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_rows(final_stage(spark, docs, sf_dir))


def _filter_by_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Semi-join on ``doc_id``. The ids are too many to broadcast, and a hash join avoids a sort."""
    ids_df = selected_df.select("doc_id").hint("shuffle_hash")
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_semi")
