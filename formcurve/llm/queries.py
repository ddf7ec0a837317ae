"""Table-level queries for the corpus operators. Each takes a SparkSession and a data directory."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from formcurve.llm.byte_bpe import bpe_encode
from formcurve.llm.jaccard import jaccard_components
from formcurve.llm.language import identify_languages, train_language_model
from formcurve.llm.mixing import mix_sources
from formcurve.llm.pii import replace_personal_data
from formcurve.llm.quality import evaluate_quality
from formcurve.llm.token_counts import count_tokens
from formcurve.llm.token_store import read_token_store, write_token_store
from formcurve.llm.top_k import top_k_inner_products
from formcurve.llm.vocabulary import vocabulary_path
from formcurve.llm.warc import read_warc, write_warc
from formcurve.sources.files import session_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

CONTEXT_TOKENS = 512
END_TOKEN_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2

# Hold out 25% of the documents from language model training for evaluation.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"

# WARC records require a capture timestamp, but the pages table has none.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"

SECRET_CONFIG_KEY = "spark.formcurve.surrogate.secret"
INSECURE_DEFAULT_SECRET = "public, for trials only"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning single-file tables by ID to use all cores."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")
    if len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or warn and fall back to an insecure default."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    warnings.warn(
        f"Set {SECRET_CONFIG_KEY}: anyone can test guesses against these surrogates"
    )
    return INSECURE_DEFAULT_SECRET


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary_path(BYTE_TOKENIZER)
    )
    return counts_df.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    ranks_path = vocabulary_path(BYTE_RANKS)
    encoded_df = bpe_encode(
        read_table(spark, data_dir, "documents"),
        ranks_path,
        packed=True,
        round_trip=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using a model trained without the held-out split."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_language_model(docs_df.filter(f"NOT ({IS_HELD_OUT})"))
    return identify_languages(docs_df, model).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score", "languages"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, after quantizing to steps of 1/256."""
    quantize_expr = (
        "if(abs(x) < double('Infinity'), floor(256 * CAST(x AS DOUBLE)), NULL)"
    )
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS embedding"
    )
    return top_k_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS grid
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.grid, c.grid)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 5
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, then read back each record's type, payload size and digest."""
    archive_dir = f"{session_folder(spark, 'warc')}/archives"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, UNKNOWN_CAPTURE_TIME)
    if_response = "if(record_type = 'response', {}, {})".format
    return read_warc(spark, archive_dir).selectExpr(
        "page_id",
        f"{if_response('octet_length(payload)', 'stated_bytes')} AS payload_bytes",
        f"{if_response('sha1(payload)', 'substr(stated_digest, 6)')} AS payload_digest",
        "record_type",
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document, returning the pseudonymized text and the surrogates used."""
    pseudonymized_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), get_surrogate_secret(spark)
    )
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "array_size(entities) AS n_entities", "entities"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix 1.5x the corpus size."""
    mix_df = mix_sources(
        read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        TOTAL_SHARE,
        MAX_COPIES,
    )
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""
    store_dir = session_folder(spark, "tokens")
    docs_df = read_table(spark, data_dir, "documents")
    write_token_store(docs_df, store_dir, vocabulary_path(WORD_TOKENIZER), END_TOKEN_ID)
    return read_token_store(spark, store_dir, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )
