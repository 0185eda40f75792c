"""Predefined queries that run each operator with typical parameters on the tables in ``data_dir``.

Texts and token ids are reported as digests, so that two runs can be compared without moving the corpus.
Vocabularies are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from rowtide.llm import bpe, lm_scoring
from rowtide.llm.corpus import read_documents
from rowtide.llm.licenses import scan_licenses
from rowtide.llm.packing import pack
from rowtide.llm.quality_classifier import classify
from rowtide.llm.quality_rules import evaluate_rules
from rowtide.llm.repeats import compute_repeat_removal
from rowtide.llm.simhash import find_near_duplicates
from rowtide.llm.token_counts import TokenLedger
from rowtide.llm.top_k import top_inner_products, filter_valid_vectors
from rowtide.llm.vocabularies import Tokenizer, read_ranks, vocabulary_file
from rowtide.sources.tables import read_table
from rowtide.workspace import new_folder

TRAINING_VOCABULARY = "byte_bpe_50k.json"
DRAFT_VOCABULARY = "piece_bpe_32k.model"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# DuckDB equivalent of top_neighbours.
TOP_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokens = read_ranks(vocabulary_file(MULTILINGUAL_RANKS))
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokens), tokens
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document, byte and token counts by source, language and tokenizer from an incrementally loaded ledger.

    A tenth of the documents are first inserted as drafts with a different tokenizer and then updated. Another tenth
    are deleted and reinserted, after which the delete batch is replayed. The totals reflect the final state of the
    whole corpus.
    """
    documents = read_documents(spark, data_dir)
    ledger_dir = new_folder(spark, "token-ledger")
    bucket = pmod(xxhash64("doc_id"), 10)
    to_update = documents.where(bucket == 0)
    to_delete = documents.where(bucket == 1)
    drafts = to_update.withColumn(
        "text", concat_ws(" ", lit("Draft:"), col("text").cast("string"))
    )
    TokenLedger(
        spark, ledger_dir, [Tokenizer(vocabulary_file(DRAFT_VOCABULARY))]
    ).commit("drafts", upserts=drafts)
    ledger = TokenLedger(
        spark, ledger_dir, [Tokenizer(vocabulary_file(TRAINING_VOCABULARY))]
    )
    ledger.commit("inserts-and-revisions", upserts=documents)
    ledger.commit("deletes", deletes=to_delete)
    ledger.commit("re-inserts", upserts=to_delete)
    ledger.commit("deletes", deletes=to_delete)
    return ledger.totals()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences and a checksum of its token ids."""
    pieces = pack(
        read_documents(spark, data_dir), Tokenizer(vocabulary_file(TRAINING_VOCABULARY))
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and ``kept`` flag from a classifier trained on the corpus's own weak labels."""
    return classify(read_documents(spark, data_dir))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model fitted on the whole corpus."""
    return lm_scoring.score(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the matching notices."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and rule results, using cutoffs calibrated per language."""
    results = evaluate_rules(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules", "level"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts and a digest of the remaining text."""
    return compute_repeat_removal(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, quantized to integer steps of 1/64."""
    vectors = filter_valid_vectors(
        read_table(spark, data_dir, "embeddings")
    ).selectExpr(
        "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS embedding"
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)
