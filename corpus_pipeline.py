"""Pipeline from raw documents to packed training sequences: two quality filters, two deduplication stages, packing.

Each stage takes the SparkSession, the previous stage's output, and the directory of the input tables.
All but the last preserve their input columns. Input handling matches the rest of ``rowtide.llm``: rows with
a null id are dropped, rows are deduplicated by id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rowtide.llm.corpus import read_documents
from rowtide.llm.packing import pack
from rowtide.llm.quality_classifier import drop_low_quality
from rowtide.llm.quality_rules import drop_rule_failures
from rowtide.llm.queries import TRAINING_VOCABULARY
from rowtide.llm.repeats import strip_repeats
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.llm.vocabularies import Tokenizer, vocabulary_file
from rowtide.sources.tables import read_table
from rowtide.workspace import materialize


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a classifier trained on their weak labels, including null and blank texts."""
    return drop_low_quality(docs)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or fail the per-language thresholds validated on ``labels``."""
    return drop_rule_failures(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier and update ``n_chars``. Emptied documents are kept."""
    return strip_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 1024-token sequences, with token ids and a checksum. Empty text yields only a separator."""
    return pack(docs, Tokenizer(vocabulary_file(TRAINING_VOCABULARY))).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
