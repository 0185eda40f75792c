"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A ledger records each document's contribution. Each batch tokenizes only its own documents, reverses their
previous entries, and applies the net change to the totals.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from rowtide.llm.corpus import Columns, map_texts, select_texts
from rowtide.llm.texts import TextBatch
from rowtide.llm.vocabularies import Tokenizer
from rowtide.operators.lookups import Lookup
from rowtide.sinks.tables import MergedTable, StoredTable
from rowtide.workspace import materialize, scratch_scope

_GROUP_KEY = ["source", "lang", "tokenizer_version"]
_GROUP_SCHEMA = "source string, lang string, tokenizer_version string"
_COUNTS_SCHEMA = (
    f"doc_id long, digest long, {_GROUP_SCHEMA}, n_bytes long, n_tokens long"
)


def count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return one row per document and tokenizer version, with ``source``, ``lang``, ``n_bytes`` and ``n_tokens``.

    ``digest`` changes whenever the text, source or language does. A null text counts as zero bytes and zero tokens.
    """
    tokenizers_by_version = {tokenizer.version: tokenizer for tokenizer in tokenizers}

    def count_batch_tokens(texts: TextBatch) -> Columns:
        row_indices = np.tile(np.arange(len(texts)), len(tokenizers_by_version))
        return {
            **{
                name: texts.rows[name].take(row_indices)
                for name in ("doc_id", "digest", "source", "lang")
            },
            "tokenizer_version": [
                version for version in tokenizers_by_version for _ in range(len(texts))
            ],
            "n_bytes": texts.lengths[row_indices],
            "n_tokens": [
                len(tokenizer.encode(text))
                for tokenizer in tokenizers_by_version.values()
                for text in texts
            ],
        }

    texts = select_texts(documents, "string(source) AS source", "string(lang) AS lang")
    digest = xxhash64("text", to_json(struct("source", "lang")))
    return map_texts(
        texts.withColumn("digest", digest), count_batch_tokens, _COUNTS_SCHEMA
    )


class TokenLedger:
    """Manages the ledger and totals tables in ``folder``. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, folder: str, tokenizers: Sequence[Tokenizer]
    ):
        self.spark = spark
        self.tokenizers = list(tokenizers)
        self.entries = StoredTable(
            spark, f"{folder}/entries", f"{_COUNTS_SCHEMA}, sign long, batch_id string"
        )
        totals_schema = f"{_GROUP_SCHEMA}, n_docs long, n_bytes long, n_tokens long"
        self.rollup = MergedTable(spark, f"{folder}/totals", totals_schema, _sum_deltas)

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` for each non-empty group. Null is a valid grouping key."""
        return self.rollup.merged()

    @scratch_scope()
    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert the documents in ``upserts`` and delete those whose ``doc_id`` is in ``deletes``.

        Deletes take precedence over upserts, and deleting an unknown document is a no-op. Changing a document also
        retracts its counts for tokenizers that are no longer in use. Commits are idempotent per ``batch_id``, so
        a failed call can safely be retried.
        """
        if not batch_id:
            raise ValueError("a batch needs an id")
        if not self.entries.holds(batch_id):
            self.entries.append(
                self._deltas(upserts, deletes).withColumn("batch_id", lit(batch_id)),
                batch_id,
            )
        entries = self.entries.read([batch_id]).where(col("batch_id") == batch_id)
        delta_exprs = [
            "sign AS n_docs",
            "sign * n_bytes AS n_bytes",
            "sign * n_tokens AS n_tokens",
        ]
        self.rollup.merge(entries.selectExpr(*_GROUP_KEY, *delta_exprs), batch_id)

    def _deltas(
        self, upserts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Compute the net entries for a batch. The ledger is scanned but not shuffled unless the batch is large."""
        empty_counts = self.spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
        deleted_docs = (empty_counts if deletes is None else deletes).selectExpr(
            "doc_id", "bigint(NULL) AS latest"
        )
        counts = (
            empty_counts
            if upserts is None
            else materialize(count_tokens(upserts, self.tokenizers))
        )
        counts = counts.join(deleted_docs, "doc_id", "left_anti")
        new_entries = counts.selectExpr("*", "1L AS sign")
        if not self.entries.exists():
            return new_entries
        affected_docs = materialize(
            counts.selectExpr("doc_id", "digest AS latest")
            .union(deleted_docs)
            .distinct()
        )
        is_recounted = col("tokenizer_version").isin(
            [tokenizer.version for tokenizer in self.tokenizers]
        )
        stale_entries = (
            Lookup(affected_docs, ["doc_id"])
            .join(self.entries.read())
            .where(is_recounted | expr("NOT digest <=> latest"))
        )
        deltas = new_entries.union(stale_entries.selectExpr(*counts.columns, "-sign"))
        return (
            deltas.groupBy(counts.columns)
            .agg(F.sum("sign").alias("sign"))
            .where("sign != 0")
        )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_docs", "n_bytes", "n_tokens")]
    return (
        deltas.groupBy(_GROUP_KEY)
        .agg(*sum_exprs)
        .where("n_docs != 0 OR n_bytes != 0 OR n_tokens != 0")
    )
