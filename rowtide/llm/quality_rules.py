"""Quality rules with cutoffs calibrated to bound the false rejection rate.

All rules tighten together over a sequence of strictness levels that is fixed before any label is seen. In each
stratum, every level is tested on the documents labelled good with an exact binomial bound, and the strictest passing
level is used. Levels are nested, so this is a fixed-sequence test, and the error probability is split across strata
with a Bonferroni correction (Angelopoulos et al., "Learn then Test", 2021).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from rowtide.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    select_texts,
    exclude_documents,
)
from rowtide.llm.text_statistics import (
    STATISTICS,
    STATISTICS_SCHEMA,
    compute_statistics,
)
from rowtide.llm.texts import WordBatch
from rowtide.operators.lookups import Lookup
from rowtide.workspace import materialize

BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
STRICTEST_LEVEL = 20


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if ``measure`` (SQL over its statistics) exceeds a cutoff between ``lax`` and ``strict``."""

    name: str
    measure: str
    lax: float
    strict: float

    def __post_init__(self):
        if self.lax <= self.strict:
            raise ValueError(
                f"rule {self.name}: the lax cutoff must exceed the strict one"
            )

    def cutoff(self, level: Column) -> Column:
        """Return the maximum value of ``measure`` that passes at ``level``."""
        return self.lax - level * self._step

    def first_failing_level(self) -> Column:
        """Return the lowest level that rejects the document, which may be outside ``[0, STRICTEST_LEVEL]``."""
        return floor((self.lax - expr(self.measure)) / self._step) + 1

    @property
    def _step(self) -> float:
        return (self.lax - self.strict) / STRICTEST_LEVEL


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", lax=1.0, strict=0.1),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", lax=0.9, strict=0.4
    ),
    QualityRule("long_words", "try_divide(word_chars, n_words)", lax=20, strict=10),
    QualityRule("short_words", "try_divide(n_words, word_chars)", lax=0.8, strict=0.34),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", lax=0.9, strict=0.4),
    QualityRule(
        "few_letters", "1 - try_divide(n_letters, word_chars)", lax=0.8, strict=0.35
    ),
    QualityRule(
        "dominant_word", "try_divide(top_word_count, n_words)", lax=0.8, strict=0.3
    ),
)


@dataclass(frozen=True)
class RiskBound:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95


def evaluate_rules(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = RULES,
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Return each document's statistics, ``base_failed``, ``kept``, ``failed_rules``, ``stratum`` and ``level``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). The risk bound covers good documents that pass the
    base rules, and holds if the labelled ones are a random sample of them. A stratum whose labels cannot
    certify any level gets a null ``level`` and only the base rules apply. Null is treated as its own stratum. Null
    labels are ignored, and a document with conflicting labels does not count as good. Null or empty text fails
    the base rules.
    """
    stats = measure(documents, strata)
    levels = materialize(
        calibrate(stats, labels, rules, risk).select("stratum", "level")
    )
    failures = [
        when(rule.first_failing_level() <= col("level"), rule.name) for rule in rules
    ]
    with_levels = Lookup(levels, ["stratum"], spread_by="doc_id").join(stats, "left")
    return with_levels.withColumn(
        "failed_rules", array_compact(array(*failures))
    ).selectExpr(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "NOT base_failed AND size(failed_rules) = 0 AS kept",
        "failed_rules",
        "stratum",
        "level",
    )


def drop_rule_failures(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``evaluate_rules`` rejects, preserving all columns."""
    return exclude_documents(
        documents, evaluate_rules(documents, labels, **options).where("NOT kept")
    )


def measure(documents: DataFrame, strata: Sequence[str] = ("lang",)) -> DataFrame:
    """Materialize each document's statistics, ``base_failed`` and ``stratum`` (the ``strata`` columns as JSON)."""
    texts = select_texts(documents, f"to_json(struct({', '.join(strata)})) AS stratum")
    schema = f"doc_id long, stratum string, {STATISTICS_SCHEMA}"
    stats = map_texts(
        texts, lambda batch: compute_statistics(batch, WordBatch(batch)), schema
    )
    return materialize(stats.withColumn("base_failed", expr(BASE_FAILED)))


def calibrate(
    stats: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Return the strictest certified ``level`` and its per-rule ``cutoffs`` for each stratum that has one.

    Each row also reports ``n_rejected`` out of ``n_good`` labelled documents and the resulting upper ``risk_bound``.
    """
    good_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where("quality = 1")
    )
    holdout = stats.where("NOT base_failed").join(good_labels, "doc_id", "left_semi")
    failing_level = greatest(
        least(
            *(rule.first_failing_level() for rule in rules), lit(STRICTEST_LEVEL + 1)
        ),
        lit(0),
    )
    counts = materialize(
        holdout.groupBy("stratum", failing_level.alias("failing")).count()
    )
    alpha = (1 - risk.confidence) / max(counts.select("stratum").distinct().count(), 1)

    def add_risk_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for columns in (batch.to_pydict() for batch in batches):
            count_pairs = zip(columns["n_rejected"], columns["n_good"])
            yield {
                **columns,
                "risk_bound": [
                    binomial_upper_bound(*pair, alpha) for pair in count_pairs
                ],
            }

    level_counts = (
        counts.selectExpr("*", f"explode(sequence(0, {STRICTEST_LEVEL})) AS level")
        .groupBy("stratum", "level")
        .agg(
            expr("sum(if(failing <= level, count, 0)) AS n_rejected"),
            expr("sum(count) AS n_good"),
        )
    )
    schema = (
        "stratum string, level int, n_rejected long, n_good long, risk_bound double"
    )
    certified = map_batches(level_counts, add_risk_bounds, schema).where(
        col("risk_bound") <= risk.false_rejection
    )
    cutoffs = struct(*(rule.cutoff(col("level")).alias(rule.name) for rule in rules))
    with_max_level = certified.withColumn(
        "strictest", F.max("level").over(Window.partitionBy("stratum"))
    )
    return (
        with_max_level.where("level = strictest")
        .drop("strictest")
        .withColumn("cutoffs", cutoffs)
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the failure rate at which ``P(X <= failures)`` equals ``alpha``."""
    k = np.arange(failures + 1)
    log_binom = np.concatenate([[0], np.cumsum(np.log((trials - k[:-1]) / k[1:]))])
    low, high = failures / trials, 1.0
    while high - low > 1e-10:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom + k * np.log(rate) + (trials - k) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high
