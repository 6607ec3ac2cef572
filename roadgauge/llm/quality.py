"""Rule-based document quality filtering and host-level blocking.

A host's raw failure rate is unreliable when it has few documents, so each rate is shrunk towards
the mean across hosts using a beta prior fitted to all hosts. Only built-in Spark expressions are
used, and document text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from roadgauge.operators.joins import dimension_join
from roadgauge.sources.scratch import materialize

_WORD_PATTERN = r"'[^\\x20\\x09-\\x0D]+'"
# Lower and upper bounds on the prior weight, as a pseudo-count of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, str]:
        """Map each rule name to its SQL failure condition over the document metrics."""
        return {
            "too_short": f"n_words < {self.min_words}",
            "repetitive": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
            "symbols": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "duplicate_lines": f"100 * n_dup_lines > {self.max_duplicate_line_percent} * n_lines",
        }


def compute_document_metrics(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Return each document's ``doc_id``, ``host`` and the metrics used by the quality rules.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once.
    """
    tokenized_docs = docs.select(
        "doc_id",
        coalesce(col(host_col).cast("string"), lit("")).alias("host"),
        coalesce("text", lit("")).alias("text"),
    ).selectExpr(
        "doc_id",
        "host",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        f"regexp_extract_all(text, {_WORD_PATTERN}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN}) AS lines",
    )
    repeated_positions_sql = (
        "flatten(transform(repeats, run -> sequence(run.start, run.start + 2)))"
    )
    return _with_repeated_trigrams(tokenized_docs).selectExpr(
        "doc_id",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(size(array_distinct({repeated_positions_sql}))) AS n_repeat_words",
    )


def _with_repeated_trigrams(tokenized_docs: DataFrame) -> DataFrame:
    """Add ``repeats``: the trigrams of ``words`` that occur more than once in their document.

    Sorting numbers is far cheaper than sorting strings, so each trigram is packed into a long with
    its hash in the high bits and its start index in the low bits. Only the few trigrams with a
    duplicate hash are then sorted and compared by their words.
    """
    start_words_sql = "slice(words, 1, greatest(size(words) - 2, 0))"
    key_sql = "shiftleft(bigint(hash(word, words[i + 1], words[i + 2])), 32) + i"
    same_hash_sql = " OR ".join(
        f"shiftright(key ^ get(keys, i {sign} 1), 32) = 0" for sign in "-+"
    )
    start_sql = "int(key & 2147483647)"
    trigram_sql = (
        f"struct(slice(words, {start_sql} + 1, 3) AS words, {start_sql} AS start)"
    )
    same_words_sql = " OR ".join(
        f"run.words = get(runs, i {sign} 1).words" for sign in "-+"
    )
    return (
        tokenized_docs.selectExpr(
            "*",
            f"sort_array(transform({start_words_sql}, (word, i) -> {key_sql})) AS keys",
        )
        .selectExpr("*", f"filter(keys, (key, i) -> {same_hash_sql}) AS suspects")
        .selectExpr(
            "*", f"sort_array(transform(suspects, key -> {trigram_sql})) AS runs"
        )
        .selectExpr("*", f"filter(runs, (run, i) -> {same_words_sql}) AS repeats")
    )


def evaluate_hosts(checked_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each ``host`` with its smoothed ``host_failure_rate`` and ``host_blocked`` flag."""
    host_stats = checked_docs.groupBy("host").agg(
        count("*").alias("documents"),
        expr("count_if(size(failed_rules) > 0) AS failures"),
    )
    host_stats = materialize(host_stats)
    prior_mean, prior_weight = _fit_beta_prior(host_stats)
    rate_sql = (
        f"(failures + {prior_mean * prior_weight}D) / (documents + {prior_weight}D)"
    )
    return host_stats.selectExpr(
        "host",
        f"{rate_sql} AS host_failure_rate",
        f"{rate_sql} > {max_failure_rate}D AS host_blocked",
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the failure rate prior's mean and weight (alpha + beta) by the method of moments."""
    mean, variance, mean_inverse_count = host_stats.selectExpr(
        "coalesce(avg(failures / documents), 0)",
        "coalesce(var_pop(failures / documents), 0)",
        "coalesce(avg(1 / documents), 1)",
    ).first()
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_count
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if excess_variance <= 1e-12:
        return mean, max_weight
    return mean, min(
        max(max_variance * (1 - mean_inverse_count) / excess_variance - 1, min_weight),
        max_weight,
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return one row per document with its metrics, ``failed_rules``, host verdict and ``kept``.

    A document is kept if it fails no rule and its host is not blocked.

    Null text has no words and fails as too short; long texts are never truncated. Null and empty
    hosts are treated as the same host. Rows with null or duplicate ids are each counted and
    returned. A value equal to a threshold passes. Other columns are ignored, and empty input
    produces empty output.
    """
    failed_rules_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in rules.failures().items()
    )
    metrics = materialize(compute_document_metrics(docs, host_col))
    checked_docs = metrics.selectExpr(
        "*", f"array_compact(array({failed_rules_sql})) AS failed_rules"
    )
    evaluated_docs = dimension_join(
        checked_docs,
        evaluate_hosts(checked_docs, rules.max_host_failure_rate),
        ["host"],
    )
    return evaluated_docs.selectExpr(
        "*", "size(failed_rules) = 0 AND NOT host_blocked AS kept"
    )
