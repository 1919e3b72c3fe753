"""Document-level and host-level quality filters.

All logic uses DataFrame expressions, so text never leaves the JVM and is never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.frames import valid_utf8_text
from platewatch.operators.skew import lookup_join
from platewatch.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

# Bounds on the prior's effective sample size, in documents.
_MIN_STRENGTH, _MAX_STRENGTH = 4.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; all five affect its host's failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    repeat_window: int = 8
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's `doc_id`, `host`, quality metrics and pass/fail flags.

    `base_failed` flags documents that are too short or too repetitive, and `rule_failed` those that
    fail any rule. A document is `kept` unless it is `base_failed` or its smoothed
    `host_failure_rate` is too high. For crawled pages, pass `url_host(...)` as `host`.

    Null or empty text has no words and fails. Rows with a null host have no host rate and skip the
    host check. Duplicate rows are each counted and returned. Other columns are ignored.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")
    metrics = text_metrics(valid_utf8_text(), rules.repeat_window).alias("measures")
    doc_metrics = materialize(docs.select("doc_id", host, metrics))
    flagged_docs = doc_metrics.select("doc_id", "host", "measures.*").withColumns(
        _failure_flags(rules)
    )

    has_host = F.col("host").isNotNull()
    rate = F.col("host_failure_rate")
    host_rates = host_failure_rates(flagged_docs.where(has_host)).select("host", rate)
    scored_docs = lookup_join(flagged_docs.where(has_host), host_rates, "host").select(
        *flagged_docs.columns, rate
    )
    scored_docs = scored_docs.unionByName(
        flagged_docs.where(~has_host), allowMissingColumns=True
    )
    host_passed = F.coalesce(rate <= rules.max_host_failure_rate, F.lit(True))
    return scored_docs.withColumn("kept", ~F.col("base_failed") & host_passed)


def host_failure_rates(flagged_docs: DataFrame) -> DataFrame:
    """Compute `documents`, `failures` (from `rule_failed`) and `host_failure_rate` per `host`.

    The rate is the posterior mean under a beta prior fitted to all hosts. Hosts with few documents
    shrink toward the mean rate, while large hosts stay close to their observed rate.
    """
    failures = F.count_if("rule_failed").alias("failures")
    host_counts = materialize(
        flagged_docs.groupBy("host").agg(F.count("*").alias("documents"), failures)
    )
    mean, strength = _fit_beta_prior(host_counts)
    smoothed_rate = (F.col("failures") + mean * strength) / (
        F.col("documents") + strength
    )
    return host_counts.withColumn("host_failure_rate", smoothed_rate)


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without the `www.` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def text_metrics(text: Column, repeat_window: int) -> Column:
    """Return a struct of the counts used by the quality rules.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by n-grams that occur more than once in the text.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _evaluate_once(
        words,
        lambda words: _evaluate_once(lines, lambda lines: build_metrics(words, lines)),
    )


def _failure_flags(rules: QualityRules) -> dict[str, Column]:
    word_count, (min_length, max_length) = F.col("n_words"), rules.mean_word_length
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    rule_failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * word_count)
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines"))
        | ~F.col("word_chars").between(min_length * word_count, max_length * word_count)
    )
    return {"base_failed": base_failed, "rule_failed": rule_failed}


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so the largest doesn't dominate the prior. Only variance in excess
    of sampling noise is attributed to differences between hosts.
    """
    rate = F.col("failures") / F.col("documents")
    mean = F.avg(rate)
    sampling_noise = F.avg(1 / F.col("documents"))
    overdispersion = F.try_divide(F.var_pop(rate), mean * (1 - mean)) - sampling_noise
    strength = F.when(
        overdispersion > 1e-9, F.try_divide(1 - sampling_noise, overdispersion) - 1
    ).otherwise(_MAX_STRENGTH)
    mean, strength = host_counts.agg(F.coalesce(mean, F.lit(0.0)), strength).first()
    return mean, min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words in duplicate n-grams, found by sorting. Most texts have none and skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(ngram_size))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, x: acc + x
        )

    def count_repeats(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
        )
        repeat_count = _evaluate_once(
            _evaluate_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), repeat_count
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - ngram_size),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        ),
    )
    return F.when(
        F.size(words) > ngram_size, _evaluate_once(ngrams, count_repeats)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating it once even if referenced repeatedly or in a lambda."""
    return F.transform(F.array(value), func)[0]
