"""A cascade of quality rules that short-circuits on the first failure, without Python UDFs.

Rules are profiled on a sample and ordered by rejection rate per unit cost. The order affects only
the runtime and which failure is reported, never whether a document is kept.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm import text_measures as measures
from boardwatch.llm.documents import sanitize_text
from boardwatch.llm.text_measures import evaluate_once

SAMPLE_ROWS = 2000
MIN_WORDS = 50


class QualityRule(NamedTuple):
    """A named ``rejects`` predicate over non-null text. A null result counts as a pass."""

    name: str
    rejects: Callable[[Column], Column]


class RuleEstimate(NamedTuple):
    """A rule's time per document, and its rejection rate on documents that pass earlier rules."""

    rule: QualityRule
    nanoseconds: float
    rejected_share: float


def _is_too_short(text: Column) -> Column:
    return ~text.rlike(rf"^\s*+(?:\S++\s*+){{{MIN_WORDS}}}")


def _repeats_phrases(text: Column) -> Column:
    return evaluate_once(
        measures.words(text),
        lambda w: measures.count_repeated_phrase_words(w) > F.size(w) / 2,
    )


def _repeats_lines(text: Column) -> Column:
    def has_excess_duplicates(lines: Column) -> Column:
        # Always allow two duplicates, since a short text may have the same header and footer.
        return measures.count_duplicates(lines) > F.greatest(
            F.size(lines) * 0.3, F.lit(2)
        )

    return evaluate_once(measures.lines(text), has_excess_duplicates)


def _has_excess_symbols(text: Column) -> Column:
    return measures.symbols(text) > F.length(text) * 0.02


def _has_excess_uppercase(text: Column) -> Column:
    return _matched_char_ratio(text, r"\p{Lu}{2,}") > 0.3


def _lacks_letters(text: Column) -> Column:
    return _matched_char_ratio(text, r"[^\p{L}\s\p{M}]+") > 0.3


def _has_odd_word_lengths(text: Column) -> Column:
    mean_length = evaluate_once(
        measures.words(text), lambda w: F.try_divide(measures.word_chars(w), F.size(w))
    )
    return evaluate_once(mean_length, lambda length: ~length.between(2, 12))


def _matched_char_ratio(text: Column, pattern: str) -> Column:
    return 1 - F.try_divide(
        F.length(F.regexp_replace(text, pattern, "")), F.length(text)
    )


# Substance rules check for enough non-repeated content; style rules check that it resembles prose.
SUBSTANCE_RULES = (
    QualityRule("too_short", _is_too_short),
    QualityRule("repeated_phrases", _repeats_phrases),
)
STYLE_RULES = (
    QualityRule("repeated_lines", _repeats_lines),
    QualityRule("symbols", _has_excess_symbols),
    QualityRule("shouting", _has_excess_uppercase),
    QualityRule("few_letters", _lacks_letters),
    QualityRule("word_length", _has_odd_word_lengths),
)
RULES = SUBSTANCE_RULES + STYLE_RULES


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Return rule estimates in execution order, based on about ``sample_rows`` sampled documents.

    Greedily picks the rule that rejects the most remaining documents per nanosecond, so redundant
    rules run last. Ties are broken by lower cost, then by input order.
    """
    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
    texts = sample.select(sanitize_text().alias("text"))
    trials = texts.select(
        F.array(*(_time_rule(rule, F.col("text")) for rule in rules)).alias("trials")
    )
    durations = (
        F.col("trials")[i]["end"] - F.col("trials")[i]["start"]
        for i in range(len(rules))
    )
    outcomes = trials.groupBy(F.col("trials.rejects").alias("rejects")).agg(
        F.count("*").alias("rows"), F.array(*map(F.sum, durations)).alias("nanoseconds")
    )
    outcomes = outcomes.collect()
    n_sampled = max(1, sum(outcome.rows for outcome in outcomes))

    def estimate_rule(index: int) -> RuleEstimate:
        cost = (
            max(1, sum(outcome.nanoseconds[index] for outcome in outcomes)) / n_sampled
        )
        n_rejected = sum(
            outcome.rows for outcome in remaining if outcome.rejects[index]
        )
        return RuleEstimate(
            rules[index], cost, n_rejected / max(1, sum(o.rows for o in remaining))
        )

    def get_priority(index: int) -> tuple[float, float]:
        _, cost, rejection_rate = estimate_rule(index)
        return rejection_rate / cost, -cost

    plan, remaining, pending_rules = [], outcomes, list(range(len(rules)))
    while pending_rules:
        pending_rules.remove(best := max(pending_rules, key=get_priority))
        plan.append(estimate_rule(best))
        remaining = [outcome for outcome in remaining if not outcome.rejects[best]]
    return plan


def with_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first failed rule or null.

    Rows are evaluated independently. Null and empty texts count as too short. Since timings vary,
    ``rejected_by`` may differ between runs for a text that fails several rules.
    """
    rejection_reasons = (
        F.when(evaluate_once(sanitize_text(), step.rule.rejects), step.rule.name)
        for step in plan_cascade(docs, rules, sample_rows)
    )
    evaluated_docs = docs.withColumn("rejected_by", F.coalesce(*rejection_reasons))
    return evaluated_docs.withColumn("kept", F.isnull("rejected_by"))


def _time_rule(rule: QualityRule, text: Column) -> Column:
    """Evaluate and time a rule inside the task, so job scheduling overhead is excluded."""

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    rejects = evaluate_once(text, rule.rejects).alias("rejects")
    return F.struct(nano_time().alias("start"), rejects, nano_time().alias("end"))
