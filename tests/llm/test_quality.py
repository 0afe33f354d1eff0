"""Test quality metrics against a Python reference, and the rule cascade's ordering and results."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from boardwatch.llm import quality, queries
from boardwatch.llm.quality import QualityRule
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    with_doc_ids,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_rows_equal, collect_sorted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_edge_case_metrics_match_reference_without_python_udfs(spark, tmp_path):
    rng = random.Random(6)
    fragments = ["a", "b", "A", "é#", "<>", " ", " ", " ", "\n", "\r\n", " ", "\x0b"]
    rows = (
        with_doc_ids("".join(rng.choices(fragments, k=size)) for size in range(200))
        + EDGE_CASE_ROWS
    )
    documents(spark, rows, "words", "kept").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = queries.quality_report(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().toString()
    )
    assert_rows_equal(
        report_df.drop("kept"),
        [(doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows],
    )


def test_report_matches_sql_and_agrees_with_labels(spark, sample_dir):
    report_df = queries.quality_report(spark, sample_dir)
    assert_rows_equal(
        report_df.drop("kept"), run_corpus_sql(sample_dir, queries.TEXT_MEASURES_SQL)
    )
    labelled_df = report_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    predictions = collect_sorted(
        labelled_df.filter("NOT base_failed"), "kept", "quality"
    )
    assert sum(is_kept == bool(label) for is_kept, label in predictions) >= 0.95 * len(
        predictions
    )


def test_rejected_by_reports_failing_rule(spark):
    # The low-quality samples are synthetic.
    text = generate_text(1, 80)
    cases = {
        None: text,
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{text} {text}",
        "repeated_lines": "\nmenu\n".join(generate_text(seed, 10) for seed in range(8)),
        "symbols": text.replace(" ", "# "),
        "shouting": text.upper(),
        "few_letters": " ".join(str(number) for number in range(1000, 1080)),
        "word_length": " ".join(word * 3 for word in text.split()),
    }
    rows = [*with_doc_ids(cases.values()), (None, None), (None, ""), (0, text)]
    result_df = quality.with_quality(
        documents(spark, rows, "kept", "rejected_by", "trials")
    )
    rule_names = [*cases, "too_short", "too_short", None]
    expected = [
        (doc_id, name, name is None) for (doc_id, _), name in zip(rows, rule_names)
    ]
    assert_rows_equal(result_df.select("doc_id", "rejected_by", "kept"), expected)


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_documents(spark):
    def expensive_predicate(text):
        return F.length(F.sha2(F.repeat(text, 500_000), 512)) > 0

    rules = [
        QualityRule("never", lambda text: F.lit(None).cast("boolean")),
        QualityRule(
            "costly and implied", lambda text: expensive_predicate(text) & (text < "3")
        ),
        QualityRule("costly", lambda text: expensive_predicate(text) & (text > "3")),
        QualityRule("cheap", lambda text: text < "5"),
    ]
    docs_df = documents(spark, with_doc_ids("0123456789" * 20)).coalesce(1)
    plan = [
        (step.rule.name, step.rejected_share)
        for step in quality.plan_cascade(docs_df, rules)
    ]
    assert plan == [
        ("cheap", 0.5),
        ("costly", 1.0),
        ("never", 0.0),
        ("costly and implied", 0.0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    rules = [
        QualityRule("word", lambda text: text == "x"),
        QualityRule("number", lambda text: text.cast("int") > 5),
    ]
    fixed_plan = [quality.RuleEstimate(rule, 1, 1) for rule in rules]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: fixed_plan)
    result_df = quality.with_quality(documents(spark, with_doc_ids("x71")), rules)
    assert collect_sorted(result_df, "doc_id", "rejected_by") == [
        (0, "word"),
        (1, "number"),
        (2, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert quality.with_quality(documents(spark, [])).collect() == []
