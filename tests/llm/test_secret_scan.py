"""Test secret detection and redaction. All keys, tokens and passwords here are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from boardwatch.llm import queries, secret_scan
from boardwatch.llm.forest import train_forest
from boardwatch.llm.secret_candidates import Candidate, candidates
from boardwatch.llm.secret_examples import NUM_EXAMPLES, generate_synthetic_findings
from boardwatch.llm.workspace import Workspace
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import create_df, sort_rows, collect_sorted

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
SECRETS = {
    'api_key = "{}"': "Zq8xV2mLr0Tn5KdW7yBc3HsJ",
    "export DB_PASSWORD={} # main": "k9!Tz#41mQx7",
    "mysql://root:{}@10.0.0.1/shop": "u7Gh2Lp9Xq4R",
    "pasted {} by mistake": "ghp_Q3vN8xLw1Rz6Ty0Km5Hb9Jd2Fs7Gc4Pa8UeX",
    "TOKEN = '{}'": "5F1C9A7E03B8D6241E7A90C3B5D8F2A6",
    "password={}": "hunter2",
    "password: {}": "correcthorsebattery",
    'passphrase = "{}"': "purple monkey's old dishwasher",
    "Server=db;Pwd={};Port=1": "tiger",
    "'password' => '{}',": "open sesame",
}
NON_SECRETS = [
    "commit 5f1c9a7e03b8d6241e7a90c3b5d8f2a64c7e19b0 fixed it",
    '"request_id": "3b241101-e2bb-4255-8caf-4136c566a962"',
    'password = "your_password_here"',
    'api_key = "xxxxxxxxxxxxxxxxxxxx"',
    "new DefaultRequestHandlerFactory()",
    "order 9807915762804490 has shipped",
    "password = None",
    '"password": "Enter your password"',
    "author: Zalvek",
]


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    return secret_scan.train_synthetic_scanner(
        queries.read_documents(spark, sample_dir)
    )


@pytest.mark.parametrize("line", SECRETS)
def test_redacts_secret(scanner, line):
    _, [(start, end, _)], redacted = scanner.scan(line.format(SECRETS[line]), "")
    assert line.format(SECRETS[line])[start:end] == SECRETS[line]
    assert redacted == line.format(secret_scan.REDACTED)
    assert scanner.scan(redacted, "") == (0, [], None)


@pytest.mark.parametrize("line", NON_SECRETS)
def test_filters_out_false_positive(scanner, line):
    assert scanner.scan(line, "") == (1, [], None)


@pytest.mark.parametrize(
    "value", ["x", "a:b=c", "it's", '"a b"', r'"a \" b"', '"never closed']
)
def test_any_value_assigned_to_credential_name_is_candidate(value):
    candidate_values = [
        candidate.value
        for _, candidate in candidates(f"DB_PASSWORD_2  =      {value}", "")
    ]
    assert candidate_values == [value.strip('"')]


def test_token_inside_secret_phrase_is_redacted_once(scanner):
    line = 'secret = "open Zq8xV2mLr0Tn5KdW7yBc3HsJ sesame" # main'
    num_candidates, secrets, redacted = scanner.scan(line, "")
    assert (num_candidates, len(secrets), redacted) == (
        2,
        1,
        'secret = "<secret>" # main',
    )


def test_held_out_accuracy(spark, scanner):
    findings = generate_synthetic_findings(
        spark, scanner.describer.dictionary, NUM_EXAMPLES + 2000
    ).tail(1500)
    features = np.array(
        [scanner.describer.features(Candidate(*row[:-1])) for row in findings]
    )
    predictions = scanner.forest.predict(features) >= secret_scan.THRESHOLD
    assert np.mean(predictions == [row.is_secret for row in findings]) >= 0.95


def test_redacts_exactly_the_tokens_in_sample_corpus(spark, data_root, scanner):
    docs_df = queries.read_documents(spark, str(data_root / "sf0.01"))
    pairs = collect_sorted(
        secret_scan.with_secrets(docs_df, scanner), "text", "redacted"
    )
    assert any(text != redacted for text, redacted in pairs)
    for text, redacted in pairs:
        assert redacted == re.sub(r'(?i)(?<=token = ")\w+', secret_scan.REDACTED, text)


def test_edge_case_rows_are_unchanged(spark, scanner):
    rows = [*EDGE_CASE_ROWS, (1, "=a" * 100_000), (2, "-----BEGIN A-----\n" * 5000)]
    docs_df = documents(spark, rows, "secrets", "redacted").selectExpr(
        "*", "string(NULL) AS source"
    )
    scanned_df = secret_scan.with_secrets(docs_df, scanner)
    assert collect_sorted(scanned_df, "doc_id", "redacted", "secrets") == sort_rows(
        (*row, []) for row in rows
    )
    assert secret_scan.redact_secrets(docs_df, scanner).columns == docs_df.columns
    assert secret_scan.redact_secrets(docs_df.limit(0), scanner).collect() == []


def test_learns_safe_paths_from_labelled_findings(spark):
    rng = random.Random(10)
    paths = {True: "deploy/live.env", False: "tests/data.env"}
    rows = [
        (rng.randbytes(16).hex(), "key=", None, paths[label], label)
        for label in [*paths] * 100
    ]
    rows += [(None, None, None, None, False), ("x", "", "", "", None)]
    findings_df = create_df(spark, FINDINGS_SCHEMA, rows)
    scanner = secret_scan.train_scanner(findings_df, [], trees=10, depth=3)
    for is_secret, path in paths.items():
        assert (
            bool(scanner.scan(f"key={rng.randbytes(16).hex()}", path)[1]) == is_secret
        )
    with pytest.raises(ValueError, match="both"):
        secret_scan.train_scanner(findings_df.filter("is_secret"), [])


def test_exported_forest_matches_spark_predictions(spark, monkeypatch):
    points = np.random.default_rng(11).random((300, 3))
    rows = [(point.tolist(), float(point.sum() > 1.5)) for point in points]
    training_df = create_df(spark, "features array<double>, label double", rows)
    fitted_models = []
    original_fit = RandomForestClassifier.fit

    def fit_and_capture(classifier, dataset):
        fitted_models.append(original_fit(classifier, dataset))
        return fitted_models[0]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_capture)
    with Workspace(spark, "forest") as workspace:
        forest = train_forest(training_df, workspace, trees=5, depth=4)
    scored_df = fitted_models[0].transform(
        training_df.withColumn("features", array_to_vector("features"))
    )
    assert forest.predict(points) == pytest.approx(
        [row.probability[1] for row in scored_df.collect()]
    )
