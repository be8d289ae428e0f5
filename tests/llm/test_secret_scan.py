"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from airstrata.llm.forest import train_forest_as_sql
from airstrata.llm.secret_scan import REDACTION, SecretScanner, extract_candidates
from airstrata.llm.starter_findings import generate_starter_findings
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, make_documents, make_edge_case_documents

HEX = hashlib.sha1(b"made up").hexdigest()
SECRETS = [
    ("and then ", "AKIA" + "Q7ZXW2MJ5KRTB4VN", " was pasted"),
    ("é😀 ", "AKIA" + "QHZXWLMJPKRTBYVN", ""),
    ("use password=", HEX[:18], " to log in"),
    ('token = "', HEX, '"'),
    ("A_VERY_LONG_S3_SECRET_KEY=", "x9Kq2vTb7Lw4Zp1R", "\n"),
    ("Authorization: Bearer ", "q8ZkT3vXb1Nw/Yr7LcE2mJ5sHd9+Ga4UoPf6iW0x", ""),
]
NON_SECRETS = [
    f"fixed in commit {HEX}",
    'password = "your_password_here"',
    "token=xxxxxxxxxxxxxxxx",
    "see createDefaultResponseHandler2 for more",
    '"id": "3f2b8c1e-9a47-4d05-b6e3-71c0d2a95f84"',
]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.train(generate_starter_findings(spark))


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    texts = [*map("".join, SECRETS), *NON_SECRETS]
    rows = sorted(scanner.scan(make_documents(spark, texts)).collect())
    assert [row.n_candidates for row in rows] == [1] * len(texts)
    assert [row.text for row in rows] == [
        *(prefix + REDACTION + suffix for prefix, _, suffix in SECRETS),
        *NON_SECRETS,
    ]
    spans = [[secret[:2] for secret in row.secrets] for row in rows]
    assert spans == [[(len(prefix), len(value))] for prefix, value, _ in SECRETS] + [
        []
    ] * len(NON_SECRETS)


def test_scanner_is_accurate_on_held_out_findings(spark, scanner):
    held_out_df = generate_starter_findings(spark, 7_500).offset(6_000)
    scanned_df = scanner.scan(
        held_out_df.withColumn("text", F.concat("before", "value", "after")), "path"
    )
    is_correct = (F.size("secrets") > 0) == F.col("is_secret")
    assert scanned_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97


def test_locates_every_secret_in_long_text(spark, scanner):
    values = [hashlib.sha1(bytes(n)).hexdigest() for n in range(700)]
    text = LONG_TEXT + "".join(
        f" commit {value[::-1]}\ntoken={value}" for value in values
    )
    row = scanner.scan(make_documents(spark, [text])).first()
    assert [text[s.start : s.start + s.length] for s in row.secrets] == values
    assert row.text.count(REDACTION) == 700 and row.n_candidates == 1_400


def test_scan_preserves_edge_case_rows_and_conflicting_columns_without_python_udfs(
    spark, scanner
):
    conflicting_columns = dict.fromkeys(
        ("values", "gaps", "document", "path", "features"), F.lit("mine")
    )
    docs = make_edge_case_documents(spark).withColumns(conflicting_columns)
    scanned_df = scanner.scan(docs.withColumn("secrets", F.lit("old")))
    assert_same_rows(
        scanned_df.filter(F.size("secrets") == 0).select(docs.columns), docs
    )
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()
    assert scanner.scan(make_documents(spark, [])).collect() == []


def test_scanner_trains_on_labelled_candidates(spark):
    texts = [f"key={HEX[n:]} here" for n in range(20)]
    docs = make_documents(spark, texts, sources=["tests/a.py", "app/.env"] * 10)
    candidates = extract_candidates(docs)
    assert tuple(candidates.first()) == (0, "tests/a.py", "key=", HEX, " here")

    findings = candidates.withColumn("is_secret", F.col("path") == "app/.env")
    scanned_df = SecretScanner.train(findings).scan(docs)
    assert [len(row.secrets) for row in sorted(scanned_df.collect())] == [0, 1] * 10
    with pytest.raises(ValueError, match="no labelled findings"):
        SecretScanner.train(findings.limit(0))


def test_sql_expression_matches_trained_tree_predictions(spark):
    features = F.array(F.col("id") % 7 / 1e9, -F.col("id") % 11)
    label = (F.col("id") % 7 > 2) != (F.col("id") % 11 > 7)
    examples = (
        spark.range(300, numPartitions=1)
        .select(features, label)
        .toDF("features", "label")
    )
    vectors = examples.select(
        array_to_vector("features"), F.col("label").cast("int"), "features"
    )
    estimator = RandomForestClassifier(
        numTrees=1, maxDepth=3, seed=0, featuresCol="vector"
    )
    vectors = vectors.toDF("vector", "label", "features")
    predictions = estimator.fit(vectors).transform(vectors)
    assert predictions.filter(
        f"prediction != {train_forest_as_sql(examples, 1, 3)}"
    ).isEmpty()
