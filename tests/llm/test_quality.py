"""Evaluate both quality models on held-out data and check counts against a Python reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airstrata.llm import quality_network
from airstrata.llm.quality_network import QualityNetwork
from airstrata.llm.quality_rules import COUNT_COLUMNS, NgramRegression, apply_rules
from airstrata.llm.training import SampleLimits, sample_labelled_texts
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    make_low_quality_text,
    make_labelled_texts,
    make_edge_case_documents,
    make_prose,
)

TRAINING = make_labelled_texts(random.Random(1), 400)
HELD_OUT = make_labelled_texts(random.Random(2), 300)


@pytest.fixture(scope="module")
def tables(spark):
    return make_documents(spark, [row[0] for row in TRAINING]), corpus.labels(
        spark, TRAINING
    )


@pytest.fixture(scope="module")
def network(tables):
    return QualityNetwork.train(*tables)


@pytest.fixture(scope="module")
def regression(tables):
    return NgramRegression.train(*tables)


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sampling_respects_limits_and_deduplicates_rows(tables):
    docs, labels = tables
    texts, sampled_labels = sample_labelled_texts(
        docs.union(docs), labels, "quality", SampleLimits(rows=50)
    )
    assert len(set(texts.to_pylist())) == len(texts) == 50
    assert set(zip(texts.to_pylist(), sampled_labels)) <= {row[:2] for row in TRAINING}
    texts, _ = sample_labelled_texts(
        docs, labels, "quality", SampleLimits(text_bytes=20_000)
    )
    assert 18_000 < len("".join(texts.to_pylist()).encode()) <= 20_000


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    untrained = QualityNetwork._untrained(rng)
    network = QualityNetwork(*(w + rng.normal(0, 0.1, w.shape) for w in untrained))
    chunks = rng.integers(0, 257, (4, quality_network.CHUNK))
    labels = np.array([0, 1])

    def loss(net):
        logits = (
            net._judge(net._responses(chunks).max(axis=2).T, chunks)[-1]
            .reshape(2, 2)
            .mean(1)
        )
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for name, gradient in network._gradient(chunks, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_network_is_accurate_on_held_out_data(spark, network):
    texts, quality, _ = map(list, zip(*HELD_OUT))
    assert (
        np.mean((np.array(corpus.score_texts(spark, network, texts)) >= 0.3) == quality)
        > 0.97
    )


def test_network_scores_full_text_and_handles_edge_cases(spark, network):
    rng = random.Random(3)
    clean_text = make_prose(rng, 2_000)
    degraded_text = "\n".join(
        [clean_text, *(make_low_quality_text(rng, 200) for _ in range(100))]
    )
    scores = corpus.score_texts(
        spark, network, [*corpus.EDGE_CASE_TEXTS, clean_text, clean_text, degraded_text]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[-3] == pytest.approx(
        scores[-2]
    )
    assert scores[-1] < 0.3 < scores[-2]
    assert corpus.score_texts(spark, network, []) == []


def test_regression_is_accurate_and_calibrated_on_held_out_data(spark, regression):
    texts, quality, _ = map(list, zip(*HELD_OUT))
    results = sorted(apply_rules(make_documents(spark, texts), regression).collect())
    assert (
        np.mean(
            [(row.probability - label) ** 2 for row, label in zip(results, quality)]
        )
        < 0.01
    )
    assert [row.kept for row in results] == list(map(bool, quality))


def test_counts_and_base_rules_match_python_reference(spark, regression):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "é# ", "\n", "a\r\n", "<"], k=n)) for n in range(150)
    ]
    for word_count in (9, 10, 49, 50):
        words = [f"w{n}" for n in range(word_count)]
        texts.append(" ".join(words[:-5] + words[:5] if word_count > 10 else words))
    conflicting_columns = dict.fromkeys(
        ("n_words", "kept", "document", "measures"), F.lit("mine")
    )
    docs = (
        make_edge_case_documents(spark)
        .union(make_documents(spark, texts))
        .withColumns(conflicting_columns)
    )

    results = apply_rules(docs, regression).collect()
    assert len(results) == len(texts) + 12
    assert [row.base_failed for row in results[-4:]] == [True, False, True, False]
    for row in results:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(
            row.text or ""
        )
        assert row.kept == (not row.base_failed and row.probability >= 0.5)
        assert row.document == row.measures == "mine"


@pytest.mark.parametrize(("marks", "share"), [([], 0.5), ([1, 1], 0.75)])
def test_models_predict_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    texts = pa.array(["text"] * len(marks), pa.string())
    marks = np.array(marks, int)
    assert QualityNetwork.fit(texts, marks).probabilities(
        pa.array([""])
    ) == pytest.approx(share)
    model = NgramRegression.fit(texts, marks)
    assert apply_rules(
        make_documents(spark, [None]), model
    ).first().probability == pytest.approx(share)
    assert apply_rules(make_documents(spark, []), model).collect() == []
