"""Test the string kernel against a reference and the classifier on held-out and obfuscated text."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from airstrata.llm.sentences import Sentences
from airstrata.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks
from airstrata.llm.toxicity import ToxicityClassifier
from tests.llm import corpus
from tests.llm.corpus import (
    INSULTS,
    make_documents,
    make_toxic_text,
    make_labelled_texts,
    make_prose,
    score_texts,
)


@pytest.fixture(scope="module")
def machine(spark):
    rows = make_labelled_texts(random.Random(1), 500)
    docs = make_documents(spark, [row[0] for row in rows])
    return ToxicityClassifier.train(docs, corpus.labels(spark, rows))


def kernel(left, right):
    def compute_trigram_weights(word):
        weights, word = Counter(), f" {word} "
        for i, j, k in combinations(range(len(word)), 3):
            if k - i - 2 <= MAX_SKIPPED:
                weights[word[i], word[j], word[k]] += DECAY ** (k - i - 2)
        return weights

    def dot(a, b):
        return sum(weight * b[trigram] for trigram, weight in a.items())

    a = compute_trigram_weights(left)
    b = compute_trigram_weights(right)
    return (dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5) ** 3 if a and b else 0


def test_kernel_and_features_match_reference():
    landmark_words = ["nitwit", "dimwit", "banana"]
    words = ["nixtwit", "", "a", "bananana", "dimwit"]
    landmarks = Landmarks(pa.array(landmark_words))
    kernel_matrix = np.vstack(list(landmarks.kernel_blocks(pa.array(words))))
    assert np.allclose(
        kernel_matrix,
        [[kernel(word, landmark) for landmark in landmark_words] for word in words],
    )

    features = (
        next(landmarks.kernel_blocks(pa.array(landmark_words))) @ landmarks.whitening()
    )
    assert np.allclose(
        kernel_matrix @ landmarks.whitening() @ features.T, kernel_matrix
    )


def test_sentence_parsing_deobfuscates_words():
    texts = ["You N.I.T-w1t! b u f f oon\na b, cd cd", "", "w " * 2 + "ab " * 31]
    sentences = Sentences(pa.array(texts))
    words = sentences.vocabulary.take(sentences.words).to_pylist()
    assert [set(words[start:end]) for start, end in pairwise(sentences.bounds)] == [
        {"you", "nitwt"},
        {"buff", "oon"},
        {"a", "b", "cd"},
        {"w", "ab"},
        {"ab"},
    ]
    assert sentences.text_bounds.tolist() == [0, 3, 3, 5]


def test_classifier_is_accurate_on_held_out_data(spark, machine):
    texts, _, labels = map(list, zip(*make_labelled_texts(random.Random(2), 400)))
    assert (
        np.mean((np.array(score_texts(spark, machine, texts)) >= 0.3) == labels) > 0.99
    )


def test_detects_obfuscated_insults(spark, machine):
    rng = random.Random(3)
    obfuscated_insults = ["n i t w i t", "B.U.F.F.O.O.N", "dim*wit", "nit\u200bwit"]
    obfuscated_insults += ["scouundrel", "blockxhead"]
    assert (
        min(
            score_texts(
                spark,
                machine,
                [make_toxic_text(rng, [word]) for word in obfuscated_insults],
            )
        )
        >= 0.3
    )


def test_detects_insult_at_end_of_long_text_and_handles_edge_cases(spark, machine):
    long_text = make_prose(random.Random(4), 50_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} nitwit",
        f"{long_text} nitwit",
    ]
    *clean_scores, toxic_score, duplicate_score = score_texts(spark, machine, texts)
    assert (
        0 <= clean_scores[0] == clean_scores[1] == min(clean_scores)
        and max(clean_scores) < 0.3 < toxic_score == duplicate_score
    )
    assert score_texts(spark, machine, []) == []


def test_classifier_trains_on_single_sentence_examples(spark):
    rng = random.Random(5)
    texts = [
        " ".join(make_prose(rng, 1).strip(".,") for _ in range(6)) for _ in range(120)
    ]
    texts[:60] = (f"{text} {rng.choice(INSULTS)}" for text in texts[:60])
    classifier = ToxicityClassifier.fit(pa.array(texts), np.repeat([1, 0], 60))
    clean_score, toxic_score = score_texts(
        spark, classifier, ["bade kale mino", "bade buffoon mino"]
    )
    assert clean_score < 0.3 < toxic_score


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    classifier = ToxicityClassifier.train(
        make_documents(spark, []), corpus.labels(spark, [])
    )
    assert max(score_texts(spark, classifier, [None, "nitwit. nitwit. nitwit"])) < 0.3
    blank_text_classifier = ToxicityClassifier.fit(
        pa.array(["", " "]), np.array([0, 1])
    )
    assert len(blank_text_classifier.landmarks.words) == 0
