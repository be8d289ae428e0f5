"""Toxicity by a support vector machine on sentences, with a subsequence string kernel.

The kernel of two sentences is the sum of the string kernels of their words. Landmark words give it
Nyström features, on which the machine is linear. A sentence's margin is therefore a sum over its
words, and each distinct word is compared with the landmarks only once. A text is judged by its two
worst sentences. Labels may be given for single sentences or for longer texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.sql import Column, DataFrame, SparkSession

from airstrata.functions import ColumnOrName
from airstrata.llm.batches import (
    WordMemo,
    bounds_of,
    once_per_worker,
    over_slices,
    owners_of,
    run_sums,
    whole_text,
)
from airstrata.llm.sentence_labels import highest, label_sentences
from airstrata.llm.sentences import Sentences
from airstrata.llm.string_kernel import Landmarks
from airstrata.llm.training import (
    SampleBound,
    calibration,
    labelled_sample,
    minimize,
    sigmoid,
)

SHARPNESS = 3.0
SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class ToxicityMachine:
    """A sentence's margin is the bias plus its words' kernels with the landmarks, weighted.

    `slope` and `shift` turn the evidence of a text's two highest margins into log odds.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def train(
        cls, documents: DataFrame, labels: DataFrame, bound: SampleBound = SampleBound()
    ) -> Self:
        """Fit `labels.toxic` on at most `bound` of the labelled documents."""
        return cls.fit(*labelled_sample(documents, labels, "toxic", bound))

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        landmarks: int = 384,
        sentences_per_kind: int = 2_000,
        cost: float = 1.0,
        seed: int = 0,
    ) -> Self:
        """Fit the machine on sentences, then calibrate it on the texts.

        It sees four kinds of sentence: toxic ones, the same with a letter put into each insult,
        clean ones, and the clean ones that a first fit finds most toxic. Without both toxic and
        clean sentences to learn from, every text scores as clean.
        """
        nothing_toxic = cls(Landmarks(pa.array([], pa.string())), np.zeros(0), -1.0)
        if len(set(labels)) < 2:
            return nothing_toxic
        sentences = Sentences(texts)
        toxic, clean, telling = label_sentences(sentences, labels)
        if not (len(telling) and clean.any()):
            return nothing_toxic

        random = np.random.default_rng(seed)
        chosen = _choose_landmarks(sentences, clean, telling, landmarks)
        whitening = chosen.whitening()

        def features(ids: np.ndarray, disguised: Sequence[int] = ()) -> np.ndarray:
            ids = ids[:sentences_per_kind]
            return _kernel_rows(chosen, sentences, ids, disguised, random) @ whitening

        def fit_against(*clean_examples: np.ndarray) -> Self:
            weights, bias = _support_vector_machine(
                toxic_examples, np.vstack(clean_examples), cost
            )
            return cls(chosen, whitening @ weights, bias)

        toxic, clean = (
            random.permutation(np.flatnonzero(side)) for side in (toxic, clean)
        )
        toxic_examples = np.vstack(
            [features(toxic), features(toxic, disguised=telling)]
        )
        ordinary = features(clean)
        first = fit_against(ordinary)
        by_word = first.word_margins(sentences.vocabulary)
        hardest = highest(clean, first._margins(sentences, by_word), sentences_per_kind)
        machine = fit_against(ordinary, features(hardest))
        return machine._calibrated(sentences, labels, telling, random)

    def score(self, text: ColumnOrName) -> Column:
        """The probability that the text is toxic.

        Every sentence of a text of any length is scored. A text without words, null included, gets
        the lowest score. Nothing but the text counts, so repeated rows score alike and other
        columns play no part.
        """

        def new_memo() -> WordMemo:
            return WordMemo(lambda words: pa.array(self.word_margins(words)))

        memo = once_per_worker(SparkSession.active(), new_memo)

        def score(texts: pa.Array) -> pa.Array:
            sentences = Sentences(texts)
            by_word = memo()(sentences.vocabulary).to_numpy()
            return pa.array(
                sigmoid(self.slope * self._evidence(sentences, by_word) + self.shift)
            )

        return over_slices(whole_text(text), score, "double", SLICE_BYTES)

    def word_margins(self, words: pa.Array) -> np.ndarray:
        """What each word adds to the margin of a sentence that holds it."""
        blocks = self.landmarks.kernel_blocks(words)
        return np.concatenate(
            [np.einsum("wl,l->w", block, self.weights) for block in blocks]
        )

    def _margins(self, sentences: Sentences, by_word: np.ndarray) -> np.ndarray:
        return self.bias + run_sums(by_word[sentences.words], sentences.bounds)

    def _evidence(self, sentences: Sentences, by_word: np.ndarray) -> np.ndarray:
        """The logarithm of how far each text's two worst sentences lie on the toxic side.

        That distance is smoothed, so that clean sentences count a little and never negatively.
        """
        excess = np.logaddexp(0, SHARPNESS * self._margins(sentences, by_word))
        text = owners_of(sentences.text_bounds)
        worst_first = excess[np.lexsort((-excess, text))]
        leading = np.arange(len(text)) - sentences.text_bounds[text] < 2
        return np.log(
            np.exp(-SHARPNESS) + run_sums(worst_first * leading, sentences.text_bounds)
        )

    def _calibrated(
        self,
        sentences: Sentences,
        labels: np.ndarray,
        telling: np.ndarray,
        random: Generator,
    ) -> Self:
        """Every fifth toxic text also counts in disguise, so that weaker matches still tell."""
        by_word = self.word_margins(sentences.vocabulary)
        plain = self._evidence(sentences, by_word)
        insults = sentences.vocabulary.take(telling).to_pylist()
        by_word[telling] = self.word_margins(
            pa.array([_disguise(w, random) for w in insults])
        )
        hidden = self._evidence(sentences, by_word)[labels == 1][::5]
        slope, shift = calibration(
            np.append(plain, hidden), np.append(labels, [1] * len(hidden))
        )
        return replace(self, slope=slope, shift=shift)


def _choose_landmarks(
    sentences: Sentences, clean: np.ndarray, telling: np.ndarray, count: int
) -> Landmarks:
    """Up to half are the most telling words, and half the recurring clean words most like them."""
    vocabulary = sentences.vocabulary
    telling = telling[: count // 2]
    recurring = np.setdiff1d(np.flatnonzero(sentences.word_counts(clean) > 1), telling)
    blocks = Landmarks(vocabulary.take(telling)).kernel_blocks(
        vocabulary.take(recurring)
    )
    likeness = np.concatenate([block.max(axis=1) for block in blocks])
    lookalikes = recurring[highest(np.arange(len(recurring)), likeness, count // 2)]
    return Landmarks(vocabulary.take(np.concatenate([telling, lookalikes])))


def _disguise(word: str, random: Generator) -> str:
    cut = random.integers(len(word) + 1)
    return word[:cut] + ascii_lowercase[random.integers(26)] + word[cut:]


def _kernel_rows(
    landmarks: Landmarks,
    sentences: Sentences,
    chosen: np.ndarray,
    disguised: Sequence[int],
    random: Generator,
) -> np.ndarray:
    """The chosen sentences' kernels with the landmarks, after disguising some words."""
    rows = []
    for part in np.array_split(chosen, len(chosen) // 200 + 1):
        own = [
            sentences.words[sentences.bounds[i] : sentences.bounds[i + 1]] for i in part
        ]
        ids = np.concatenate([np.zeros(0, np.int32), *own])
        words = sentences.vocabulary.take(ids).to_pylist()
        for index in np.flatnonzero(np.isin(ids, disguised)):
            words[index] = _disguise(words[index], random)
        kernel = np.vstack(list(landmarks.kernel_blocks(pa.array(words, pa.string()))))
        rows.append(run_sums(kernel, bounds_of(list(map(len, own)))))
    return np.vstack(rows)


def _support_vector_machine(
    toxic: np.ndarray, clean: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """The weights and bias that minimise the squared hinge loss, solved in the primal."""

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = point[:-1], point[-1]
        loss = weights @ weights / 2
        gradient = np.append(weights, 0)
        for features, side in ((toxic, 1), (clean, -1)):
            slack = np.maximum(1 - side * (features @ weights + bias), 0)
            loss += cost * slack @ slack
            gradient -= 2 * cost * side * np.append(slack @ features, slack.sum())
        return loss, gradient

    fitted = minimize(objective, np.zeros(toxic.shape[1] + 1), steps=150)
    return fitted[:-1], float(fitted[-1])
