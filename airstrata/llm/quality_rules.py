"""Quality filtering with count-based heuristics and a classifier for the texts that pass them.

The classifier is a logistic regression on hashed word and character n-gram frequencies. Its logits
are calibrated on held-out rows, so that fixed probability thresholds remain meaningful.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.batches import (
    sizes_to_offsets,
    map_slices,
    offsets_to_segment_ids,
    sum_segments,
    slice_by_bytes,
    to_struct_array,
    sanitize_text,
)
from airstrata.llm.training import (
    SampleLimits,
    fit_platt_scaling,
    sample_labelled_texts,
    minimize,
    prior_logit,
    sigmoid,
)
from airstrata.llm.words import (
    GOLDEN,
    Words,
    is_space,
    hash_spans,
    is_utf8_start_byte,
    hash_windows,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5

BUCKET_BITS = 18
MAX_CHAR_NGRAM_LENGTH = 3
TRAINING_BLOCK_BYTES = 1 << 20

# N-grams that cross a text boundary are assigned to an extra bucket with zero weight.
SENTINEL_BUCKET = 1 << BUCKET_BITS


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramRegression:
    """Logistic regression on hashed n-grams, with calibration folded into the weights and bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(rows=2_500, text_bytes=10 << 20),
    ) -> Self:
        """Train on a sample of labelled documents, capped by `limits`, to predict `quality`."""
        return cls.fit(*sample_labelled_texts(documents, labels, "quality", limits))

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, l2_penalty: float = 1e-5) -> Self:
        """Fit on 75% of the texts and calibrate on the rest, keeping duplicates in the same split.

        If either split is missing a class, fit on all texts without calibration. If the input has
        fewer than two classes, the model always predicts the smoothed positive rate.
        """
        if len(set(labels)) < 2:
            return cls(np.zeros(SENTINEL_BUCKET + 1), prior_logit(labels))
        is_holdout = np.array([zlib.crc32(text.as_buffer()) % 4 == 0 for text in texts])
        if len(set(zip(is_holdout, labels))) < 4:
            return cls._regress(texts, labels, l2_penalty)
        model = cls._regress(texts.filter(~is_holdout), labels[~is_holdout], l2_penalty)
        holdout = texts.filter(is_holdout)
        logits = np.concatenate(
            [model.logits(Words(holdout[rows])) for rows in slice_by_bytes(holdout)]
        )
        slope, intercept = fit_platt_scaling(logits, labels[is_holdout])
        return cls(model.weights * slope, model.bias * slope + intercept)

    def logits(self, words: Words) -> np.ndarray:
        """Return the log odds that each text is high quality."""
        return self.bias + sum(
            sum_segments(self.weights[buckets], offsets) * scales
            for buckets, offsets, scales in _extract_ngrams(words)
        )

    @classmethod
    def _regress(cls, texts: pa.Array, labels: np.ndarray, l2_penalty: float) -> Self:
        slices = slice_by_bytes(texts, TRAINING_BLOCK_BYTES)
        blocks = [
            (_compute_ngram_frequencies(Words(texts[rows])), labels[rows])
            for rows in slices
        ]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, bias = params[:-1], params[-1]
            loss = l2_penalty / 2 * weights @ weights
            gradient = np.append(l2_penalty * weights, 0)
            for (buckets, values, offsets), targets in blocks:
                logits = bias + sum_segments(weights[buckets] * values, offsets)
                loss += (np.logaddexp(0, logits) - targets * logits).sum() / len(labels)
                errors = (sigmoid(logits) - targets) / len(labels)
                gradient_terms = values * np.repeat(errors, np.diff(offsets))
                gradient[:-1] += np.bincount(buckets, gradient_terms, SENTINEL_BUCKET)
                gradient[-1] += errors.sum()
            return loss, gradient

        fitted = minimize(objective, np.zeros(SENTINEL_BUCKET + 1), steps=30)
        return cls(np.append(fitted[:-1], 0), fitted[-1])


def apply_rules(
    documents: DataFrame, model: NgramRegression, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the count columns, `base_failed`, the model's `probability` and `kept` to each document.

    The count columns are:

    - `n_words`: words in the text.
    - `word_chars`: code points within words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a word 5-gram that occurs more than once in the text.

    A text fails the base rules if it has too few words or too many repeated words. It is marked
    `kept` if it passes those rules and its probability meets the threshold.

    Texts are not truncated and no shuffle is needed. Null or empty texts have zero counts, so they
    fail the minimum word count. Duplicate rows are preserved and get identical results. Existing
    columns with an output column's name are overwritten; all others pass through, including nulls.
    Empty input returns an empty DataFrame.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        return to_struct_array(
            **_compute_counts(words), probability=sigmoid(model.logits(words))
        )

    fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    metrics = map_slices(
        sanitize_text("text"), compute_metrics, f"{fields}, probability double"
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    is_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    return (
        documents.drop(*COUNT_COLUMNS, "probability")
        .select(F.struct("*").alias("document"), metrics.alias("measures"))
        .select("document.*", "measures.*")
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept", ~base_failed & (F.col("probability") >= thresholds.min_probability)
        )
    )


def _compute_counts(words: Words) -> dict[str, np.ndarray]:
    data = words.data
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_segments(
            is_utf8_start_byte(data) & ~is_space(data), words.text_bounds
        ),
        "n_symbols": sum_segments(IS_SYMBOL[data], words.text_bounds),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    hashes = hash_spans(words.data, starts, ends)
    hashes_by_text = np.split(hashes, np.searchsorted(starts, words.text_bounds[1:-1]))
    return np.array([len(lines) - len(set(lines.tolist())) for lines in hashes_by_text])


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.bounds)
    starts = np.flatnonzero(
        text_ids[: 1 - REPEAT_WINDOW] == text_ids[REPEAT_WINDOW - 1 :]
    )
    keys = hash_windows(words.hashes, REPEAT_WINDOW)[starts] + text_ids[starts].view(
        np.uint64
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[np.concatenate([order[duplicates], order[duplicates + 1]])]
    is_repeated = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return sum_segments(is_repeated, words.bounds)


def _extract_ngrams(
    words: Words,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hash buckets, text offsets and per-text scale factors for each n-gram type.

    Word bigrams use the difference of the two word hashes, so all doubled words share one bucket
    and the model learns repetition once rather than per word. For length normalisation, five
    characters count as one word.
    """
    scales = 1 / np.maximum(np.diff(words.bounds), 1)
    yield _assign_buckets(words.hashes, words.bounds, 1), words.bounds, scales
    yield _assign_buckets(
        words.hashes - np.roll(words.hashes, -1), words.bounds, 2
    ), words.bounds, scales

    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = sizes_to_offsets(
        sum_segments(is_utf8_start_byte(words.data), words.text_bounds)
    )
    hashes = code_points * GOLDEN
    for ngram_length in range(2, MAX_CHAR_NGRAM_LENGTH + 1):
        hashes = (hashes + np.roll(code_points, 1 - ngram_length)) * GOLDEN
        yield _assign_buckets(hashes, offsets, ngram_length), offsets, 5 / np.diff(
            offsets
        )


def _assign_buckets(
    hashes: np.ndarray, offsets: np.ndarray, ngram_length: int
) -> np.ndarray:
    buckets = (hashes >> (64 - BUCKET_BITS)).view(np.int64)
    for from_end in range(1, ngram_length):
        buckets[offsets[1:][np.diff(offsets) >= from_end] - from_end] = SENTINEL_BUCKET
    return buckets


def _compute_ngram_frequencies(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text n-gram frequencies in CSR format: buckets, values and row offsets."""
    entries = []
    for buckets, offsets, scales in _extract_ngrams(words):
        keys = (offsets_to_segment_ids(offsets) * SENTINEL_BUCKET + buckets)[
            buckets != SENTINEL_BUCKET
        ]
        keys, counts = np.unique(keys, return_counts=True)
        entries.append((keys, counts * scales[keys // SENTINEL_BUCKET]))
    keys, values = map(np.concatenate, zip(*entries))
    order = np.argsort(keys)
    text_ids, buckets = np.divmod(keys[order], SENTINEL_BUCKET)
    return (
        buckets,
        values[order],
        np.searchsorted(text_ids, np.arange(len(words.bounds))),
    )
