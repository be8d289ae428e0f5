"""Shared training utilities for the corpus classifiers: bounded sampling and an optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.batches import sanitize_text


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a classifier's training sample."""

    rows: int = 6_000
    text_bytes: int = 24 << 20


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    seed: int = 0,
) -> tuple[pa.Array, np.ndarray]:
    """Sample whole texts and their binary labels by a seeded hash of `doc_id`.

    Rows without an id or a label are skipped, as is any text larger than a sixteenth of the byte
    limit. An id with conflicting labels gets label 1. Null texts are treated as empty, and rows
    are deduplicated.
    """
    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    sampled_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(limits.rows)
    )
    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = texts_df.select("draw", "label", sanitize_text("text").alias("text"))

    text_bytes = F.octet_length("text")
    running_window = Window.orderBy("draw", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_rows = F.count("*").over(running_window)
    running_bytes = F.sum(text_bytes).over(running_window)
    within_limits = (running_rows <= limits.rows) & (running_bytes <= limits.text_bytes)
    texts_df = (
        texts_df.filter(text_bytes <= limits.text_bytes // 16)
        .distinct()
        .withColumn("fits", within_limits)
    )
    sample = texts_df.filter("fits").select("text", "label").toArrow()
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with Laplace (add-one) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map scores to log odds. Label smoothing keeps both finite.

    See Platt, "Probabilistic outputs for support vector machines", 1999.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ params
        loss = (np.logaddexp(0, logits) - targets * logits).mean()
        return loss, inputs.T @ (sigmoid(logits) - targets) / len(targets)

    return minimize(objective, np.array([1.0, 0.0]), steps=100)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=6)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        slope = gradient @ direction
        if -slope < 1e-10:
            break
        for step_size in 0.5 ** np.arange(40):
            next_loss, next_gradient = objective(params + step_size * direction)
            if next_loss <= loss + 1e-4 * step_size * slope:
                break
        step = step_size * direction
        gradient_delta = next_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        vector = vector * (step @ gradient_delta / (gradient_delta @ gradient_delta))
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (
            alpha - gradient_delta @ vector / (step @ gradient_delta)
        )
    return vector
