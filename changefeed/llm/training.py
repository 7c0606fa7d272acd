"""Bounded training samples and small linear models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.operators.ranking import top_k_per_group


def training_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Whole texts of at most `per_label` documents of each label, with their `share`.

    `labels` has `doc_id` and `label`; rows with a null are left out. The sample
    follows the order of a hash of doc_id, so it is the same in every run.
    `share` is how many labelled documents each sampled one stands for. Only the
    sampled ids, of a bounded number, are broadcast.
    """
    labels = labels.where("doc_id is not null and label is not null")
    mixed = labels.select("doc_id", "label", F.xxhash64("doc_id").alias("mixed"))
    chosen = top_k_per_group(mixed, ["label"], [F.col("mixed"), F.col("doc_id")], per_label, spread_by="doc_id", spreads=32)
    sizes = labels.groupBy("label").agg(F.count("*").alias("n"))
    chosen = chosen.join(sizes, "label").select("doc_id", "label", "mixed", (F.col("n") / F.least("n", F.lit(per_label))).alias("share"))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id")


def fit_logistic(features: np.ndarray, targets: np.ndarray, weights: np.ndarray, steps: int = 300, decay: float = 1e-3, rate: float = 0.1) -> np.ndarray:
    """Coefficients of one logistic regression per column of `targets` (0 or 1), by Adam.

    The last row holds the intercepts, which are not decayed.
    """
    inputs = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    weights = (weights / weights.sum())[:, None].astype(inputs.dtype)
    model = np.zeros((inputs.shape[1], targets.shape[1]), dtype=inputs.dtype)
    first, second = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, steps + 1):
        slope = inputs.T @ (weights * (sigmoid(inputs @ model) - targets))
        slope[:-1] += decay * model[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        model -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
