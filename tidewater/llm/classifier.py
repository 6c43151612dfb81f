"""A small logistic classifier fitted on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``most`` labelled documents, chosen by a hash of their ids.

    The sample's ids are the only thing sent to every executor.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def held_out(doc_id: str = "doc_id") -> Column:
    """One fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


class Logistic:
    """Logistic regression on standardised features with a ridge penalty."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0):
        """Without rows of both labels, every score is the share of label 1 (0 without rows)."""
        self.mean, self.scale = 0.0, 1.0
        self.weights = np.zeros(features.shape[1] + 1)
        share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 1e-6
        self.weights[-1] = np.log(share / (1 - share))
        if len(set(labels.tolist())) < 2:
            return
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-9
        x = np.column_stack([(features - self.mean) / self.scale, np.ones(len(features))])
        penalty = np.diag([ridge] * features.shape[1] + [1e-9])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ self.weights)
            self.weights += np.clip(step, -5, 5)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
