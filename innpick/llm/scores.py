"""Shared scoring helpers for binary text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.llm.rows import expand_struct


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def with_score(docs: DataFrame, logit: Column) -> DataFrame:
    """Append ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``)."""
    score = 1 / (1 + F.exp(-logit))
    predicted = (score >= 0.5).cast("int")
    return expand_struct(
        docs, F.struct(score.alias("score"), predicted.alias("predicted"))
    )
