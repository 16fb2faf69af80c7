"""Assemble feature vectors for MLlib and convert predictions to scores for evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import raise_error_expr, quoted
from innpick.schema import ID_COLUMNS, LABEL, LABELLED, SCORE, SEQ, require_columns

# MLlib's default column names, so that any of its classifiers works without extra configuration.
FEATURES = "features"
TARGET = "label"
PROBABILITY = "probability"

# Exceeds the cube root of any finite 32-bit float.
_MAX_FEATURE_MAGNITUDE = "1E13D"


class Learner(Protocol):
    """:class:`~innpick.models.boosting.BoostedTrees`, or any probabilistic MLlib classifier."""

    def fit(self, dataset: DataFrame) -> Transformer:
        """Fit on ``features`` and ``label``, and return a model that appends ``probability``."""


def assemble_features(
    df: DataFrame, input_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and assemble ``input_cols``, in order, into a ``features`` vector.

    Values are cube-root transformed. This preserves ordering for trees and leaves 0/1 flags
    unchanged, but stops price outliers from dominating a linear model's scale. Infinite values,
    which MLlib rejects, are clipped to a bound beyond every transformed finite float. Null and NaN
    raise an error that names the column, so impute missing values first.
    """
    leakage_cols = [name for name in input_cols if name in (SEQ, LABEL, *ID_COLUMNS)]
    if leakage_cols:
        raise ValueError(f"a model may not take {', '.join(leakage_cols)} as input")
    require_columns(df, input_cols, "model input")
    metadata = {"ml_attr": {"num_attrs": len(input_cols)}}
    vector = array_to_vector(
        F.expr(f"array({', '.join(map(_scaled_feature_expr, input_cols))})")
    )
    return df.select(*passthrough_cols, vector.alias(FEATURES, metadata=metadata))


def prepare_training_examples(examples: DataFrame) -> DataFrame:
    """Keep the examples labelled 0 or 1 and copy the label to MLlib's default label column."""
    return examples.filter(LABELLED).withColumn(TARGET, F.col(LABEL).cast("double"))


def booking_probability(probability_col: str = PROBABILITY) -> Column:
    """Extract the probability of label 1 from a classifier's class probability vector."""
    return F.coalesce(F.get(vector_to_array(F.col(probability_col)), 1), F.lit(0.0))


def scored(model: Transformer, examples: DataFrame) -> DataFrame:
    """Replace each example's feature vector with ``score``, the predicted booking probability."""
    passthrough_cols = [name for name in examples.columns if name != FEATURES]
    return model.transform(examples).select(
        *passthrough_cols, booking_probability().alias(SCORE)
    )


def score_with_models(
    models: Sequence[Transformer], examples: DataFrame, name: str
) -> DataFrame:
    """Like :func:`scored` for several models in one pass; ``name`` holds the 0-based model index."""
    passthrough_cols = [column for column in examples.columns if column != FEATURES]
    score_cols = [f"_score{i}" for i in range(len(models))]
    df = examples
    for model, score_col in zip(models, score_cols):
        df = model.transform(df).select(
            *df.columns, booking_probability().alias(score_col)
        )
    return df.select(
        *passthrough_cols, F.posexplode_outer(F.array(*score_cols)).alias(name, SCORE)
    )


def _scaled_feature_expr(name: str) -> str:
    missing_error = raise_error_expr(f"model input {name} has a gap")
    cube_root = f"coalesce(nanvl(cbrt({quoted(name)}), NULL), {missing_error})"
    return f"least(greatest({cube_root}, -{_MAX_FEATURE_MAGNITUDE}), {_MAX_FEATURE_MAGNITUDE})"
