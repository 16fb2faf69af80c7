from __future__ import annotations

from dataclasses import replace
from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.classification import LogisticRegression
from innpick.models.examples import assemble_features, scored, prepare_training_examples
from innpick.schema import SchemaError
from tests.helpers import column, make_dataframe, hit_rate, pairwise_auc

INPUT_COLUMNS = ("signal", "noise", "constant")


@pytest.fixture(scope="module")
def examples(spark):
    """Build five-offer orders where a high signal makes a booking likely. Some labels are null."""
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "id AS seq",
        "id DIV 5 AS orderid",
        "pmod(hash(id), 100) AS signal",
        "hash(id, 1) AS noise",
        "1 AS constant",
        "IF(id % 50 = 0, NULL, int(signal + pmod(hash(id, 2), 60) > 110)) AS orderlabel",
    )
    return assemble_features(df, INPUT_COLUMNS, ["seq", "orderid", "orderlabel"])


def test_assemble_features_rejects_id_label_and_missing_columns(examples):
    with pytest.raises(ValueError, match="may not take orderid, orderlabel"):
        assemble_features(examples, ["orderid", "orderlabel"], [])
    with pytest.raises(SchemaError, match="missing columns star"):
        assemble_features(examples, ["star"], [])


@pytest.mark.parametrize("gap", [None, nan])
def test_missing_feature_value_raises_with_column_name(spark, gap):
    with pytest.raises(SparkRuntimeException, match="model input y has a gap"):
        assemble_features(
            make_dataframe(spark, "x float, y float", (1.0, gap)), ["x", "y"], []
        ).collect()


def test_supports_any_probabilistic_classifier(examples):
    scored_pdf = scored(
        LogisticRegression().fit(prepare_training_examples(examples)), examples
    ).toPandas()
    assert pairwise_auc(scored_pdf.score, scored_pdf.orderlabel) > 0.9
