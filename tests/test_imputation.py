from __future__ import annotations

from math import nan
from random import Random
from statistics import median

import pytest

from innpick.operators import distributions
from innpick.operators.imputation import Imputer, resolve_fill_rules
from innpick.plans import cleaning
from innpick.schema import SchemaError
from innpick.sources.tables import Table
from tests.helpers import column, make_dataframe, offers


def impute_values(spark, method, values, dtype="double"):
    df = make_dataframe(spark, f"seq long, x {dtype}", *enumerate(values))
    return column(Imputer.fit(df, {"x": method}).apply(df), "x")


def test_fill_rules_use_first_matching_name_pattern():
    columns = [
        "user_roomservice_2_1ratio",
        "price_deduct",
        "roomtag_2",
        "roomservice_1",
        "star",
    ]
    rules = resolve_fill_rules(columns, "mode")
    assert list(rules.values()) == ["mean", "mean", "constant", "constant", "mode"]


@pytest.mark.parametrize(
    ("method", "value"), [("mean", 4), ("mode", 1), ("median", 3), ("constant", 10)]
)
def test_imputes_null_and_nan_with_fitted_value(spark, method, value):
    observed = [3.0, 3.0, 1.0, 1.0, 4.0, 12.0]
    assert (
        impute_values(spark, method, [*observed, None, nan, nan, nan])
        == observed + [value] * 4
    )


def test_median_interpolates_for_even_number_of_integers(spark):
    assert impute_values(spark, "median", [1, 2, 3, 4, None], "int")[-1] == 2.5


@pytest.mark.parametrize("method", ["mean", "mode", "median", "forward", "backward"])
def test_all_missing_column_stays_null(spark, method):
    assert impute_values(spark, method, [None, nan]) == [None, None]


def test_forward_and_backward_fill_preserve_boundary_nulls(spark, as_if_large):
    values = [None, 1.0, nan, 3.0, None]
    assert impute_values(spark, "forward", values) == [None, 1, 1, 3, 3]
    assert impute_values(spark, "backward", values) == [1, 1, 3, 3, None]


def test_medians_are_exact_across_value_ranges(spark, as_if_large):
    rng = Random(3)
    rows = [(rng.random(), rng.choice((1, 1, 2, 9)), rng.gauss()) for _ in range(2000)]
    actual = distributions.medians(
        make_dataframe(spark, "a double, b int, c double", *rows), ["a", "b", "c"]
    )
    assert list(actual.values()) == pytest.approx(
        [median(values) for values in zip(*rows)]
    )


def test_cleaning_writes_all_columns_and_quarantines_malformed_rows(spark, tmp_path):
    raw_df = offers(
        spark,
        {"orderid": "ORDER_1", "star": 2},
        {"orderid": "ORDER_2", "star": 3},
        {"orderid": None},
        {"roomid_lastord": "ROOM", "star": 100},
    )
    cleaned_df = cleaning.clean_offers(raw_df, str(tmp_path))
    assert cleaned_df.columns == raw_df.columns
    assert column(cleaned_df, "orderid") == [1, 2, 0]
    assert column(cleaned_df, "star") == [2, 3, 2.5]
    assert column(cleaned_df, "roomtag_1") == [10, 10, 10]
    assert (
        Table(spark, f"{tmp_path}/quarantine").read().collect()
        == raw_df.filter("seq = 4").collect()
    )


def test_cleaning_rejects_invalid_arguments_before_writing(spark, tmp_path):
    raw_df = offers(spark, {})
    with pytest.raises(ValueError, match="unknown fill method 'guess'"):
        cleaning.clean_offers(raw_df, str(tmp_path), fallback="guess")
    with pytest.raises(SchemaError, match="missing columns star"):
        cleaning.clean_offers(raw_df.drop("star"), str(tmp_path))
    with pytest.raises(SchemaError, match="star is string, not int"):
        cleaning.clean_offers(raw_df.withColumn("star", raw_df.uid), str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("save", "star"),
    [(cleaning.save_fill_values, 3), (cleaning.save_approx_medians, 2)],
)
def test_saved_fill_values_impute_new_data(spark, tmp_path, save, star):
    table = Table(spark, str(tmp_path))
    save(offers(spark, {"star": 1}, {"star": 2}, {"star": 6}), table)
    test_df = offers(spark, {"star": 50}, {}, table="test_offers")
    assert column(cleaning.load_fill_values(table).apply(test_df), "star") == [50, star]
