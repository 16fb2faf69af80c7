from __future__ import annotations

from math import inf, isnan, nan

import pytest
from pyspark.errors import SparkRuntimeException

from innpick.functions.expressions import (
    derive_columns,
    nan_to_null,
    downcast_types,
    number,
)
from innpick.functions.ids import id_number, format_id
from innpick.functions.row_features import ROW_FEATURES, near_band_edge
from innpick.plans.features import DERIVED_FEATURES
from innpick.schema import OFFER_TYPES, VALUE_COLUMNS
from tests.helpers import column, make_dataframe, offers


def derive_row_features(spark, *rows):
    return derive_columns(nan_to_null(offers(spark, *rows)), ROW_FEATURES)


def test_schema_has_110_raw_columns_and_85_derived_features():
    assert (len(OFFER_TYPES), len(VALUE_COLUMNS)) == (110, 103)
    assert len(set(DERIVED_FEATURES) - set(OFFER_TYPES)) == 85


def test_parses_numeric_part_of_ids(spark):
    expected = {
        "ROOM_12": 12,
        " room_012": 12,
        "ROOM_12_9": 12,
        "_12": 12,
        "ROOM_999999999999999999": 10**18 - 1,
        None: 0,
        "": 0,
        **dict.fromkeys(
            ["ROOM", "12", "ROOM_", "ROOM__12", "ROOM_+12", "ROOM_12 ", "ROOM_12\n"]
        ),
        **dict.fromkeys(["ROOM_1.0", "ROOM_１２", "ROOM_" + "1" * 19, " "]),
    }
    df = make_dataframe(spark, "seq long, id string", *enumerate(expected))
    assert column(derive_columns(df, {"id": id_number("id")}), "id") == list(
        expected.values()
    )


def test_format_id_restores_prefix(spark):
    df = make_dataframe(spark, "seq long, id long", (1, 0), (2, 2**40))
    assert column(derive_columns(df, {"id": format_id("ROOM_", "id")}), "id") == [
        "ROOM_0",
        f"ROOM_{2**40}",
    ]


def test_price_range_flag_is_inclusive_and_zero_for_missing_values(spark):
    bounds = {"user_minprice": 100.0, "user_maxprice": 200.0}
    rows = [
        {**bounds, "price_deduct": price} for price in (100.0, 200.0, 201.0, None, nan)
    ]
    rows.append({**bounds, "user_maxprice": nan, "price_deduct": 150.0})
    assert column(derive_row_features(spark, *rows), "in_price_all") == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_discount_ratio_is_null_for_zero_price(spark):
    rebate_price_pairs = [(10.0, 100.0), (0.0, 0.0), (5.0, 0.0)]
    rows = [
        {"returnvalue": rebate, "price_deduct": price}
        for rebate, price in rebate_price_pairs
    ]
    assert column(derive_row_features(spark, *rows), "discount_ratio") == [
        0.1,
        None,
        None,
    ]


def test_tag_6_and_service_8_have_separate_flags_and_nulls_never_match(spark):
    row = {
        "roomtag_6": 1,
        "roomtag_6_lastord": 1,
        "roomservice_8": 1,
        "roomservice_8_lastord": 2,
    }
    actual = derive_row_features(spark, row).first()
    assert (
        actual.is_last_roomtag_6,
        actual.is_last_roomservice_8,
        actual.is_last_star,
    ) == (1, 0, 0)


def test_lifetime_and_windowed_preferences_cover_different_codes(spark):
    ratios = {name: 0.5 for name in OFFER_TYPES if name.startswith("user_roomservice")}
    actual = derive_row_features(
        spark, {**ratios, "roomservice_4": 1, "roomservice_7": 1}
    ).first()
    assert (
        actual.user_roomservice_4_ratio_all,
        actual.user_roomservice_4_ratio_1week,
    ) == (0.5, 0)
    assert (
        actual.user_roomservice_7_ratio_all,
        actual.user_roomservice_7_ratio_1week,
    ) == (0, 0.5)


def test_deviation_band_has_exclusive_bounds_and_configurable_width(spark):
    prices = (300.0, 330.0, 331.0, 379.0, 380.0, None)
    rows = [
        {"user_avgprice": 300.0, "user_stdprice": 80.0, "price_deduct": p}
        for p in prices
    ]
    wide_band_expr = near_band_edge(
        "price_deduct", "user_avgprice", "user_stdprice", width=100
    )
    result_df = derive_columns(
        derive_row_features(spark, *rows), {"wider": wide_band_expr}
    )
    assert column(result_df, "is_diff_price_std") == [0, 0, 1, 1, 0, None]
    assert column(result_df, "wider") == [1, 1, 1, 1, 0, None]


def test_downcast_skips_excluded_columns(spark):
    df = make_dataframe(
        spark, "seq long, n long, `a.b` double, text string", (2**40, 3, 0.5, "x")
    )
    downcast_df = downcast_types(df, except_for=["seq"])
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "bigint",
        "int",
        "float",
        "string",
    ]
    assert tuple(downcast_df.first()) == (2**40, 3, 0.5, "x")


def test_count_exceeding_int32_is_preserved_or_raises_with_column_name(spark):
    df = make_dataframe(
        spark, "seq long, `it's` long", (1, 2**35), (2, None), (3, 2**31 - 1)
    )
    wide_counts_df = downcast_types(df, except_for=["seq"], wide_counts=True)
    assert column(wide_counts_df, "it's") == [2**35, None, 2**31 - 1]
    assert column(downcast_types(df.filter("seq > 1"), ["seq"]), "it's") == [
        None,
        2**31 - 1,
    ]
    with pytest.raises(SparkRuntimeException, match="it's does not fit in 32 bits"):
        downcast_types(df, except_for=["seq"]).collect()


@pytest.mark.parametrize(
    "value", [0.1 + 0.2, -1e-300, 1.7976931348623157e308, inf, -inf, None]
)
def test_numeric_sql_literals_round_trip(spark, value):
    actual, actual_nan = spark.sql(f"SELECT {number(value)}, {number(nan)}").first()
    assert actual == value
    assert isnan(actual_nan)
