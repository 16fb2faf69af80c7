from __future__ import annotations

from innpick.functions.expressions import derive_columns, keep
from innpick.operators import encoding
from tests.helpers import column, offers

CODE = "roomtag_service_1_1"
RATE = "roomtag_service_1_1_tri_ratio"


def make_encoding_input(spark, *rows):
    records = [
        dict(zip(("roomtag_1", "roomservice_1", "orderlabel"), row)) for row in rows
    ]
    return keep(offers(spark, *records), ["seq", "orderlabel", *encoding.INPUT_COLUMNS])


def test_rates_are_keyed_by_pair_and_null_for_unseen_pairs(spark, as_if_large):
    int32_min = -(2**31)
    quarter_positive_rows = [(1, 0, label) for label in (1, 0, None, 2)]
    train_df = make_encoding_input(
        spark, *quarter_positive_rows, (0, None, 1), (int32_min, -1)
    )
    test_df = make_encoding_input(spark, (1, 0), (0, 10), (1, 3), (int32_min, -1))
    encoded_df = encoding.encode(test_df, encoding.fit_rates(train_df)).select(
        "seq", CODE, RATE
    )
    assert [row[1:] for row in sorted(encoded_df.collect())] == [
        (10, 0.25),
        (10, 1.0),
        (None, None),
        (int32_min * 10 - 1, 0.0),
    ]


def test_larger_radix_avoids_cross_code_collisions(spark):
    df = make_encoding_input(spark, (1, 3), (1, 0), (0, 10))
    assert column(encoding.add_cross_codes(df), CODE) == [13, 10, 10]
    assert column(encoding.add_cross_codes(df, radix=100), CODE) == [103, 100, 10]


def test_out_of_fold_rates_pool_all_other_folds(spark, as_if_large):
    df = make_encoding_input(spark, (1, 1, 1), (1, 1, 0), (1, 1, 0), (2, 2, 1))
    df = derive_columns(df, {"fold": "int(seq % 3)"})
    rates_df = encoding.fit_out_of_fold_rates(df, "fold", 3)
    assert column(encoding.add_rates(df, rates_df, "fold"), RATE) == [
        0.0,
        0.5,
        0.5,
        None,
    ]
