"""Query output columns: a subset of each column family. The wide tables retain all columns."""

from __future__ import annotations

from innpick.schema import KEY_COLUMNS, LABEL, PRICE, REBATE, SEQ

OUTPUT_VALUE_COLUMNS = (
    PRICE,
    REBATE,
    "rank",
    "star",
    "roomservice_1",
    "roomservice_4",
    "roomtag_1",
    "basic_comment_ratio",
    "room_30days_ordnumratio",
    "roomid_lastord",
    "basicroomid_lastord",
    "rank_lastord",
    "star_lastord",
    "roomservice_2_lastord",
    "roomtag_2_lastord",
    "return_lastord",
    "price_last_lastord",
    "user_avgprice",
    "user_cvprice",
    "user_avgpromotion",
    "user_medprice_1week",
    "user_roomservice_2_1ratio",
    "user_roomservice_4_5ratio_1week",
    "user_roomservice_7_1ratio_3month",
)
OUTPUT_LABELLED_COLUMNS = (SEQ, *KEY_COLUMNS, LABEL, *OUTPUT_VALUE_COLUMNS)
OUTPUT_UNLABELLED_COLUMNS = (SEQ, *KEY_COLUMNS, *OUTPUT_VALUE_COLUMNS)

OUTPUT_FEATURES = (
    "in_price_all",
    "in_price_1week",
    "discount_ratio",
    "is_last_roomid",
    "is_last_roomservice_8",
    "is_last_roomtag_6",
    "user_roomservice_4_ratio_all",
    "user_roomservice_4_ratio_1week",
    "price_diff_ordermin",
    "price_diff_orderavg",
    "diff_deal_price",
    "price_diff_useravg",
    "price_diff_usercv",
    "is_diff_price_std",
    "diff_medprice_1week",
    "last_diff_price",
    "diff_order_max_comment",
    "basic_room_size",
    "diff_basic_max_real",
    "basic_size",
    "diff_basic_max_return_ratio",
)
OUTPUT_TRAINING_FEATURES = (
    SEQ,
    *KEY_COLUMNS,
    LABEL,
    PRICE,
    "roomservice_4",
    "user_roomservice_4_5ratio_1week",
    *OUTPUT_FEATURES,
)
OUTPUT_SCORING_FEATURES = (SEQ, *KEY_COLUMNS, *OUTPUT_FEATURES)
