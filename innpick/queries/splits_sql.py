"""DuckDB reference SQL for the data split queries."""

from __future__ import annotations

from innpick.queries.common_sql import CHUNKED_OFFERS, render_each, parse_id_sql
from innpick.queries.overview import OUTPUT_LABELLED_COLUMNS

ORDERED_HOLDOUT = """
    SELECT *, first_value(row_side) OVER (PARTITION BY orderid ORDER BY seq) AS order_side
    FROM (
        SELECT seq, orderid, row_number() OVER (ORDER BY seq) AS row_no,
            IF(row_no <= floor(0.7::DOUBLE * count(*) OVER ()), 'train', 'holdout') AS row_side
        FROM train_offers)"""

TRAINING_SLICE = f"""
    SELECT seq, row_no, {render_each("offers.$c", OUTPUT_LABELLED_COLUMNS[1:])}
    FROM train_offers offers JOIN {CHUNKED_OFFERS} USING (seq) WHERE chunk_no = 2"""

ASSIGN_FOLDS = f"""
    SELECT seq,
        (row_number() OVER (class ORDER BY seq) > ceil(count(*) OVER class / 2))::INT AS label_fold,
        (coalesce({parse_id_sql("orderid")}, 0) % 2)::INT AS order_fold
    FROM train_offers
    WINDOW class AS (PARTITION BY orderlabel IS NOT DISTINCT FROM 1)"""
