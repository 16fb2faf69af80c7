"""DuckDB reference SQL for the audit queries."""

from __future__ import annotations

from innpick.queries.common_sql import cells, render_each, parse_id_sql, nan_to_null_sql
from innpick.queries.metrics_sql import rank_sum_auc
from innpick.schema import KEY_COLUMNS

ORDER_AUDIT = """
    SELECT orderid, count(*) AS n_rows, count(*) FILTER (orderlabel = 1) AS n_booked,
        count(DISTINCT [roomid]) AS n_rooms, count(DISTINCT [uid]) AS n_users,
        count(DISTINCT run) AS n_runs
    FROM (
        SELECT *, row_number() OVER (ORDER BY seq)
            - row_number() OVER (PARTITION BY orderid ORDER BY seq) AS run
        FROM train_offers)
    GROUP BY orderid
    HAVING n_booked <> 1 OR n_rooms < n_rows OR n_users > 1 OR n_runs > 1"""

_CELLS_AS_SCORES = (
    f"(SELECT *, value AS score FROM {cells('train_offers', 'orderlabel')})"
)
SINGLE_FEATURE_AUC = rank_sum_auc(_CELLS_AS_SCORES, "column_name")

_PROFILE = f"""$c AS (
    SELECT column_name, avg((value IS NULL)::INT) AS $c_missing, avg(value) AS $c_mean
    FROM {cells(nan_to_null_sql("$c_offers"))} GROUP BY column_name)"""
TRAIN_TEST_SHIFT = f"""
    WITH {render_each(_PROFILE, ["train", "test"])}
    SELECT column_name, train_missing, test_missing, train_mean, test_mean,
        test_mean - train_mean AS mean_shift
    FROM train JOIN test USING (column_name)"""

_UNSEEN = f"""
    SELECT '$c' AS id_column, count(DISTINCT id) AS n_ids,
        count(DISTINCT id) FILTER (seen IS NULL) AS n_unseen_ids,
        count(*) AS n_rows, count(*) FILTER (seen IS NULL) AS n_unseen_rows
    FROM (SELECT {parse_id_sql("$c")} AS id FROM test_offers)
    LEFT JOIN (SELECT DISTINCT {parse_id_sql("$c")} AS id, true AS seen FROM train_offers) USING (id)
    WHERE id <> 0"""
UNSEEN_IDS = render_each(_UNSEEN, KEY_COLUMNS, " UNION ALL ")
