"""DuckDB reference SQL for the metric queries."""

from __future__ import annotations

from innpick.queries.common_sql import SCORE_DESC_ORDER, SCORE_NAN_AS_NULL, TRAIN_OFFERS

_RANKED_SCORES = f"""(
    SELECT *, row_number() OVER (PARTITION BY trial_no, orderid ORDER BY {SCORE_DESC_ORDER}) AS place,
        count(*) OVER (PARTITION BY trial_no, orderid) AS n_offers
    FROM holdout_scores)"""
_HITS = """count(*) FILTER (place = 1) AS n_orders,
    count(*) FILTER (place = 1 AND orderlabel = 1) AS n_hits,
    n_hits / n_orders AS hit_rate"""


def rank_sum_auc(relation: str, group_by: str) -> str:
    """Build SQL for class counts and Mann-Whitney AUC per group, using mean ranks for ties."""
    return f"""
        SELECT {group_by},
            count(*) FILTER (counts AND orderlabel = 1) AS n_positive,
            count(*) FILTER (counts AND orderlabel = 0) AS n_negative,
            (sum(mean_rank) FILTER (counts AND orderlabel = 1) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by}, counts ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, counts, score) - 1) / 2 AS mean_rank
            FROM (
                SELECT *, orderlabel IN (0, 1) AND {SCORE_NAN_AS_NULL} IS NOT NULL AS counts
                FROM {relation}))
        GROUP BY {group_by}"""


HIT_RATES = f"SELECT trial_no, {_HITS} FROM {_RANKED_SCORES} GROUP BY trial_no"

HIT_RATE_BY_TRIAL = f"""
    SELECT *, max(hit_rate) OVER (ORDER BY trial_no) AS best_so_far,
        row_number() OVER (ORDER BY hit_rate DESC, trial_no) = 1 AS is_best
    FROM ({HIT_RATES})"""

HIT_RATE_AT_K = f"""
    SELECT trial_no, k, count(DISTINCT orderid) AS n_orders,
        count(DISTINCT orderid) FILTER (orderlabel = 1 AND place <= k) AS n_hits,
        n_hits / n_orders AS hit_rate
    FROM (SELECT *, unnest([1, 2, 3, 5, 10]) AS k FROM {_RANKED_SCORES}) GROUP BY trial_no, k"""

HIT_RATE_BY_ORDER_SIZE = f"""
    SELECT trial_no, n_offers, {_HITS}, count(*) FILTER (orderlabel = 1) / count(*) AS random_rate
    FROM {_RANKED_SCORES} GROUP BY trial_no, n_offers"""

ACCURACY = f"""
    SELECT trial_no,
        count(*) FILTER (predicted AND orderlabel = 1) AS true_pos,
        count(*) FILTER (predicted AND orderlabel = 0) AS false_pos,
        count(*) FILTER (NOT predicted AND orderlabel = 0) AS true_neg,
        count(*) FILTER (NOT predicted AND orderlabel = 1) AS false_neg,
        (true_pos + true_neg) / nullif(true_pos + false_pos + true_neg + false_neg, 0) AS accuracy
    FROM (SELECT *, {SCORE_NAN_AS_NULL} > 0.5 AS predicted FROM holdout_scores)
    GROUP BY trial_no"""

ROC_AUC = rank_sum_auc("holdout_scores", "trial_no")

BASELINE_HIT_RATES = f"""
    WITH scores AS (
        SELECT seq, orderid, orderlabel,
            unnest(['cheapest', 'cheapest_after_rebate', 'top_rank', 'most_popular',
                'same_as_last']) AS baseline,
            unnest([-price_deduct, returnvalue - price_deduct, -rank::DOUBLE,
                room_30days_ordnumratio, IF(roomid = roomid_lastord, 1, 0)]) AS score
        FROM {TRAIN_OFFERS})
    SELECT baseline, {_HITS}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY baseline, orderid ORDER BY {SCORE_DESC_ORDER}) AS place
        FROM scores)
    GROUP BY baseline"""
