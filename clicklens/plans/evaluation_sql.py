"""DuckDB SQL equivalents of the historical CTR evaluation metrics. AUC is computed from rank sums."""

from clicklens.plans.inputs_sql import CLICKS, LABELLED_WITH_CTR

_CLIPPED_SCORE = "greatest(least(hist_ctr, 1 - 1e-15), 1e-15)"
_LOG_LOSS = f"avg(-ln(CASE WHEN is_click = 1 THEN {_CLIPPED_SCORE} ELSE 1 - {_CLIPPED_SCORE} END))"
_NON_CLICKS = "count(*) FILTER (is_click = 0)"
_AUC = f"(sum(mid_rank) FILTER (is_click = 1) - {CLICKS} * ({CLICKS} + 1) / 2) / nullif({CLICKS} * {_NON_CLICKS}, 0)"


def _mid_ranks_sql(relation: str, partition_by: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY hist_ctr)
                  + (count(*) OVER (PARTITION BY {partition_by}, hist_ctr) - 1) / 2 AS mid_rank
        FROM {relation}
    )"""


LOG_LOSS_SQL = f"SELECT count(*) AS row_count, {CLICKS} AS clicks, {_LOG_LOSS} AS log_loss FROM {LABELLED_WITH_CTR}"

ROC_CURVE_SQL = f"""
    WITH points AS (
        SELECT row_number() OVER falling AS point_no, hist_ctr AS threshold,
               (sum({CLICKS}) OVER falling)::BIGINT AS true_positives,
               (sum({_NON_CLICKS}) OVER falling)::BIGINT AS false_positives
        FROM {LABELLED_WITH_CTR} GROUP BY hist_ctr WINDOW falling AS (ORDER BY hist_ctr DESC)
        UNION ALL
        SELECT 0, NULL, 0, 0
    )
    SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
           false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
    FROM points
"""

ROC_AUC_SQL = f"""
    SELECT {CLICKS} AS clicks, {_NON_CLICKS} AS non_clicks, {_AUC} AS auc FROM {_mid_ranks_sql(LABELLED_WITH_CTR, "true")}
"""

ROC_AUC_BY_POSITION_SQL = f"""
    SELECT 'position' AS scope, position, {CLICKS} AS clicks, {_NON_CLICKS} AS non_clicks, {_AUC} AS auc
    FROM {_mid_ranks_sql(LABELLED_WITH_CTR, "position")} GROUP BY position
    UNION ALL
    SELECT 'all', NULL, * FROM ({ROC_AUC_SQL})
"""

REGRESSION_METRICS_SQL = f"""
    SELECT count(*) AS row_count, sqrt(avg((hist_ctr - is_click) ** 2)) AS rmse,
           CASE WHEN count(DISTINCT hist_ctr) > 1 AND count(DISTINCT is_click) > 1
                THEN corr(hist_ctr, is_click) ** 2 END AS r_squared
    FROM {LABELLED_WITH_CTR}
"""

CONFUSION_MATRIX_SQL = f"""
    SELECT actual, predicted, count(*) FILTER ((hist_ctr > 0.5)::INT = predicted) AS row_count,
           avg(((hist_ctr > 0.5)::INT <> actual)::INT) AS class_error
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) LEFT JOIN {LABELLED_WITH_CTR} ON is_click = actual
    GROUP BY actual, predicted
"""

CALIBRATION_BINS_SQL = f"""
    SELECT position, bin_no, bin_no / 64 AS bin_lower, count(*) AS row_count, {CLICKS} AS clicks,
           avg(hist_ctr) AS mean_score, avg(is_click) AS click_rate
    FROM (SELECT *, floor(hist_ctr * 64)::BIGINT AS bin_no FROM {LABELLED_WITH_CTR})
    GROUP BY position, bin_no
"""

_SEGMENTED = f"(SELECT i.*, s.category_id AS search_category_id FROM {LABELLED_WITH_CTR} i LEFT JOIN searches s USING (search_id))"

METRICS_BY_SEGMENT_SQL = f"""
    SELECT search_category_id, position, count(*) AS row_count, {CLICKS} AS clicks, {_LOG_LOSS} AS log_loss,
           {_AUC} AS auc
    FROM {_mid_ranks_sql(_SEGMENTED, "search_category_id, position")}
    GROUP BY search_category_id, position
"""

TARGETING_GAINS_SQL = f"""
    WITH ranked AS (
        SELECT *, 10 * (row_number() OVER (ORDER BY hist_ctr DESC, impression_id) - 1) // count(*) OVER () + 1 AS decile
        FROM {LABELLED_WITH_CTR}
    ),
    deciles AS (
        SELECT decile::INT AS decile, count(*) AS row_count, {CLICKS} AS clicks, min(hist_ctr) AS min_score
        FROM ranked GROUP BY ALL
    )
    SELECT *, sum(clicks) OVER (ORDER BY decile) / nullif(sum(clicks) OVER (), 0) AS cumulative_share,
           clicks / row_count / nullif(sum(clicks) OVER () / sum(row_count) OVER (), 0) AS lift
    FROM deciles
"""
