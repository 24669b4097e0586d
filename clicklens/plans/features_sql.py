"""DuckDB SQL equivalents of the feature engineering jobs."""

from clicklens.plans.features import CONTEXT_COLUMNS, FACTOR_COLUMNS, HISTORY_KEYS
from clicklens.plans.inputs_sql import (
    LABELLED_WITH_CTR,
    parse_number_sql,
    parse_timestamp_sql,
)

BASELINE_ROWS_SQL = f"SELECT * FROM {LABELLED_WITH_CTR} WHERE position IS NOT NULL"

_CONTEXT = f"""
    s.user_id, i.position, {parse_number_sql("a.price")} AS price,
    CASE WHEN isfinite(i.hist_ctr) THEN i.hist_ctr END AS hist_ctr,
    a.location_id AS ad_location_id, a.category_id AS ad_category_id, s.category_id AS search_category_id,
    nullif((SELECT count(*) FROM phone_requests p WHERE p.user_id = s.user_id), 0) AS phone_count,
    nullif((SELECT count(*) FROM visits v WHERE v.user_id = s.user_id), 0) AS view_count
"""

_TRAINING_ROWS = f"""(
    SELECT i.impression_id, i.is_click, {_CONTEXT}
    FROM impressions i JOIN ads a USING (ad_id) JOIN searches s USING (search_id) JOIN users USING (user_id)
    WHERE i.is_click IN (0, 1) AND a.is_context = 1
)"""

_SCORING_ROWS = f"""(
    SELECT i.test_id, {_CONTEXT}
    FROM scoring_impressions i JOIN ads a USING (ad_id) JOIN searches s USING (search_id)
    WHERE a.is_context = 1
)"""

_FILLED = ", ".join(
    f"coalesce({name}, -1) AS {name}"
    for name in (
        "position",
        "price",
        "hist_ctr",
        "ad_location_id",
        "ad_category_id",
        "search_category_id",
    )
)

TRAINING_FEATURES_SQL = (
    f"SELECT impression_id, is_click, user_id, {_FILLED} FROM {_TRAINING_ROWS}"
)

SCORING_FEATURES_SQL = f"SELECT test_id, user_id, {_FILLED} FROM {_SCORING_ROWS}"

TRAINING_ACTIVITY_FEATURES_SQL = f"""
    SELECT * EXCLUDE (user_id, ad_category_id),
           position IS NOT NULL AND price IS NOT NULL AND hist_ctr IS NOT NULL AND ad_location_id IS NOT NULL
           AND search_category_id IS NOT NULL AND phone_count IS NOT NULL AND view_count IS NOT NULL AS is_complete
    FROM {_TRAINING_ROWS}
"""

SCORING_ACTIVITY_FEATURES_SQL = f"SELECT * EXCLUDE (user_id) FROM {_SCORING_ROWS}"

USER_ACTIVITY_COUNTS_SQL = """
    SELECT coalesce(v.user_id, p.user_id) AS user_id, view_count, phone_count
    FROM (SELECT user_id, count(user_id) AS view_count FROM visits GROUP BY ALL) v
    FULL JOIN (SELECT user_id, count(user_id) AS phone_count FROM phone_requests GROUP BY ALL) p
      ON v.user_id IS NOT DISTINCT FROM p.user_id
"""


def _count_prior_events_sql(event_table: str, date_column: str) -> str:
    return f"""CASE WHEN s.user_id IS NOT NULL AND s.search_ts IS NOT NULL THEN (
        SELECT count(*) FROM (SELECT user_id, {parse_timestamp_sql(date_column)} AS event_ts FROM {event_table}) e
        WHERE e.user_id = s.user_id AND e.event_ts < s.search_ts
    ) END"""


PRIOR_ACTIVITY_SQL = f"""
    SELECT search_id, user_id, {_count_prior_events_sql("visits", "view_date")} AS prior_views,
           {_count_prior_events_sql("phone_requests", "request_date")} AS prior_phone_requests
    FROM searches s
"""

_FACTOR_VALUES = f"unnest({list(FACTOR_COLUMNS)}) AS feature, unnest([{', '.join(FACTOR_COLUMNS)}]) AS level_value"

FACTOR_LEVELS_SQL = f"""
    WITH levels AS (
        SELECT feature, level_value, count(*) FILTER (trains) AS training_rows,
               count(*) FILTER (NOT trains) AS scoring_rows
        FROM (SELECT {_FACTOR_VALUES}, true AS trains FROM ({TRAINING_FEATURES_SQL})
              UNION ALL
              SELECT {_FACTOR_VALUES}, false FROM ({SCORING_FEATURES_SQL}))
        GROUP BY ALL
    )
    SELECT feature, level_value,
           (SELECT count(*) + 1 FROM levels t
            WHERE t.feature = l.feature AND t.training_rows > 0
              AND (l.training_rows = 0 OR t.level_value < l.level_value))::INT AS level_index,
           training_rows, scoring_rows
    FROM levels l
"""

DESIGN_MATRIX_SQL = f"""
    WITH features AS ({TRAINING_FEATURES_SQL}),
    cells AS (
        SELECT impression_id, 1 AS block, 0 AS level, 'hist_ctr' AS term, hist_ctr AS cell_value FROM features
        UNION ALL
        SELECT impression_id, 2, 0, 'price', price FROM features
        UNION ALL
        SELECT impression_id, 3, position, 'position=' || position, 1
        FROM features WHERE position > (SELECT min(position) FROM features)
        UNION ALL
        SELECT impression_id, 4, search_category_id, 'search_category_id=' || search_category_id, 1
        FROM features WHERE search_category_id > (SELECT min(search_category_id) FROM features)
    )
    SELECT impression_id, dense_rank() OVER (ORDER BY block, level)::INT AS column_no, term, cell_value
    FROM cells QUALIFY cell_value <> 0
"""


def _click_history_sql(scope: str, keys: tuple[str, ...]) -> str:
    label = f"if({keys[-1]} IS NOT NULL, is_click, NULL)"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY search_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP"
    return f"count({label}) OVER ({window}) AS {scope}_shown, avg({label}) OVER ({window}) AS {scope}_click_rate"


CLICK_HISTORY_SQL = f"""
    SELECT source, row_id, {", ".join(_click_history_sql(*scope) for scope in HISTORY_KEYS.items())}
    FROM (SELECT 'training' AS source, impression_id AS row_id, search_id, ad_id, is_click
          FROM impressions WHERE is_click IN (0, 1)
          UNION ALL
          SELECT 'scoring', test_id, search_id, ad_id, NULL FROM scoring_impressions)
    JOIN ads USING (ad_id) JOIN searches USING (search_id)
    WHERE is_context = 1 AND search_ts IS NOT NULL
"""


def _feature_drift_sql(name: str) -> str:
    distance = "sum(abs(gap)) / 2" if name in FACTOR_COLUMNS else "max(abs(gap_so_far))"
    return f"""
        SELECT '{name}' AS feature, count(trains) AS training_rows, count(scores) AS scoring_rows,
               count(trains) FILTER ({name} IS NULL) AS training_missing,
               count(scores) FILTER ({name} IS NULL) AS scoring_missing,
               (SELECT {distance} FROM (
                   SELECT gap, sum(gap) OVER (ORDER BY value) AS gap_so_far FROM (
                       SELECT {name} AS value, count(trains) / nullif(sum(count(trains)) OVER (), 0)
                                               - count(scores) / nullif(sum(count(scores)) OVER (), 0) AS gap
                       FROM both_sets WHERE {name} IS NOT NULL GROUP BY {name}))) AS distance
        FROM both_sets"""


FEATURE_DRIFT_SQL = f"""
    WITH both_sets AS (
        SELECT *, true AS trains FROM {_TRAINING_ROWS} UNION ALL BY NAME SELECT *, true AS scores FROM {_SCORING_ROWS}
    )
    {" UNION ALL ".join(map(_feature_drift_sql, CONTEXT_COLUMNS))}
"""
