"""Brute-force sessionization and ad targeting in DuckDB SQL, evaluating every event and user-candidate pair."""

from clicklens.plans.inputs_sql import CLICKS, parse_timestamp_sql

USER_SESSIONS_SQL = f"""
    WITH events AS (
        SELECT user_id, date_trunc('second', search_ts) AS moment, 'search' AS kind, shown, clicks
        FROM searches LEFT JOIN (
            SELECT search_id, count(*) AS shown, {CLICKS} AS clicks FROM impressions WHERE object_type = 3 GROUP BY ALL
        ) USING (search_id)
        UNION ALL
        SELECT user_id, {parse_timestamp_sql("view_date")}, 'view', 0, 0 FROM visits
        UNION ALL
        SELECT user_id, {parse_timestamp_sql("request_date")}, 'phone', 0, 0 FROM phone_requests
    ),
    paused AS (
        SELECT *, moment > lag(moment) OVER (PARTITION BY user_id ORDER BY moment) + INTERVAL 1800 SECOND AS starts
        FROM events WHERE user_id IS NOT NULL AND moment IS NOT NULL
    )
    SELECT user_id, session_no, min(moment) AS start_ts, max(moment) AS end_ts,
           count(*) FILTER (kind = 'search') AS search_count, count(*) FILTER (kind = 'view') AS view_count,
           count(*) FILTER (kind = 'phone') AS phone_count,
           coalesce(sum(shown), 0)::BIGINT AS shown, coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM (SELECT *, 1 + count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY moment) AS session_no FROM paused)
    GROUP BY ALL
"""

BEST_ADS_PER_USER_SQL = f"""
    WITH history AS (FROM impressions JOIN ads USING (ad_id) WHERE is_click IN (0, 1) AND is_context = 1),
    rated AS (SELECT ad_id, category_id, {CLICKS} + 1 AS clicks, count(*) + 20 AS shown FROM history GROUP BY ALL),
    interests AS (
        SELECT user_id, category_id, count(*) AS searches, sum(count(*)) OVER (PARTITION BY user_id) AS all_searches
        FROM searches JOIN users USING (user_id) GROUP BY user_id, category_id
    ),
    clicked AS (SELECT user_id, ad_id FROM history JOIN searches USING (search_id) WHERE is_click = 1)
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY searches * clicks / shown DESC, ad_id)::INT AS ad_rank,
           ad_id, category_id, searches * clicks / shown / all_searches AS score
    FROM interests JOIN rated USING (category_id) ANTI JOIN clicked USING (user_id, ad_id)
    QUALIFY ad_rank <= 5
"""
