"""DuckDB reference queries for the user profiles and audience reports."""

from clicklens.plans.audiences import AUDIENCE_DIMENSIONS
from clicklens.plans.inputs_sql import CLICKS, LABELLED

USER_PROFILES_SQL = f"""
    SELECT user_id, (SELECT count(*) FROM searches s WHERE s.user_id = u.user_id) AS search_count,
           coalesce(shown, 0) AS shown, coalesce(clicks, 0) AS clicks, click_rate,
           (SELECT count(*) FROM visits v WHERE v.user_id = u.user_id) AS view_count,
           (SELECT count(*) FROM phone_requests p WHERE p.user_id = u.user_id) AS phone_count,
           (SELECT max(search_ts) FROM searches s WHERE s.user_id = u.user_id) AS last_search_ts,
           (SELECT category_id FROM searches s WHERE s.user_id = u.user_id AND category_id <> 0
            GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 1) AS top_category_id
    FROM users u
    LEFT JOIN (SELECT user_id, count(*) AS shown, {CLICKS} AS clicks, avg(is_click) AS click_rate
               FROM impressions JOIN searches USING (search_id) WHERE is_click IN (0, 1) GROUP BY ALL) USING (user_id)
"""

CLICK_RATE_BY_AUDIENCE_SQL = "UNION ALL".join(f"""
    SELECT '{dimension}' AS dimension, {dimension}::BIGINT AS member, count(*) AS shown, {CLICKS} AS clicks,
           avg(is_click) AS click_rate, count(DISTINCT user_id) AS user_count,
           count(DISTINCT user_id) FILTER (is_click = 1) AS clicking_users
    FROM {LABELLED} JOIN searches USING (search_id) JOIN users USING (user_id)
    GROUP BY {dimension}
    """ for dimension in AUDIENCE_DIMENSIONS)

CLICK_RATE_BY_REGION_HOUR_SQL = f"""
    SELECT region_id, is_logged_on, hour(search_ts)::INT AS search_hour, count(*) AS shown, {CLICKS} AS clicks,
           avg(is_click) AS click_rate
    FROM impressions JOIN searches USING (search_id) JOIN locations USING (location_id)
    WHERE is_click IN (0, 1)
    GROUP BY ALL
"""

EXACT_AUDIENCE_REACH_SQL = """
    SELECT CASE grouping(a.category_id) WHEN 0 THEN 'category' ELSE 'all' END AS scope, a.category_id,
           count(*) AS shown, count(DISTINCT user_id) AS reached_users,
           count(DISTINCT user_id) FILTER (is_click = 1) AS clicking_users
    FROM impressions JOIN searches USING (search_id) JOIN ads a USING (ad_id)
    WHERE object_type = 3 AND user_id IS NOT NULL
    GROUP BY ROLLUP (a.category_id)
"""
