"""DuckDB SQL equivalents of the dashboards, using a row-level join of clicks to visits on user ID."""

from clicklens.plans.dashboards import DEFAULT_CATEGORY, DEFAULT_PARENT_CATEGORY
from clicklens.plans.inputs_sql import CATEGORISED_CLICKS, parse_timestamp_sql

_VISIT_HOURS = f"(SELECT user_id, hour({parse_timestamp_sql('view_date')})::INT AS view_hour FROM visits)"

_TIMED_PAIRS = f"""(
    SELECT view_hour, parent_category_id
    FROM impressions JOIN searches USING (search_id) JOIN users USING (user_id) JOIN categories USING (category_id)
    JOIN {_VISIT_HOURS} USING (user_id)
    WHERE is_click = 1 AND view_hour IS NOT NULL
)"""

CLICK_EXPLORER_SQL = f"""
    SELECT category_id, position, count(*) AS clicks, avg(count(*)) OVER () AS avg_clicks
    FROM {CATEGORISED_CLICKS}
    GROUP BY category_id, position
"""

FILTER_CHOICES_SQL = f"""
    WITH clicks AS {CATEGORISED_CLICKS},
    offered AS (
        SELECT 'category_id' AS dimension, category_id AS member
        FROM clicks WHERE parent_category_id = {DEFAULT_PARENT_CATEGORY}
        UNION
        SELECT 'parent_category_id', parent_category_id FROM clicks WHERE category_id = {DEFAULT_CATEGORY}
        UNION
        SELECT 'position', position
        FROM clicks WHERE category_id = {DEFAULT_CATEGORY} AND parent_category_id = {DEFAULT_PARENT_CATEGORY}
    )
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member NULLS LAST)::INT AS sort_rank FROM offered
"""

AUDIENCE_DASHBOARD_SQL = f"""
    WITH clicks AS (
        SELECT user_id, u.device_id, i.object_type, i.position, a.category_id, sc.parent_category_id
        FROM impressions i JOIN ads a USING (ad_id) JOIN searches s USING (search_id) JOIN users u USING (user_id)
        JOIN categories sc ON sc.category_id = s.category_id
        JOIN categories ac ON ac.category_id = a.category_id
        WHERE i.is_click = 1 AND (u.browser_id IN (1, 2) OR u.browser_id IS NULL)
    ),
    pairs AS (SELECT * FROM clicks JOIN {_VISIT_HOURS} USING (user_id))
    SELECT 'hour_parent' AS sheet, view_hour, parent_category_id, NULL::INT AS position, count(*) AS clicks,
           NULL::DOUBLE AS avg_clicks
    FROM pairs WHERE device_id = 1 GROUP BY view_hour, parent_category_id
    UNION ALL
    SELECT 'hour', view_hour, NULL, NULL, count(*), avg(CASE WHEN view_hour IS NOT NULL THEN count(*) END) OVER ()
    FROM pairs GROUP BY view_hour
    UNION ALL
    SELECT 'position', NULL, NULL, position, count(*), NULL
    FROM clicks WHERE object_type = 3 AND category_id = {DEFAULT_CATEGORY} GROUP BY position
"""

HOURLY_REFERENCE_LINES_SQL = f"""
    SELECT *, avg(clicks) OVER () AS avg_clicks, min(clicks) OVER () AS min_clicks, max(clicks) OVER () AS max_clicks,
           0.6 * avg(clicks) OVER () AS band_60, 0.8 * avg(clicks) OVER () AS band_80
    FROM (SELECT view_hour, count(*) AS clicks FROM {_TIMED_PAIRS} GROUP BY ALL)
"""

HOURLY_CATEGORY_STACK_SQL = f"""
    SELECT *, (sum(clicks) OVER stack - clicks)::BIGINT AS lower_edge, (sum(clicks) OVER stack)::BIGINT AS upper_edge
    FROM (SELECT view_hour, parent_category_id, count(*) AS clicks FROM {_TIMED_PAIRS} GROUP BY ALL)
    WINDOW stack AS (PARTITION BY view_hour ORDER BY parent_category_id NULLS LAST)
"""

FILTERED_LAYERS_AND_LINES_SQL = f"""
    WITH layers AS (
        SELECT view_hour, sc.parent_category_id, count(*) AS clicks
        FROM impressions JOIN ads a USING (ad_id) JOIN searches s USING (search_id) JOIN users USING (user_id)
        JOIN categories sc ON sc.category_id = s.category_id
        JOIN categories ac ON ac.category_id = a.category_id
        JOIN {_VISIT_HOURS} USING (user_id)
        WHERE is_click = 1 AND view_hour IS NOT NULL AND ac.parent_category_id IN (5, 7)
          AND (browser_id IN (1, 2) OR browser_id IS NULL)
        GROUP BY ALL
    ),
    hours AS (
        SELECT view_hour, sum(clicks)::BIGINT AS hour_clicks, avg(hour_clicks) OVER () AS avg_clicks,
               min(hour_clicks) OVER () AS min_clicks, max(hour_clicks) OVER () AS max_clicks
        FROM layers GROUP BY view_hour
    )
    SELECT layers.*, (sum(clicks) OVER stack)::BIGINT AS upper_edge, hours.* EXCLUDE (view_hour),
           0.6 * avg_clicks AS band_60, 0.8 * avg_clicks AS band_80
    FROM layers JOIN hours USING (view_hour)
    WINDOW stack AS (PARTITION BY view_hour ORDER BY parent_category_id NULLS LAST)
"""

DAILY_CLICKS_PER_PARENT_SQL = """
    SELECT parent_category_id, search_ts::DATE AS click_date, count(*) AS clicks
    FROM impressions JOIN searches USING (search_id) JOIN categories USING (category_id)
    WHERE is_click = 1 AND search_ts IS NOT NULL AND parent_category_id IS NOT NULL
    GROUP BY ALL
"""
