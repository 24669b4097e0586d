"""DuckDB reference queries for the ad and category reports."""

from clicklens.plans.inputs_sql import CLICKS, LABELLED, parse_timestamp_sql

CLICK_RATE_BY_CATEGORY_POSITION_SQL = f"""
    SELECT CASE grouping(parent_category_id, category_id, position)
                WHEN 0 THEN 'position' WHEN 1 THEN 'category' WHEN 3 THEN 'parent' ELSE 'total' END AS grain,
           parent_category_id, category_id, position, count(*) AS shown, {CLICKS} AS clicks, avg(is_click) AS click_rate
    FROM {LABELLED} JOIN ads USING (ad_id) JOIN categories USING (category_id)
    GROUP BY ROLLUP (parent_category_id, category_id, position)
    HAVING count(*) > 0
"""

CATEGORY_AFFINITY_SQL = f"""
    WITH shown AS (
        SELECT s.category_id AS search_category_id, a.category_id AS ad_category_id, is_click,
               avg(is_click) OVER (PARTITION BY s.category_id) AS context_rate
        FROM {LABELLED} JOIN searches s USING (search_id) JOIN ads a USING (ad_id)
    )
    SELECT search_category_id, ad_category_id, count(*) AS shown, {CLICKS} AS clicks, avg(is_click) AS click_rate,
           avg(is_click) / nullif(min(context_rate), 0) AS lift
    FROM shown GROUP BY ALL
"""

TOP_ADS_SQL = f"""
    SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, ad_id)::INT AS ad_rank,
           ad_id, shown, clicks, clicks / sum(clicks) OVER (PARTITION BY category_id) AS click_share
    FROM (SELECT category_id, ad_id, count(*) AS shown, {CLICKS} AS clicks
          FROM {LABELLED} JOIN ads USING (ad_id) JOIN categories USING (category_id) GROUP BY ALL)
    WHERE clicks > 0
    QUALIFY ad_rank <= 10
"""

CLICKS_PER_AD_SQL = f"""
    SELECT ad_id, {CLICKS} AS clicks FROM impressions WHERE object_type = 3 AND ad_id IS NOT NULL GROUP BY ALL
"""


def _has_following_event_sql(event_table: str, date_column: str) -> str:
    return f"""EXISTS (
        FROM (SELECT *, {parse_timestamp_sql(date_column)} AS event_ts FROM {event_table}) e
        WHERE e.user_id = s.user_id AND e.ad_id = i.ad_id
          AND e.event_ts >= s.search_ts AND e.event_ts < s.search_ts + INTERVAL 1 HOUR
    )"""


CLICK_TO_PHONE_FUNNEL_SQL = f"""
    SELECT category_id, position, count(*) AS clicks, count(*) FILTER (is_viewed) AS viewed,
           count(*) FILTER (is_phoned) AS phoned
    FROM (SELECT a.category_id, i.position, {_has_following_event_sql("visits", "view_date")} AS is_viewed,
                 {_has_following_event_sql("phone_requests", "request_date")} AS is_phoned
          FROM impressions i JOIN ads a USING (ad_id) JOIN searches s USING (search_id)
          WHERE i.object_type = 3 AND i.is_click = 1 AND s.user_id IS NOT NULL AND s.search_ts IS NOT NULL)
    GROUP BY ALL
"""
