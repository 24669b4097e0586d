"""DuckDB SQL equivalents of the exploratory jobs."""

from clicklens.plans.exploration import DEFAULT_USER, PROFILED_TABLES
from clicklens.plans.inputs_sql import CLICKS, parse_timestamp_sql
from clicklens.sources.tables import SOURCE_TABLES

_DISPLAY_FORMATS = {
    "double": "printf('%.6f', {})",
    "timestamp_ntz": "strftime({}, '%Y-%m-%d %H:%M:%S')",
}


def _column_profile_sql(table: str, ordinal: int, column: str, data_type: str) -> str:
    display_expr = _DISPLAY_FORMATS.get(data_type, "{}::VARCHAR").format(column)
    order_by = ", ".join(SOURCE_TABLES[table])
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
               count(*) AS row_count, count(*) - count({column}) AS null_count,
               (SELECT coalesce(string_agg(coalesce({display_expr}, 'NA'), ', ' ORDER BY {order_by}), '')
                FROM (SELECT * FROM {table} ORDER BY {order_by} LIMIT 6)) AS first_values
        FROM {table}
    """


FIRST_IMPRESSIONS_SQL = "SELECT * FROM impressions ORDER BY ALL LIMIT 6"

LABEL_FREQUENCIES_SQL = "SELECT is_click, count(*) AS row_count FROM impressions WHERE is_click NOTNULL GROUP BY ALL"

TABLE_PROFILES_SQL = "UNION ALL".join(
    _column_profile_sql(table, ordinal, column, data_type)
    for table in PROFILED_TABLES
    for ordinal, (column, data_type) in enumerate(SOURCE_TABLES[table].items(), start=1)
)

WIDE_CLICKS_SQL = """
    SELECT i.*, s.user_id, s.search_ts, s.location_id AS search_location_id, s.category_id AS search_category_id,
           s.is_logged_on, s.search_query, u.browser_id, u.os_id, u.device_id, a.category_id AS ad_category_id,
           a.location_id AS ad_location_id, a.price, a.is_context, a.title, a.params
    FROM impressions i JOIN searches s USING (search_id) JOIN users u USING (user_id) JOIN ads a USING (ad_id)
    WHERE i.is_click = 1
"""

USER_HISTORY_SQL = f"""
    SELECT 'visit' AS activity, user_id, ad_id, view_date AS date_text FROM visits WHERE user_id = {DEFAULT_USER}
    UNION ALL
    SELECT 'phone_request', user_id, ad_id, request_date FROM phone_requests WHERE user_id = {DEFAULT_USER}
"""

CLICKS_AND_PHONE_REQUESTS_SQL = """
    SELECT user_id, count(*) AS clicks,
           nullif((SELECT count(*) FROM phone_requests p WHERE p.user_id = s.user_id), 0) AS phone_count
    FROM impressions JOIN searches s USING (search_id) JOIN users USING (user_id) JOIN ads USING (ad_id)
    WHERE is_click = 1 AND is_context = 1
    GROUP BY s.user_id
"""

VISITS_BY_DATE_PARTS_SQL = f"""
    SELECT strftime(t, '%Y') AS view_year, strftime(t, '%m') AS view_month, strftime(t, '%d') AS view_day,
           strftime(t, '%H') AS view_hour, date_trunc('year', t)::TIMESTAMP AS year_start, count(*) AS visit_count
    FROM (SELECT {parse_timestamp_sql("view_date")} AS t FROM visits)
    GROUP BY ALL
"""

CLICK_RATIO_BY_AD_KIND_SQL = f"""
    SELECT object_type, is_context, count(*) AS row_count, {CLICKS} AS clicks,
           count(*) FILTER (is_click = 0) AS non_clicks, clicks / row_count AS click_ratio
    FROM impressions LEFT JOIN ads USING (ad_id)
    GROUP BY object_type, is_context
"""
