"""DuckDB SQL equivalents of the extracts. Row numbers are omitted where the row order is unspecified."""

from clicklens.plans.extracts import DUMPED_TABLES
from clicklens.plans.inputs_sql import CATEGORISED_CLICKS, parse_timestamp_sql
from clicklens.sources.tables import SOURCE_TABLES

_TIMED_VISITS = f"(SELECT *, {parse_timestamp_sql('view_date')} AS view_ts FROM visits)"

CATEGORY_POSITION_SQL = f"SELECT ad_id, category_id, is_click, position, parent_category_id FROM {CATEGORISED_CLICKS}"

REGION_TIME_SQL = f"""
    SELECT l.region_id, s.is_logged_on, i.is_click, c.parent_category_id, s.search_id, v.view_date,
           strftime(view_ts, '%Y') AS view_year, strftime(view_ts, '%m') AS view_month,
           strftime(view_ts, '%d') AS view_day, strftime(view_ts, '%H') AS view_hour
    FROM impressions i
    JOIN searches s USING (search_id)
    JOIN locations l USING (location_id)
    JOIN categories c USING (category_id)
    JOIN {_TIMED_VISITS} v USING (user_id)
    WHERE i.is_click = 1
"""

DEVICE_TIME_SQL = f"""
    SELECT user_id, c.parent_category_id, i.is_click, u.browser_id, u.device_id, u.os_id, view_ts,
           year(view_ts)::INT AS view_year, month(view_ts)::INT AS view_month,
           day(view_ts)::INT AS view_day, hour(view_ts)::INT AS view_hour
    FROM impressions i
    JOIN searches s USING (search_id)
    JOIN users u USING (user_id)
    JOIN categories c USING (category_id)
    JOIN {_TIMED_VISITS} v USING (user_id)
    WHERE i.is_click = 1
"""

CTR_POSITION_SQL = """
    SELECT row_number() OVER (ORDER BY impression_id) AS row_no, hist_ctr, is_click, position FROM impressions
"""


def _dumped_column_counts_sql(table: str, column: str, data_type: str) -> str:
    value_expr = (
        f"nullif(nullif({column}, ''), 'NA')" if data_type == "string" else column
    )
    char_count_expr = (
        f"coalesce(sum(length({value_expr})), 0)" if data_type == "string" else "0"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({value_expr}) AS missing_count, count(DISTINCT {value_expr}) AS distinct_count,
               {char_count_expr}::BIGINT AS text_chars
        FROM (SELECT row_number() OVER () AS row_no, * FROM {table})
    """


DUMPED_COLUMN_COUNTS_SQL = "UNION ALL".join(
    _dumped_column_counts_sql(table, column, data_type)
    for table in DUMPED_TABLES
    for column, data_type in {"row_no": "bigint", **SOURCE_TABLES[table]}.items()
)

CAPPED_EXTRACTS_SQL = f"""
    (SELECT 'ctr_position' AS extract_name, impression_id, hist_ctr, is_click, position
     FROM impressions ORDER BY impression_id LIMIT 1000000)
    UNION ALL
    (SELECT 'category_position', impression_id, hist_ctr, is_click, position
     FROM {CATEGORISED_CLICKS} ORDER BY impression_id LIMIT 1000)
"""

MERGED_EXTRACTS_SQL = f"""
    WITH x AS {CATEGORISED_CLICKS},
         y AS (SELECT ad_id, parent_category_id, position, sum(is_click)::BIGINT AS is_click FROM x GROUP BY ALL)
    SELECT ad_id, x.impression_id, x.category_id, x.is_click AS is_click_x, x.position AS position_x,
           x.parent_category_id AS parent_category_id_x, y.parent_category_id AS parent_category_id_y,
           y.position AS position_y, y.is_click AS is_click_y
    FROM x JOIN y USING (ad_id)
"""
