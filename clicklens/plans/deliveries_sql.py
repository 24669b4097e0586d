"""DuckDB SQL equivalents of the delivered file jobs, using per-field validation and row-level joins."""

from collections.abc import Mapping

from clicklens.plans.dashboards import DEFAULT_CATEGORY, DEFAULT_PARENT_CATEGORY
from clicklens.plans.deliveries import DELIVERY_SCHEMAS
from clicklens.plans.inputs_sql import parse_timestamp_sql
from clicklens.sources.csv_files import EXTRACT_HEADERS
from clicklens.sources.delivered import CATEGORY_FILE_SCHEMA, DEVICE_FILE_SCHEMA

_FIELDS = """list_transform(
    string_split(line, ','), lambda f: nullif(nullif(CASE WHEN f LIKE '"%"' THEN f[2:-2] ELSE f END, ''), 'NA')
)"""


def _is_integer_sql(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL"


def _valid_rows_sql(table: str, schema: Mapping[str, str]) -> str:
    field_exprs = {
        name: f"fields[{index}]" for index, name in enumerate(schema, start=1)
    }
    columns = ", ".join(
        f"TRY_CAST({field} AS {schema[name]}) AS {name}"
        for name, field in field_exprs.items()
    )
    integer_fields = [
        field for name, field in field_exprs.items() if schema[name] == "bigint"
    ]
    checks = [
        f"({field} IS NULL OR {_is_integer_sql(field)})" for field in integer_fields
    ]
    return f"""(
        SELECT {columns} FROM (SELECT {_FIELDS} AS fields FROM {table})
        WHERE len(fields) = {len(schema)} AND {" AND ".join(checks)}
    )"""


def _inferred_columns_sql(table: str) -> str:
    return f"""(
        WITH lines AS (SELECT *, {_FIELDS} AS fields FROM {table}),
        header AS (SELECT * FROM lines WHERE line <> '' ORDER BY line_id LIMIT 1),
        names AS (SELECT generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS name FROM header),
        data AS (
            SELECT generate_subscripts(l.fields, 1) AS ordinal, unnest(l.fields) AS value
            FROM lines l JOIN header h ON len(l.fields) = len(h.fields) AND l.line <> h.line
        )
        SELECT '{table}' AS table_name, n.ordinal::INT AS ordinal, coalesce(name, 'F' || n.ordinal) AS column_name,
               CASE WHEN bool_and({_is_integer_sql("value")}) FILTER (value IS NOT NULL) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
                    THEN 'double' ELSE 'string' END AS inferred_type,
               count(d.ordinal) AS data_rows, count(d.ordinal) - count(value) AS null_count
        FROM names n LEFT JOIN data d ON d.ordinal = n.ordinal
        GROUP BY n.ordinal, name
    )"""


_CATEGORY_ROWS = _valid_rows_sql("category_click_lines", CATEGORY_FILE_SCHEMA)
_DEVICE_ROWS = _valid_rows_sql("device_click_lines", DEVICE_FILE_SCHEMA)
_CLICKS = "coalesce(sum(is_click), 0)::BIGINT"

INFERRED_COLUMNS_SQL = "UNION ALL".join(map(_inferred_columns_sql, DELIVERY_SCHEMAS))

DELIVERED_LINE_COUNTS_SQL = "UNION ALL".join(f"""
    SELECT * FROM (
        SELECT '{table}' AS table_name, unnest(['good', 'header', 'malformed']) AS status,
               unnest([good, headers, lines - good - headers]) AS line_count
        FROM (SELECT (SELECT count(*) FROM {_valid_rows_sql(table, schema)}) AS good, count(*) AS lines,
                     count(*) FILTER (fields[1] IS NULL AND fields[2:] = {[EXTRACT_HEADERS[name] for name in schema][1:]})
                     AS headers
              FROM (SELECT {_FIELDS} AS fields FROM {table}))
    ) WHERE line_count > 0
    """ for table, schema in DELIVERY_SCHEMAS.items())

DEVICE_CLICKS_SQL = f"""
    SELECT row_no, user_id, parent_category_id, is_click, browser_id, device_id, os_id,
           {parse_timestamp_sql("view_date")} AS view_ts, view_year, view_month, view_day, view_hour
    FROM {_DEVICE_ROWS}
"""

DELIVERED_CLICK_EXPLORER_SQL = f"""
    SELECT *, avg(clicks) OVER () AS avg_clicks
    FROM (SELECT category_id, position, {_CLICKS} AS clicks FROM {_CATEGORY_ROWS} GROUP BY ALL)
    QUALIFY category_id = {DEFAULT_CATEGORY} AND position = 1
"""

CLICK_EXPLORER_CHOICES_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member NULLS LAST)::INT AS sort_rank
    FROM (SELECT 'category_id' AS dimension, category_id AS member FROM {_CATEGORY_ROWS}
          UNION
          SELECT 'position', position FROM {_CATEGORY_ROWS})
"""

POSITION_REPORT_SQL = f"""
    SELECT position, {_CLICKS} AS clicks FROM {_CATEGORY_ROWS}
    WHERE category_id = {DEFAULT_CATEGORY} AND parent_category_id = {DEFAULT_PARENT_CATEGORY}
    GROUP BY ALL
"""

MEASURES_LONG_SQL = f"""
    SELECT parent_category_id, unnest(['Ad Clicked', 'Ad Position', 'Number of Records']) AS measure_name,
           unnest([{_CLICKS}, coalesce(sum(position), 0)::BIGINT, count(*)]) AS measure_value,
           unnest([1, 2, 3]) AS sort_rank
    FROM {_CATEGORY_ROWS}
    GROUP BY parent_category_id
"""

DELIVERED_HOURLY_CLICKS_SQL = (
    f"SELECT view_hour, {_CLICKS} AS clicks FROM {_DEVICE_ROWS} GROUP BY ALL"
)

FILES_OUTER_JOIN_SQL = f"""
    SELECT d.row_no, d.user_id, d.parent_category_id, d.is_click, d.browser_id, d.device_id, d.os_id, d.view_hour,
           c.row_no AS row_no_right, c.ad_id, c.category_id, c.is_click AS is_click_right, c.position,
           c.parent_category_id AS parent_category_id_right
    FROM {_DEVICE_ROWS} d FULL JOIN {_CATEGORY_ROWS} c ON d.row_no = c.row_no
"""

DELIVERED_DASHBOARD_SQL = f"""
    WITH pairs AS ({FILES_OUTER_JOIN_SQL})
    SELECT 'hour_parent' AS sheet, view_hour, parent_category_id, NULL::BIGINT AS position, {_CLICKS} AS clicks
    FROM pairs GROUP BY view_hour, parent_category_id
    UNION ALL
    SELECT 'hour', view_hour, NULL, NULL, {_CLICKS} FROM pairs GROUP BY view_hour
    UNION ALL
    SELECT 'position', NULL, NULL, position, coalesce(sum(is_click_right), 0)::BIGINT FROM pairs GROUP BY position
"""
