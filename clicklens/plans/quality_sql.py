"""DuckDB SQL equivalents of the data quality checks."""

from clicklens.plans.quality import FOREIGN_KEYS

ORPHAN_COUNTS_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(r.{column}) AS null_rows, count(r.{column}) - count(t.{column}) AS orphan_rows,
           count(t.{column}) AS matched_rows, count(DISTINCT r.{column}) - count(DISTINCT t.{column}) AS orphan_ids
    FROM {table} r LEFT JOIN {referenced_table} t ON r.{column} = t.{column}
    """ for table, column, referenced_table in FOREIGN_KEYS)

REJECTED_IMPRESSIONS_SQL = """
    SELECT i.impression_id,
           CASE WHEN i.is_click IS NULL OR i.is_click NOT IN (0, 1) THEN 'bad_label'
                WHEN i.hist_ctr IS NULL OR i.hist_ctr NOT BETWEEN 0 AND 1 THEN 'bad_ctr'
                WHEN i.position IS NULL THEN 'no_position'
                WHEN s.search_id IS NULL THEN 'unknown_search'
                WHEN u.user_id IS NULL THEN 'unknown_user'
                WHEN a.ad_id IS NULL THEN 'unknown_ad'
                WHEN a.is_context IS DISTINCT FROM 1 THEN 'not_context_ad'
                WHEN row_number() OVER alike > 1 THEN 'repeat' END AS reason
    FROM impressions i
    LEFT JOIN searches s ON s.search_id = i.search_id
    LEFT JOIN users u ON u.user_id = s.user_id
    LEFT JOIN ads a ON a.ad_id = i.ad_id
    WHERE i.object_type = 3
    WINDOW alike AS (PARTITION BY i.search_id, i.ad_id, i.position, i.hist_ctr, i.is_click ORDER BY i.impression_id)
    QUALIFY reason IS NOT NULL
"""
