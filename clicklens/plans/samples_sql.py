"""DuckDB SQL that derives stratified sample statistics from the per-label quotas."""

from clicklens.plans.inputs_sql import CLICKS, LABELLED

SAMPLE_BALANCE_SQL = f"""
    WITH counts AS (
        SELECT unnest([10000, 500000, 1000000])::BIGINT AS target_rows, count(*) AS full_rows, {CLICKS} AS clicks
        FROM {LABELLED}
    ),
    quotas AS (
        SELECT *, least(target_rows, full_rows) AS wanted,
               coalesce((wanted * clicks + full_rows - 1) // nullif(full_rows, 0), 0) AS drawn_clicks,
               coalesce((wanted * (full_rows - clicks) + full_rows - 1) // nullif(full_rows, 0), 0) AS drawn_others
        FROM counts
    )
    SELECT target_rows, full_rows, clicks / nullif(full_rows, 0) AS full_ratio,
           drawn_clicks + drawn_others AS sample_rows, drawn_clicks AS sample_clicks,
           drawn_clicks / nullif(drawn_clicks + drawn_others, 0) AS sample_ratio
    FROM quotas
"""
