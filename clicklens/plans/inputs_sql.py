"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

LABELLED = "(SELECT * FROM impressions WHERE object_type = 3 AND is_click IN (0, 1))"
LABELLED_WITH_CTR = f"(SELECT * FROM {LABELLED} WHERE isfinite(hist_ctr))"

CATEGORISED_CLICKS = """(
    SELECT i.*, a.category_id, c.parent_category_id
    FROM impressions i JOIN ads a USING (ad_id) JOIN categories c USING (category_id)
    WHERE i.object_type = 3 AND i.is_click = 1
)"""

CLICKS = "count(*) FILTER (is_click = 1)"


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a string's leading timestamp to second precision, or returns null if it is invalid."""
    return f"""CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     AND {column} NOT LIKE '0000%'
                    THEN try_strptime({column}[:19], '%Y-%m-%d %H:%M:%S') END"""


def parse_number_sql(column: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or returns null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(TRY_CAST({column} AS DOUBLE))
                    THEN TRY_CAST({column} AS DOUBLE) END"""
