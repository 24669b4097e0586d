"""Data profiling and ad hoc queries over the stored tables."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import click_rate, sum_columns
from clicklens.functions.times import (
    date_parts,
    truncate_to_hour,
    parse_time,
    truncate_to_year,
)
from clicklens.operators.metrics import label_counts
from clicklens.operators.profiling import (
    PREVIEW_ROWS,
    count_values,
    preview,
    profile,
    union_with_source,
)
from clicklens.session import run_concurrently
from clicklens.sources.tables import Tables, quote_identifier
from clicklens.sources.workspace import SqlWorkspace

PROFILED_TABLES = (
    "ads",
    "users",
    "categories",
    "locations",
    "phone_requests",
    "searches",
    "impressions",
)
WIDE_TABLES = {
    "impression": "impressions",
    "search": "searches",
    "user": "users",
    "ad": "ads",
}

# Default user ID for user_history.
DEFAULT_USER = 59703

# Default statements for run_sql_statements: clicks on one ad type and phone requests, per user.
CLICKS_AND_PHONE_REQUESTS = {
    "user_clicks": """
        SELECT s.user_id, count(*) AS clicks
        FROM impressions i, searches s, users u, ads a
        WHERE i.search_id = s.search_id AND s.user_id = u.user_id AND i.ad_id = a.ad_id
          AND i.is_click = 1 AND a.is_context = :is_context
        GROUP BY s.user_id
    """,
    "user_clicks_and_phone_requests": """
        SELECT user_id, clicks, phone_count
        FROM user_clicks
        LEFT JOIN (SELECT user_id, count(*) AS phone_count FROM phone_requests GROUP BY user_id) USING (user_id)
    """,
}
CONTEXTUAL_ADS_ONLY = {"is_context": 1}


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored tables available to SQL statements, with their column and row counts."""
    tables = Tables(spark, data_dir)
    names = tables.names()
    sizes = [
        df.agg(
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for df in run_concurrently(spark, tables.whole, names)
    ]
    return union_with_source(dict(zip(names, sizes, strict=True)), "table_name")


def preview_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "impressions",
    count: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return a table's first rows, sorted by its columns for deterministic output."""
    return preview(Tables(spark, data_dir).whole(table), count)


def frequency_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "impressions",
    column: str = "is_click",
) -> DataFrame:
    """Count a table's rows for each non-null value of ``column``."""
    return count_values(Tables(spark, data_dir).whole(table), column)


def profile_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile every column of the given tables: data type, row count, null count and first values."""
    tables = Tables(spark, data_dir)
    return union_with_source(
        {name: profile(tables.whole(name)) for name in names}, "table_name"
    )


def clicked_impressions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each click to its search, user and ad, prefixing conflicting column names by entity (e.g. ``search_``)."""
    tables = Tables(spark, data_dir)
    join_keys = ("search_id", "user_id", "ad_id")
    source_dfs = {entity: tables.whole(table) for entity, table in WIDE_TABLES.items()}
    name_counts = Counter(
        name.lower()
        for df in source_dfs.values()
        for name in df.columns
        if name not in join_keys
    )
    impressions, searches, users, ads = renamed_dfs = [
        df.withColumnsRenamed(
            {
                name: f"{entity}_{name}"
                for name in df.columns
                if name_counts[name.lower()] > 1
            }
        )
        for entity, df in source_dfs.items()
    ]
    clicks = impressions.where(source_dfs["impression"]["is_click"] == 1)
    wide_df = (
        clicks.join(searches, "search_id").join(users, "user_id").join(ads, "ad_id")
    )
    return wide_df.select(
        *dict.fromkeys(
            quote_identifier(column)
            for renamed_df in renamed_dfs
            for column in renamed_df.columns
        )
    )


def user_history(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER
) -> DataFrame:
    """List all page views and phone requests for one user, with their raw date strings."""
    tables = Tables(spark, data_dir)
    logs = {
        "visit": tables.whole("visits").withColumnRenamed("view_date", "date_text"),
        "phone_request": tables.whole("phone_requests").withColumnRenamed(
            "request_date", "date_text"
        ),
    }
    return union_with_source(logs, "activity").where(F.col("user_id") == user_id)


def run_sql_statements(
    spark: SparkSession,
    data_dir: str,
    statements: Mapping[str, str] = CLICKS_AND_PHONE_REQUESTS,
    parameters: Mapping[str, Any] = CONTEXTUAL_ADS_ONLY,
) -> DataFrame:
    """Run SQL statements over the stored tables and return the last result.

    Each result is registered under its statement's name so later statements can query it. ``parameters`` binds values
    to the ``:name`` parameter markers.
    """
    if not statements:
        raise ValueError("There is no statement to run")
    workspace = SqlWorkspace(Tables(spark, data_dir))
    for name, statement in statements.items():
        result = workspace.run(statement, parameters)
        workspace.name_result(name, result)
    return result


def visits_by_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by year, month, day and hour. Missing or unparseable dates form one row with null date parts."""
    visits = Tables(spark, data_dir)["visits"].select(
        parse_time(F.col("view_date")).alias("view_ts")
    )
    hourly_visits = visits.groupBy(
        truncate_to_hour(F.col("view_ts")).alias("hour")
    ).agg(F.count("*").alias("visit_count"))
    date_columns = date_parts(F.col("hour"), "view", as_text=True) | {
        "year_start": truncate_to_year(F.col("hour"))
    }
    return hourly_visits.withColumns(date_columns).select(*date_columns, "visit_count")


def click_ratio_by_ad_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, label counts and click ratio by the impression's ``object_type`` and the ad's ``is_context``.

    Both columns indicate whether an ad is contextual, but they can disagree.
    """
    tables = Tables(spark, data_dir)
    return (
        tables["impressions"]
        .groupBy("ad_id", "object_type")
        .agg(F.count("*").alias("row_count"), *label_counts("is_click"))
        .join(tables["ads"], "ad_id", "left")
        .groupBy("object_type", "is_context")
        .agg(*sum_columns("row_count", "clicks", "non_clicks"))
        .withColumn("click_ratio", click_rate("row_count"))
    )
