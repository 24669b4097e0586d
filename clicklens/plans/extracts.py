"""Extracts for reporting tools. Rerunning with the same ``output_dir`` overwrites the existing files."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import click_count_aggs
from clicklens.functions.times import date_parts, format_time, parse_time
from clicklens.operators.joins import merge_with_suffixes
from clicklens.operators.ordering import limit_by_key, number_rows, number_stored_rows
from clicklens.operators.pairs import build_numbered_pairs
from clicklens.operators.profiling import column_counts, union_with_source
from clicklens.plans.inputs import all_clicks, categorised_clicks, categorised_searches
from clicklens.session import run_concurrently
from clicklens.sources.csv_files import EXTRACT_HEADERS, NULL_TEXT, read_csv, write_csv
from clicklens.sources.sqlite import load_database
from clicklens.sources.tables import Tables, escape_table_name, quote_identifier
from clicklens.storage import (
    Scratch,
    SharedPath,
    freeing_scratch,
    materialize,
    resolve_output_dir,
    materialize_table,
)

DUMPED_TABLES = (
    "scoring_impressions",
    "ads",
    "users",
    "categories",
    "locations",
    "phone_requests",
    "impressions",
)

VIEW_DATE_PARTS = ("view_year", "view_month", "view_day", "view_hour")


def category_position_rows(tables: Tables) -> DataFrame:
    """Return numbered contextual clicks with the ad's category, parent category and page position."""
    clicks = categorised_clicks(tables)
    return number_rows(
        clicks.select(
            "ad_id", "category_id", "is_click", "position", "parent_category_id"
        )
    )


def region_time_rows(tables: Tables) -> DataFrame:
    """Return numbered click-visit pairs joined on user, with the search's region, login flag and parent category."""
    clicks = (
        all_clicks(tables)
        .join(categorised_searches(tables), "search_id")
        .join(tables["locations"], "location_id")
    )
    columns = [
        "region_id",
        "is_logged_on",
        "is_click",
        "parent_category_id",
        "search_id",
    ]
    return _build_numbered_visit_pairs(tables, clicks, columns, F.col("view_date"))


def device_time_rows(tables: Tables) -> DataFrame:
    """Return numbered click-visit pairs joined on user, with the search's parent category and user's device details."""
    clicks = (
        all_clicks(tables)
        .join(categorised_searches(tables), "search_id")
        .join(tables["users"], "user_id")
    )
    columns = [
        "user_id",
        "parent_category_id",
        "is_click",
        "browser_id",
        "device_id",
        "os_id",
    ]
    return _build_numbered_visit_pairs(
        tables, clicks, columns, format_time(F.col("view_ts"))
    )


def ctr_position_rows(tables: Tables) -> DataFrame:
    """Return the historical CTR, label and position of every impression, numbered in ``impression_id`` order."""
    return number_rows(
        tables["impressions"]
        .orderBy("impression_id")
        .select("hist_ctr", "is_click", "position")
    )


def _build_numbered_visit_pairs(
    tables: Tables, clicks: DataFrame, columns: Sequence[str], view_date: Column
) -> DataFrame:
    """Join each click to all of its user's visits, regardless of time. Date parts come from the visit."""

    def add_date_columns(visits: DataFrame) -> DataFrame:
        parsed_df = visits.withColumn("view_ts", parse_time(F.col("view_date")))
        return parsed_df.withColumns(
            {
                "view_date": view_date,
                **date_parts(F.col("view_ts"), "view", as_text=True),
            }
        )

    row_key = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key")
    visits = tables["visits"].select("user_id", "view_date", row_key)
    with Scratch() as scratch:
        clicks = scratch.store(
            clicks.selectExpr(
                "impression_id AS row_key", *dict.fromkeys(["user_id", *columns])
            )
        )
        pairs = build_numbered_pairs(
            clicks, visits, "user_id", "row_key", add_date_columns
        )
    return pairs.select("row_no", *columns, "view_date", *VIEW_DATE_PARTS)


def _export(
    df: DataFrame,
    name: str,
    output_dir: str | None,
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write an extract to the CSV directory ``name`` and read it back, applying ``type_overrides`` to its schema."""
    path = f"{resolve_output_dir(df.sparkSession, output_dir)}/{name}"
    write_csv(df, path, EXTRACT_HEADERS)
    return read_csv(
        df.sparkSession,
        path,
        {**dict(df.dtypes), **(type_overrides or {})},
        EXTRACT_HEADERS,
    )


@freeing_scratch()
def extract_category_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export contextual clicks with category and position to the CSV directory ``category_position``; read it back."""
    return _export(
        category_position_rows(Tables(spark, data_dir)), "category_position", output_dir
    )


def extract_region_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export click-visit pairs joined on user, with region and date parts, to the CSV directory ``region_time``.

    Returns the source DataFrame, because the CSV cannot distinguish the date string "NA" from null.
    """
    df = region_time_rows(Tables(spark, data_dir))
    _export(df, "region_time", output_dir)
    return df


@freeing_scratch()
def extract_ctr_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the CTR, label and position of all impressions to the CSV directory ``ctr_position``; read it back."""
    return _export(
        ctr_position_rows(Tables(spark, data_dir)), "ctr_position", output_dir
    )


@freeing_scratch()
def extract_device_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export click-visit pairs joined on user, with device details and time, to the CSV directory ``device_time``.

    This is the dashboard's input. Returns the extract read back with the dashboard's schema.
    """
    type_overrides = {
        "view_date": "timestamp_ntz",
        **dict.fromkeys(VIEW_DATE_PARTS, "int"),
    }
    exported_df = _export(
        device_time_rows(Tables(spark, data_dir)),
        "device_time",
        output_dir,
        type_overrides,
    )
    return exported_df.withColumnRenamed("view_date", "view_ts")


REPORT_EXTRACTS = {
    "category_position": category_position_rows,
    "region_time": region_time_rows,
    "ctr_position": ctr_position_rows,
}


def run_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracts: Mapping[str, Callable[[Tables], DataFrame]] = REPORT_EXTRACTS,
) -> DataFrame:
    """Materialize the report extracts as typed tables in a resumable run.

    A retry with the same directories skips completed extracts and rebuilds the others, so give each run its own
    ``output_dir``. Returns each extract's row and click counts, and the attempt that completed it.
    """
    tables = Tables(spark, data_dir)
    target = Tables.for_output(spark, output_dir)
    attempts_dir = SharedPath(spark, target.folder) / "attempts"
    attempt = len(attempts_dir.files()) + 1
    (attempts_dir / f"{attempt}.json").commit_text(
        json.dumps({"application": spark.sparkContext.applicationId})
    )

    @freeing_scratch()
    def ensure_materialized(name: str) -> DataFrame:
        metadata = materialize_table(
            spark,
            target.path(name),
            lambda: extracts[name](tables),
            str(data_dir),
            attempt=attempt,
        )
        counts = spark.read.parquet(target.path(name)).agg(
            *click_count_aggs("row_count")
        )
        return counts.withColumn("attempt", F.lit(metadata["attempt"]))

    return union_with_source(
        {name: ensure_materialized(name) for name in extracts}, "extract_name"
    )


def export_tables_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = DUMPED_TABLES,
) -> DataFrame:
    """Export full tables to CSV with row numbers, and profile the output for reconciliation with the source.

    Counts per column: rows, missing values (null, empty or "NA"), distinct non-missing values, and total characters.
    """
    return _count_column_values(
        _dump_tables(
            Tables(spark, data_dir), names, resolve_output_dir(spark, output_dir)
        )
    ).drop("ordinal")


@freeing_scratch()
def mirror_database(
    spark: SparkSession, source: str | Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Ingest all tables and columns from SQLite files of unknown schema, and export them to the directory ``csv``.

    Returns the counts of :func:`export_tables_csv` for both stages, 'stored' and 'csv', to check for data loss.
    """
    target = Tables.for_output(spark, output_dir)
    names = load_database(source, target)
    csv_tables = {
        name: df.drop(df.columns[0])
        for name, df in _dump_tables(target, names, f"{target.folder}/csv").items()
    }
    stages = {
        "stored": {name: _to_csv_compatible(target.whole(name)) for name in names},
        "csv": csv_tables,
    }
    return union_with_source(
        {stage: _count_column_values(tables) for stage, tables in stages.items()},
        "stage",
    )


def _dump_tables(
    tables: Tables, names: Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table with row numbers to its own CSV directory, and read it back."""

    def export_table(name: str) -> DataFrame:
        df = tables.whole(name)
        path = f"{output_dir}/{escape_table_name(name)}"
        row_number_col = "row_no"
        while row_number_col in map(str.lower, df.columns):
            row_number_col = f"_{row_number_col}"
        numbered_df = _to_csv_compatible(number_stored_rows(df, row_number_col))
        write_csv(numbered_df, path, {row_number_col: ""})
        return read_csv(
            tables.spark, path, dict(numbered_df.dtypes), {row_number_col: ""}
        )

    return dict(
        zip(names, run_concurrently(tables.spark, export_table, names), strict=True)
    )


def _to_csv_compatible(df: DataFrame) -> DataFrame:
    """Serialize the types that CSV does not support: binary as hexadecimal, and nested types as JSON."""
    serializers = {
        "binary": F.hex,
        "array": F.to_json,
        "map": F.to_json,
        "struct": F.to_json,
    }
    fields = [field for field in df.schema if field.dataType.typeName() in serializers]
    return df.withColumns(
        {
            field.name: serializers[field.dataType.typeName()](
                quote_identifier(field.name)
            )
            for field in fields
        }
    )


def _count_column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    def normalize_nulls(df: DataFrame) -> DataFrame:
        string_cols = {
            name: F.col(quote_identifier(name))
            for name, data_type in df.dtypes
            if data_type == "string"
        }
        return df.withColumns(
            {
                name: F.when(~col.isin("", NULL_TEXT), col)
                for name, col in string_cols.items()
            }
        )

    counts = column_counts({name: normalize_nulls(df) for name, df in tables.items()})
    return counts.withColumnRenamed("null_count", "missing_count")


def capped_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    ctr_position_cap: int = 1_000_000,
    category_position_cap: int = 1_000,
) -> DataFrame:
    """Limit two extracts to their earliest impressions, for tools with row limits. A cap of -1 keeps all rows."""
    tables = Tables(spark, data_dir)
    columns = ["impression_id", "hist_ctr", "is_click", "position"]
    sources = {
        "ctr_position": (tables["impressions"], ctr_position_cap),
        "category_position": (categorised_clicks(tables), category_position_cap),
    }
    capped_dfs = {
        name: limit_by_key(df.select(*columns), "impression_id", cap)
        for name, (df, cap) in sources.items()
    }
    return union_with_source(capped_dfs, "extract_name")


def merge_extracts_on_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contextual clicks (``_x``) to the click totals per ad and position (``_y``) on ``ad_id``."""
    columns = [
        "impression_id",
        "ad_id",
        "category_id",
        "is_click",
        "position",
        "parent_category_id",
    ]
    clicks = materialize(categorised_clicks(Tables(spark, data_dir)).select(*columns))
    position_totals = clicks.groupBy("ad_id", "parent_category_id", "position").agg(
        F.sum("is_click").alias("is_click")
    )
    return merge_with_suffixes(clicks, position_totals, "ad_id")
