"""Jobs for externally delivered CSV files: clicks by ad category, clicks by device and time, and ads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.members import (
    AllowedValues,
    is_allowed_value,
    filters_allow_nulls,
    matches_filters,
)
from clicklens.functions.numbers import total
from clicklens.functions.times import parse_time
from clicklens.operators.charts import unpivot_measures, get_filter_options
from clicklens.operators.clustering import fit_kmeans_auto_k
from clicklens.operators.joins import full_outer_join, join_summary, union_all
from clicklens.operators.profiling import union_with_source
from clicklens.plans.dashboards import (
    DEFAULT_CATEGORY,
    DEFAULT_PARENT_CATEGORY,
    aggregate_dashboard_sheets,
    explore_clicks,
)
from clicklens.session import run_concurrently
from clicklens.sources.delivered import (
    CATEGORY_FILE_SCHEMA,
    DEVICE_FILE_SCHEMA,
    MALFORMED,
    read_delivered_lines,
    read_delivered_records,
    parse_valid_rows,
    infer_columns,
    parse_with_inferred_schema,
    with_line_status,
)
from clicklens.sources.tables import Tables
from clicklens.storage import materialize, store

DELIVERY_SCHEMAS = {
    "category_click_lines": CATEGORY_FILE_SCHEMA,
    "device_click_lines": DEVICE_FILE_SCHEMA,
}

UNCLUSTERED = 0
MEASURE_ORDER = ("Ad Clicked", "Ad Position", "Number of Records")


def _read_category_rows(tables: Tables) -> DataFrame:
    return parse_valid_rows(
        read_delivered_lines(tables, "category_click_lines"), CATEGORY_FILE_SCHEMA
    )


def _read_device_rows(tables: Tables) -> DataFrame:
    return parse_valid_rows(
        read_delivered_lines(tables, "device_click_lines"), DEVICE_FILE_SCHEMA
    )


def _sum_clicks_by(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(total("is_click").alias("clicks"))


def infer_file_schema(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(DELIVERY_SCHEMAS)
) -> DataFrame:
    """Infer the column names and types of delivered files from a full scan."""
    tables = Tables(spark, data_dir)
    return union_with_source(
        {name: infer_columns(read_delivered_lines(tables, name)) for name in names},
        "table_name",
    )


def read_with_inferred_schema(
    spark: SparkSession,
    data_dir: str,
    name: str = "category_click_lines",
    output_dir: str | None = None,
) -> DataFrame:
    """Read a delivered CSV file, taking column names from the header and inferring types from the data.

    Quoted fields may contain commas, doubled quotes and line breaks. Lines with a stray quote or the wrong field count
    are written to the ``quarantined_lines`` table.
    """
    valid_df, malformed_df = parse_with_inferred_schema(
        read_delivered_records(Tables(spark, data_dir), name)
    )
    store(malformed_df, Tables.for_output(spark, output_dir).path("quarantined_lines"))
    return valid_df


def read_ad_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the quoted CSV ad export into ``exported_ads``, writing malformed lines to ``quarantined_lines``."""
    target = Tables.for_output(spark, output_dir)
    return store(
        read_with_inferred_schema(spark, data_dir, "ad_export_lines", target.folder),
        target.path("exported_ads"),
    )


def audit_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, header and malformed lines per delivered file to show how much data the reports exclude."""
    tables = Tables(spark, data_dir)
    statuses = {
        name: with_line_status(read_delivered_lines(tables, name), schema)
        for name, schema in DELIVERY_SCHEMAS.items()
    }
    return (
        union_with_source(statuses, "table_name")
        .groupBy("table_name", "status")
        .agg(F.count("*").alias("line_count"))
    )


def read_device_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the device file into the typed ``device_clicks`` table and return it.

    Malformed lines are written to the ``quarantined_lines`` table with their original text.
    """
    lines = read_delivered_lines(Tables(spark, data_dir), "device_click_lines")
    target = Tables.for_output(spark, output_dir)
    malformed_df = with_line_status(lines, DEVICE_FILE_SCHEMA).where(
        F.col("status") == MALFORMED
    )
    store(malformed_df.drop("status"), target.path("quarantined_lines"))
    parsed_df = parse_valid_rows(lines, DEVICE_FILE_SCHEMA).withColumn(
        "view_date", parse_time(F.col("view_date"))
    )
    return store(
        parsed_df.withColumnRenamed("view_date", "view_ts"),
        target.path("device_clicks"),
    )


def click_explorer_from_file(
    spark: SparkSession,
    data_dir: str,
    *,
    category: int | None = DEFAULT_CATEGORY,
    position: int | None = 1,
) -> DataFrame:
    """Return the delivered click total for a category and position, with the mean of all such totals.

    :func:`click_explorer_choices` lists the available filter values; None disables a filter.
    """
    clicks = _read_category_rows(Tables(spark, data_dir)).withColumnRenamed(
        "is_click", "clicks"
    )
    return explore_clicks(clicks, category, position)


def click_explorer_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the explorer's category and position filter options for the delivered click file, in display order."""
    return get_filter_options(
        _read_category_rows(Tables(spark, data_dir)),
        {"category_id": None, "position": None},
    )


def position_report_from_file(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: AllowedValues = (DEFAULT_CATEGORY,),
    parents: AllowedValues = (DEFAULT_PARENT_CATEGORY,),
) -> DataFrame:
    """Sum the delivered clicks by page position for the selected categories and parent categories."""
    condition = matches_filters(
        {"category_id": categories, "parent_category_id": parents}
    )
    return _sum_clicks_by(
        _read_category_rows(Tables(spark, data_dir)).where(condition), "position"
    )


def measures_long(
    spark: SparkSession, data_dir: str, order: Sequence[str] = MEASURE_ORDER
) -> DataFrame:
    """Aggregate the delivered click file by parent category and unpivot the measures, ranked by ``order``."""
    measures = {
        "Ad Clicked": total("is_click"),
        "Ad Position": total("position"),
        "Number of Records": F.count("*"),
    }
    return unpivot_measures(
        _read_category_rows(Tables(spark, data_dir)),
        ["parent_category_id"],
        measures,
        order,
    )


def cluster_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the device file's hours by total clicks, selecting k automatically. A null hour gets cluster 0."""
    hourly_clicks = materialize(
        _sum_clicks_by(_read_device_rows(Tables(spark, data_dir)), "view_hour")
    )
    model = fit_kmeans_auto_k(
        hourly_clicks, ["CASE WHEN view_hour IS NOT NULL THEN clicks END"]
    )
    return model.label(hourly_clicks).fillna(UNCLUSTERED, "cluster_id")


def join_files_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the device and category files on row number."""
    tables = Tables(spark, data_dir)
    device_df = _read_device_rows(tables).drop(
        "view_date", "view_year", "view_month", "view_day"
    )
    return full_outer_join(
        materialize(device_df), materialize(_read_category_rows(tables)), "row_no"
    )


def dashboard_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    browsers: AllowedValues = None,
    operating_systems: AllowedValues = None,
    search_parents: AllowedValues = None,
    ad_parents: AllowedValues = None,
    devices: AllowedValues = None,
    ad_categories: AllowedValues = None,
) -> DataFrame:
    """Build the three dashboard sheets from both files, using the join semantics of :func:`join_files_by_row`.

    The filters match ``audience_dashboard``: ``search_parents`` applies to the device file's parent category and
    ``ad_parents`` to the category file's. Row number is not a meaningful join key, so filtering one file selects
    arbitrary rows from the other; prefer ``audience_dashboard`` when the logs are available.

    Each sheet aggregates only one file, so rows are weighted by their match count to avoid a row-level join.
    """
    tables = Tables(spark, data_dir)
    device_filters = {
        "browser_id": browsers,
        "os_id": operating_systems,
        "parent_category_id": search_parents,
    }
    category_filters = {"parent_category_id": ad_parents}
    file_specs = [
        (
            _read_device_rows(tables),
            device_filters,
            ["view_hour", "parent_category_id", "device_id"],
        ),
        (_read_category_rows(tables), category_filters, ["position", "category_id"]),
    ]
    device_df, category_df = run_concurrently(
        spark, lambda spec: _parse_with_filter_flag(*spec), file_specs
    )
    weighted_df = union_all(
        [
            _weight_clicks_by_matches(
                device_df,
                category_df,
                category_filters,
                own="device_clicks",
                other="category_clicks",
            ),
            _weight_clicks_by_matches(
                category_df,
                device_df,
                device_filters,
                own="category_clicks",
                other="device_clicks",
            ),
        ]
    )
    click_exprs = {
        "hour_parent": F.when(
            is_allowed_value(F.col("device_id"), devices), F.col("device_clicks")
        ),
        "hour": F.col("device_clicks"),
        "position": F.when(
            is_allowed_value(F.col("category_id"), ad_categories),
            F.col("category_clicks"),
        ),
    }
    return aggregate_dashboard_sheets(weighted_df, click_exprs)


def _parse_with_filter_flag(
    df: DataFrame, filters: Mapping[str, AllowedValues], extra_columns: Sequence[str]
) -> DataFrame:
    """Materialize a file so it is parsed only once, flagging rows that match its shared filters in ``passes``."""
    return materialize(
        df.select(
            "row_no",
            "is_click",
            matches_filters(filters).alias("passes"),
            *extra_columns,
        )
    )


def _weight_clicks_by_matches(
    df: DataFrame,
    other_df: DataFrame,
    other_filters: Mapping[str, AllowedValues],
    own: str,
    other: str,
) -> DataFrame:
    """Return rows that pass both files' filters, with clicks multiplied by the filtered match count in column ``own``.

    Unmatched rows are treated as joined to nulls. If the other file's filters allow nulls, these rows are kept with 0
    in column ``other``, so that file's null group appears in the aggregation.
    """
    match_counts = other_df.groupBy("row_no").agg(
        F.count_if("passes").alias("partners")
    )
    weight = F.coalesce("partners", F.lit(int(filters_allow_nulls(other_filters))))
    joined_df = join_summary(
        df.where("passes"), match_counts, ["row_no"], "left"
    ).where(weight > 0)
    return joined_df.withColumns(
        {
            own: F.coalesce("is_click", F.lit(0)) * weight,
            other: F.when(F.isnull("partners"), 0),
        }
    )
