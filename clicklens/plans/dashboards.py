"""Build the click explorer and audience dashboard datasets directly from the logs.

The hourly sheets weight each click by its user's visits: a click counts once per visit, in the hour of that visit. They
show when users who click are active. For clicks by the hour of the click, see ``click_rate_by_region_hour``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.clicks import is_contextual_impression, sum_columns
from clicklens.functions.members import AllowedValues, is_allowed_value, matches_filters
from clicklens.functions.numbers import total
from clicklens.functions.times import parse_time
from clicklens.operators.charts import (
    get_filter_options,
    with_reference_lines,
    with_mean,
    with_stack_bounds,
)
from clicklens.operators.clustering import fit_kmeans_auto_k
from clicklens.operators.forecast import DAYS_PER_WEEK, forecast_daily
from clicklens.operators.joins import union_all
from clicklens.operators.profiling import union_with_source
from clicklens.plans.inputs import (
    all_clicks,
    categorised_ads,
    categorised_searches,
    count_impressions_by,
)
from clicklens.sources.tables import Tables
from clicklens.storage import materialize

# Default category and parent category filters for the reports.
DEFAULT_CATEGORY = 500001
DEFAULT_PARENT_CATEGORY = 5

SHEET_COLUMNS = ("view_hour", "parent_category_id", "position")
SHEET_DIMENSIONS = {
    "hour_parent": ("view_hour", "parent_category_id"),
    "hour": ("view_hour",),
    "position": ("position",),
}


def explore_clicks(
    clicks: DataFrame, category: int | None, position: int | None
) -> DataFrame:
    """Sum ``clicks`` by category and position, add the mean of all totals, then apply the optional filters."""
    totals = clicks.groupBy("category_id", "position").agg(
        total("clicks").alias("clicks")
    )
    filters = {
        name: [value]
        for name, value in (("category_id", category), ("position", position))
        if value is not None
    }
    return with_mean(materialize(totals) if filters else totals, "clicks").where(
        matches_filters(filters)
    )


def aggregate_dashboard_sheets(
    df: DataFrame, click_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate all sheets in one pass. ``click_exprs[sheet]`` is a row's clicks for a sheet, or null to exclude it."""
    sheet_structs = [
        F.struct(
            F.lit(sheet).alias("sheet"),
            *(
                F.when(F.lit(name in dimensions), F.col(name)).alias(name)
                for name in SHEET_COLUMNS
            ),
            click_exprs[sheet].alias("clicks"),
        )
        for sheet, dimensions in SHEET_DIMENSIONS.items()
    ]
    exploded_df = df.select(F.inline(F.array(*sheet_structs))).where(
        F.col("clicks").isNotNull()
    )
    return exploded_df.groupBy("sheet", *SHEET_COLUMNS).agg(*sum_columns("clicks"))


def _clicks_per_ad_and_position(tables: Tables) -> DataFrame:
    counts = count_impressions_by(
        all_clicks(tables).where(is_contextual_impression()), "ad_id", "position"
    )
    return counts.join(categorised_ads(tables), "ad_id")


def _count_by_visit_hour(
    tables: Tables, clicks: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count same-user click-visit pairs by visit hour, multiplying pre-aggregated counts to avoid a row-level join."""
    view_hour = F.hour(parse_time(F.col("view_date"))).alias("view_hour")
    visits = (
        tables["visits"].groupBy("user_id", view_hour).agg(F.count("*").alias("visits"))
    )
    return (
        clicks.groupBy("user_id", *by)
        .agg(*sum_columns("clicks"))
        .join(visits, "user_id")
        .groupBy("view_hour", *by)
        .agg(F.sum(F.col("clicks") * F.col("visits")).alias("clicks"))
    )


def _count_by_valid_hour(
    tables: Tables,
    by: Sequence[str],
    filters: Mapping[str, AllowedValues],
    ads: DataFrame | None,
    devices: AllowedValues = None,
) -> DataFrame:
    """Count clicks by non-null visit hour, restricted to ``ads`` if provided.

    ``by`` may include ``on_device``, which flags users whose device is in ``devices``.
    """
    clicked_impressions = (
        all_clicks(tables)
        if ads is None
        else all_clicks(tables).join(ads, "ad_id", "left_semi")
    )
    clicks = (
        count_impressions_by(clicked_impressions, "search_id")
        .join(categorised_searches(tables), "search_id")
        .groupBy("user_id", "parent_category_id")
        .agg(*sum_columns("clicks"))
        .join(tables["users"], "user_id")
        .where(matches_filters(filters))
        .withColumn("on_device", is_allowed_value(F.col("device_id"), devices))
    )
    # Materialize the small aggregate to block predicate pushdown, which would parse every date again at the scan.
    return materialize(_count_by_visit_hour(tables, clicks, by)).where(
        F.col("view_hour").isNotNull()
    )


def _get_ads_in_parent_categories(tables: Tables, parents: AllowedValues) -> DataFrame:
    return categorised_ads(tables).where(
        is_allowed_value(F.col("parent_category_id"), parents)
    )


def _count_filtered_hourly_clicks(
    tables: Tables,
    by: Sequence[str],
    filters: Mapping[str, AllowedValues],
    ad_parents: AllowedValues,
) -> DataFrame:
    """Count filtered clicks by visit hour, including unknown ads and ad categories unless ``ad_parents`` is set."""
    return _count_by_valid_hour(
        tables,
        by,
        filters,
        (
            None
            if ad_parents is None
            else _get_ads_in_parent_categories(tables, ad_parents)
        ),
    )


def click_explorer(
    spark: SparkSession,
    data_dir: str,
    *,
    category: int | None = None,
    position: int | None = None,
) -> DataFrame:
    """Return contextual clicks by ad category and position, with their mean computed before filtering."""
    return explore_clicks(
        _clicks_per_ad_and_position(Tables(spark, data_dir)), category, position
    )


def filter_choices(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: AllowedValues = (DEFAULT_CATEGORY,),
    parents: AllowedValues = (DEFAULT_PARENT_CATEGORY,),
    positions: AllowedValues = None,
) -> DataFrame:
    """List the options for the category, parent and position filters, each constrained by the other two."""
    filters = {
        "category_id": categories,
        "parent_category_id": parents,
        "position": positions,
    }
    return get_filter_options(
        _clicks_per_ad_and_position(Tables(spark, data_dir)), filters
    )


def audience_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    browsers: AllowedValues = (1, 2, None),
    operating_systems: AllowedValues = None,
    search_parents: AllowedValues = None,
    ad_parents: AllowedValues = None,
    devices: AllowedValues = (1,),
    ad_categories: AllowedValues = (DEFAULT_CATEGORY,),
) -> DataFrame:
    """Build the 'hour_parent', 'hour' and 'position' dashboard sheets, adding the hourly mean to 'hour'.

    ``devices`` filters only 'hour_parent' and ``ad_categories`` only 'position'; the other filters apply to all three.
    'position' counts each contextual click once, regardless of the user's visit count.
    """
    tables = Tables(spark, data_dir)
    ads = _get_ads_in_parent_categories(tables, ad_parents)
    searches = categorised_searches(tables).where(
        is_allowed_value(F.col("parent_category_id"), search_parents)
    )
    users = tables["users"].where(
        matches_filters({"browser_id": browsers, "os_id": operating_systems})
    )
    clicks = materialize(
        all_clicks(tables)
        .join(
            searches.select("search_id", "user_id", "parent_category_id"), "search_id"
        )
        .join(users, "user_id")
        .join(ads.select("ad_id", "category_id"), "ad_id")
        .groupBy(
            "user_id",
            "parent_category_id",
            "position",
            is_allowed_value(F.col("device_id"), devices).alias("on_device"),
            (
                is_contextual_impression()
                & is_allowed_value(F.col("category_id"), ad_categories)
            ).alias("on_position_sheet"),
        )
        .agg(F.count("*").alias("clicks"))
    )
    pair_counts = _count_by_visit_hour(
        tables, clicks, ["parent_category_id", "on_device"]
    ).withColumnRenamed("clicks", "pairs")
    click_exprs = {
        "hour_parent": F.when(F.col("on_device"), F.col("pairs")),
        "hour": F.col("pairs"),
        "position": F.col("clicks"),
    }
    sheets = aggregate_dashboard_sheets(
        union_all([pair_counts, clicks.where("on_position_sheet")]), click_exprs
    )
    hourly_mean = F.avg(F.when(F.col("view_hour").isNotNull(), F.col("clicks")))
    all_hours_window = Window.partitionBy("sheet", "parent_category_id", "position")
    return sheets.withColumn(
        "avg_clicks",
        F.when(F.col("sheet") == "hour", hourly_mean.over(all_hours_window)),
    )


def hourly_reference_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    browsers: AllowedValues = None,
    operating_systems: AllowedValues = None,
    search_parents: AllowedValues = None,
    ad_parents: AllowedValues = None,
) -> DataFrame:
    """Sum clicks by visit hour and add reference lines: mean, min, max, and 60% and 80% of the mean."""
    filters = {
        "browser_id": browsers,
        "os_id": operating_systems,
        "parent_category_id": search_parents,
    }
    return with_reference_lines(
        _count_filtered_hourly_clicks(Tables(spark, data_dir), [], filters, ad_parents),
        "clicks",
    )


def hourly_click_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    browsers: AllowedValues = None,
    operating_systems: AllowedValues = None,
    search_parents: AllowedValues = None,
    ad_parents: AllowedValues = None,
) -> DataFrame:
    """Cluster the visit hours of :func:`hourly_reference_lines` from fewest to most clicks, selecting k automatically."""
    filters = {
        "browser_id": browsers,
        "os_id": operating_systems,
        "parent_category_id": search_parents,
    }
    hourly_clicks = _count_filtered_hourly_clicks(
        Tables(spark, data_dir), [], filters, ad_parents
    )
    return fit_kmeans_auto_k(hourly_clicks, ["clicks"]).label(hourly_clicks)


def hourly_category_stack(
    spark: SparkSession,
    data_dir: str,
    *,
    browsers: AllowedValues = None,
    operating_systems: AllowedValues = None,
    search_parents: AllowedValues = None,
    ad_parents: AllowedValues = None,
    devices: AllowedValues = None,
) -> DataFrame:
    """Sum clicks by visit hour and search parent category, with lower and upper bounds for a stacked chart."""
    filters = {
        "browser_id": browsers,
        "os_id": operating_systems,
        "parent_category_id": search_parents,
    }
    filters |= {"device_id": devices}
    layers = _count_filtered_hourly_clicks(
        Tables(spark, data_dir), ["parent_category_id"], filters, ad_parents
    )
    return with_stack_bounds(
        layers, "clicks", axis="view_hour", layer="parent_category_id"
    )


def filtered_hourly_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    browsers: AllowedValues = (1, 2, None),
    operating_systems: AllowedValues = None,
    search_parents: AllowedValues = None,
    ad_parents: AllowedValues = (DEFAULT_PARENT_CATEGORY, 7),
    devices: AllowedValues = None,
) -> DataFrame:
    """Build both hourly sheets in one pass, joining each stack layer to its hour's total, reference lines and cluster.

    Only clicks on ads with a known category are counted. ``devices`` applies only to the layer counts, so a layer may
    have 0 clicks; the other filters apply to both sheets.
    """
    tables = Tables(spark, data_dir)
    filters = {
        "browser_id": browsers,
        "os_id": operating_systems,
        "parent_category_id": search_parents,
    }
    pair_counts = _count_by_valid_hour(
        tables,
        ["parent_category_id", "on_device"],
        filters,
        _get_ads_in_parent_categories(tables, ad_parents),
        devices,
    )
    device_clicks = total(F.when(F.col("on_device"), F.col("clicks"))).alias("clicks")
    layers = pair_counts.groupBy("view_hour", "parent_category_id").agg(device_clicks)
    hourly_clicks = pair_counts.groupBy("view_hour").agg(*sum_columns("clicks"))
    hourly_stats = fit_kmeans_auto_k(hourly_clicks, ["clicks"]).label(
        with_reference_lines(hourly_clicks, "clicks")
    )
    stacked_df = with_stack_bounds(
        layers, "clicks", axis="view_hour", layer="parent_category_id"
    )
    return stacked_df.join(
        hourly_stats.withColumnRenamed("clicks", "hour_clicks"), "view_hour"
    ).drop("lower_edge", "centre")


def forecast_daily_clicks(
    spark: SparkSession, data_dir: str, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return daily clicks by search parent category ('Actual') and a ``horizon``-day forecast ('Estimate')."""
    tables = Tables(spark, data_dir)
    daily_clicks = materialize(
        count_impressions_by(all_clicks(tables), "search_id")
        .join(
            categorised_searches(tables).dropna(
                subset=["search_ts", "parent_category_id"]
            ),
            "search_id",
        )
        .groupBy(
            "parent_category_id", F.col("search_ts").cast("date").alias("click_date")
        )
        .agg(*sum_columns("clicks"))
    )
    estimates = forecast_daily(
        daily_clicks, "parent_category_id", "click_date", "clicks", horizon=horizon
    )
    combined_df = union_with_source(
        {"Actual": daily_clicks, "Estimate": estimates}, "indicator"
    )
    return combined_df.select(
        "parent_category_id", "click_date", "indicator", "clicks", "estimate"
    )
