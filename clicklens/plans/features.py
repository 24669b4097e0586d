"""Feature engineering. Training and scoring share the same transformations to avoid training-serving skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import is_clicked, is_contextual_ad, is_labelled
from clicklens.functions.members import all_not_null
from clicklens.functions.numbers import (
    fill_missing,
    finite_or_null,
    parse_decimal,
    total,
)
from clicklens.functions.times import parse_time
from clicklens.operators.drift import compute_distribution_distances
from clicklens.operators.encoding import (
    Features,
    compare_levels,
    build_sparse_design_matrix,
)
from clicklens.operators.joins import prefer_hash_joins, join_summary, union_all
from clicklens.operators.profiling import union_with_source
from clicklens.operators.timelines import count_earlier_events
from clicklens.plans.inputs import impressions_with_ctr
from clicklens.sources.tables import Tables
from clicklens.storage import materialize, store

KEY, LABEL = "impression_id", "is_click"

# Features from the impression, its ad and its search, followed by the categorical subset.
CONTEXT_COLUMNS = (
    "position",
    "price",
    "hist_ctr",
    "ad_location_id",
    "ad_category_id",
    "search_category_id",
)
FACTOR_COLUMNS = ("position", "ad_location_id", "ad_category_id", "search_category_id")
ACTIVITY_COLUMNS = ("phone_count", "view_count")

BASELINE_FEATURES = Features(("hist_ctr", "position"))
EXTENDED_LOGISTIC_FEATURES = Features(
    ("hist_ctr", "price"), ("position", "search_category_id")
)
EXTENDED_FOREST_FEATURES = Features(
    ("hist_ctr", "price"), ("position", "ad_category_id", "search_category_id")
)
PERSONAL_FEATURES = Features(
    ("hist_ctr",),
    ("position", "ad_id", "user_id", "search_category_id", "search_location_id"),
)
TREE_FEATURES = (
    "position",
    "price",
    "hist_ctr",
    "ad_location_id",
    "search_category_id",
    *ACTIVITY_COLUMNS,
)

# Grouping keys for each historical click rate.
HISTORY_KEYS = {"ad": ("ad_id",), "user": ("user_id",), "pair": ("ad_id", "user_id")}


def baseline_rows(tables: Tables) -> DataFrame:
    """Return labelled impressions in contextual slots that have both baseline features."""
    return impressions_with_ctr(tables).where(F.col("position").isNotNull())


def training_rows(
    tables: Tables, columns: Sequence[str] = ("user_id", *CONTEXT_COLUMNS)
) -> DataFrame:
    """Return labelled impressions of contextual ads for known users, with unimputed context columns."""
    searches = tables["searches"].join(tables["users"], "user_id", "left_semi")
    return _with_context(
        tables, tables["impressions"].where(is_labelled()), searches
    ).select(KEY, LABEL, *columns)


def scoring_rows(
    tables: Tables, columns: Sequence[str] = ("user_id", *CONTEXT_COLUMNS)
) -> DataFrame:
    """Return unlabelled impressions of contextual ads for known and unknown users, with unimputed context columns."""
    return _with_context(
        tables, tables["scoring_impressions"], tables["searches"]
    ).select("test_id", *columns)


def _with_context(tables: Tables, shown: DataFrame, searches: DataFrame) -> DataFrame:
    ads = (
        tables["ads"]
        .where(is_contextual_ad())
        .select(
            "ad_id",
            parse_decimal(F.col("price")).alias("price"),
            F.col("location_id").alias("ad_location_id"),
            F.col("category_id").alias("ad_category_id"),
        )
    )
    searches = searches.selectExpr(
        "search_id",
        "user_id",
        "category_id AS search_category_id",
        "location_id AS search_location_id",
    )
    cleaned_df = shown.withColumn("hist_ctr", finite_or_null(F.col("hist_ctr")))
    return cleaned_df.join(ads, "ad_id").join(searches, "search_id")


def fill_missing_features(
    df: DataFrame, names: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Impute missing feature values with -1. Labels and ids are never imputed."""
    return df.withColumns({name: fill_missing(F.col(name)) for name in names})


def extended_rows(tables: Tables) -> DataFrame:
    """Return the extended models' imputed training rows, materialized because fitting reads them several times."""
    with prefer_hash_joins(tables["searches"]):
        return materialize(
            fill_missing_features(training_rows(tables)).select(
                KEY, LABEL, *EXTENDED_FOREST_FEATURES.names
            )
        )


def activity_counts(tables: Tables) -> DataFrame:
    """Compute ``view_count`` and ``phone_count`` per user in either log; null where the user is absent from a log."""
    has_user_id = F.col("user_id").isNotNull().cast("int")
    indicator_dfs = [
        tables["visits"].select("user_id", has_user_id.alias("view_count")),
        tables["phone_requests"].select("user_id", has_user_id.alias("phone_count")),
    ]
    return (
        union_all(indicator_dfs)
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in ("view_count", "phone_count")))
    )


def with_activity(tables: Tables, df: DataFrame) -> DataFrame:
    """Left join the user's activity counts.

    These are all-time counts that include events after the impression. Use :func:`prior_activity_features` for
    point-in-time counts without data leakage.
    """
    return join_summary(df, activity_counts(tables), ["user_id"], "left")


def activity_events(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return visits and phone requests, each with ``event_ts``, which is null if the date cannot be parsed."""
    return (
        tables["visits"].withColumn("event_ts", parse_time(F.col("view_date"))),
        tables["phone_requests"].withColumn(
            "event_ts", parse_time(F.col("request_date"))
        ),
    )


def has_all_tree_features() -> Column:
    """Check that all tree model features are non-null."""
    return all_not_null(TREE_FEATURES)


def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and phone requests per user. Rows with a null user form a separate group with a count of 0."""
    return activity_counts(Tables(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extended models' imputed features from labelled contextual impressions of known users."""
    return fill_missing_features(training_rows(Tables(spark, data_dir)))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extended models' imputed features from unlabelled contextual impressions, including unknown users."""
    return fill_missing_features(scoring_rows(Tables(spark, data_dir)))


def training_activity_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the tree models' unimputed training features, including user activity counts."""
    tables = Tables(spark, data_dir)
    target = Tables.for_output(spark, output_dir)
    training_df = with_activity(tables, training_rows(tables))
    features = training_df.select(
        KEY, LABEL, *TREE_FEATURES, has_all_tree_features().alias("is_complete")
    )
    return store(features, target.path("training_activity_features"))


def scoring_activity_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the tree models' unimputed scoring features, including user activity counts."""
    tables = Tables(spark, data_dir)
    target = Tables.for_output(spark, output_dir)
    features = with_activity(tables, scoring_rows(tables)).select(
        "test_id", *CONTEXT_COLUMNS, *ACTIVITY_COLUMNS
    )
    return store(features, target.path("scoring_activity_features"))


def prior_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's page views and phone requests strictly before each search; null if the user or time is null."""
    tables = Tables(spark, data_dir)
    visits, phone_requests = activity_events(tables)
    event_logs = {"prior_views": visits, "prior_phone_requests": phone_requests}
    return count_earlier_events(
        tables["searches"], "search_id", "search_ts", ["user_id"], event_logs
    )


def click_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time click rates per ad, user and ad-user pair for each impression of a contextual ad.

    Rates for both training and scoring rows use only labelled impressions from strictly earlier searches, which
    prevents target leakage. A rate is null if there is no history, and a null user has no history.
    """
    tables = Tables(spark, data_dir)
    id_cols = HISTORY_KEYS["pair"]
    sources = {
        "training": tables["impressions"]
        .where(is_labelled())
        .withColumnRenamed(KEY, "row_id"),
        "scoring": tables["scoring_impressions"].withColumnRenamed("test_id", "row_id"),
    }
    impressions = (
        union_with_source(sources, "source")
        .join(tables["ads"].where(is_contextual_ad()), "ad_id", "left_semi")
        .join(tables["searches"].where(F.col("search_ts").isNotNull()), "search_id")
        .select(
            "source", "row_id", *id_cols, LABEL, F.col("search_ts").alias("event_ts")
        )
    )
    # Compute all three scopes together. Ids outside a scope's grouping keys are set to 0 for all rows.
    scope_structs = [
        F.struct(
            F.lit(scope).alias("scope"),
            *(
                (F.col(name) if name in keys else F.lit(0)).alias(name)
                for name in id_cols
            ),
        )
        for scope, keys in HISTORY_KEYS.items()
    ]
    exploded_df = materialize(impressions).select(
        "source", "row_id", LABEL, "event_ts", F.inline(F.array(*scope_structs))
    )
    event_filters = {"shown": is_labelled(), "clicks": is_clicked()}
    probes = exploded_df.withColumn("probe", F.struct("source", "row_id"))
    prior_counts = count_earlier_events(
        probes, "probe", "event_ts", ["scope", *id_cols], event_filters
    )
    agg_exprs = []
    for scope in HISTORY_KEYS:
        impression_count = F.when(F.col("scope") == scope, F.col("shown"))
        click_rate = F.max(F.try_divide("clicks", impression_count))
        agg_exprs += [
            total(impression_count).alias(f"{scope}_shown"),
            click_rate.alias(f"{scope}_click_rate"),
        ]
    # A row's three counts come from different tasks, so partial aggregation before the shuffle would only widen rows.
    repartitioned_df = prior_counts.select(
        "probe.*", "scope", *event_filters
    ).repartition("source", "row_id")
    return repartitioned_df.groupBy("source", "row_id").agg(*agg_exprs)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring sets."""
    tables = Tables(spark, data_dir)
    features = Features.of(CONTEXT_COLUMNS, FACTOR_COLUMNS)
    return compute_distribution_distances(
        training_rows(tables), scoring_rows(tables), features
    )


def factor_levels(
    spark: SparkSession, data_dir: str, factors: Sequence[str] = FACTOR_COLUMNS
) -> DataFrame:
    """Index the levels of the categorical features, and report scoring values unseen in training."""
    return compare_levels(
        training_features(spark, data_dir), scoring_features(spark, data_dir), factors
    )


def design_matrix(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] | None = EXTENDED_LOGISTIC_FEATURES.names,
) -> DataFrame:
    """Build the training set's sparse design matrix for the given features; None selects all features."""
    training_df = training_features(spark, data_dir).drop("user_id")
    feature_set = (
        Features.of(features, FACTOR_COLUMNS)
        if features
        else Features.all_but(training_df, [KEY, LABEL], FACTOR_COLUMNS)
    )
    return build_sparse_design_matrix(
        materialize(training_df.select(KEY, *feature_set.names)), KEY, feature_set
    )
