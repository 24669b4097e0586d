"""Input DataFrames shared by several jobs.

Jobs that only need counts pre-aggregate impressions per ad or per search before joining. This avoids join skew by
reducing each hot key to a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.clicks import (
    click_count_aggs,
    is_contextual_impression,
    is_clicked,
    is_labelled,
)
from clicklens.functions.numbers import is_finite
from clicklens.sources.tables import Tables


def contextual_impressions(tables: Tables) -> DataFrame:
    """Return labelled and unlabelled impressions in contextual slots."""
    return tables["impressions"].where(is_contextual_impression())


def labelled_impressions(tables: Tables) -> DataFrame:
    """Return contextual impressions that have a click label."""
    return contextual_impressions(tables).where(is_labelled())


def impressions_with_ctr(tables: Tables) -> DataFrame:
    """Return labelled contextual impressions with a finite historical CTR."""
    return labelled_impressions(tables).where(is_finite(F.col("hist_ctr")))


def all_clicks(tables: Tables) -> DataFrame:
    """Return clicked impressions in slots of any type."""
    return tables["impressions"].where(is_clicked())


def categorised_ads(tables: Tables) -> DataFrame:
    """Return ``ad_id``, ``category_id`` and ``parent_category_id`` for ads with a match in ``categories``."""
    return (
        tables["ads"]
        .select("ad_id", "category_id")
        .join(tables["categories"], "category_id")
    )


def categorised_searches(tables: Tables) -> DataFrame:
    """Inner join searches to ``categories`` to add ``parent_category_id``."""
    return tables["searches"].join(tables["categories"], "category_id")


def categorised_clicks(tables: Tables) -> DataFrame:
    """Inner join clicked contextual impressions to their ad's category and parent category."""
    return (
        all_clicks(tables)
        .where(is_contextual_impression())
        .join(categorised_ads(tables), "ad_id")
    )


def count_impressions_by(impressions: DataFrame, *keys: str) -> DataFrame:
    """Count impressions (``shown``) and ``clicks``, grouped by the given keys."""
    return impressions.groupBy(*keys).agg(*click_count_aggs())
