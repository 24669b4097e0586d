"""Short-term forecasting for many daily time series at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.numbers import total

DAYS_PER_WEEK = 7


def forecast_daily(
    daily_df: DataFrame,
    series_col: str,
    date_col: str,
    value_col: str,
    *,
    horizon: int = DAYS_PER_WEEK,
    weeks: int = 2,
    decay: float = 0.5
) -> DataFrame:
    """Forecast an ``estimate`` per series for the ``horizon`` days after the latest date across all series.

    Uses exponential smoothing per weekday over the last ``weeks`` full weeks, weighting each week by ``decay``
    relative to the following one. A series starts on its first date, and missing days after that count as 0. A series
    with less than a week of history is forecast at its daily mean. ``daily_df`` must have one row per series and date.
    """
    if horizon < 1 or weeks < 1 or not 0 < decay < 1:
        raise ValueError(
            "horizon and weeks must be at least 1, and decay must lie strictly between 0 and 1"
        )
    history_df = (
        daily_df.withColumn("last_date", daily_df.agg(F.max(date_col)).scalar())
        .withColumn("age", F.datediff("last_date", date_col))
        .withColumn("days", F.max("age").over(Window.partitionBy(series_col)) + 1)
    )
    weeks_ago = F.floor(F.col("age") / DAYS_PER_WEEK)
    full_weeks = F.least(F.floor(F.col("days") / DAYS_PER_WEEK), F.lit(weeks))
    weight = F.pow(decay, weeks_ago) * (1 - decay) / (1 - F.pow(decay, full_weeks))
    weekday_levels = [
        total(
            F.when(full_weeks == 0, F.col(value_col) / F.col("days")).when(
                (weeks_ago < full_weeks)
                & ((F.col("age") + days_ahead) % DAYS_PER_WEEK == 0),
                F.col(value_col) * weight,
            )
        )
        for days_ahead in range(DAYS_PER_WEEK)
    ]
    return (
        history_df.groupBy(series_col)
        .agg(
            F.max("last_date").alias("last_date"),
            F.array(*weekday_levels).alias("levels"),
        )
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            series_col,
            F.date_add("last_date", F.col("days_ahead")).alias(date_col),
            F.get("levels", F.col("days_ahead") % DAYS_PER_WEEK).alias("estimate"),
        )
    )
