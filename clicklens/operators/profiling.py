"""Table profiling: previews, column statistics and referential integrity checks."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import total
from clicklens.functions.times import format_time
from clicklens.operators.joins import union_all
from clicklens.sources.tables import quote_identifier
from clicklens.storage import create_small_dataframe

PREVIEW_ROWS = 6
NULL_DISPLAY_TEXT = "NA"


def union_with_source(dfs: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(source).alias(source_col), "*") for source, df in dfs.items()
    )


def preview(rows: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns from left to right with nulls last."""
    return rows.orderBy(
        *(F.asc_nulls_last(quote_identifier(name)) for name in rows.columns)
    ).limit(num_rows)


def count_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each non-null value of a column."""
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its name, ordinal, data type, row count, null count and preview values."""
    column_names, rows = rows.columns, rows.toDF(
        *(f"c{index}" for index in range(len(rows.columns)))
    )
    sort_keys = [
        expr for name in rows.columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    formatted_row = F.array(
        *(_as_text(F.col(name), data_type) for name, data_type in rows.dtypes)
    ).alias("_shown")
    preview_rows = preview(rows).agg(
        F.sort_array(F.collect_list(F.struct(*sort_keys, formatted_row)))["_shown"]
    )
    first_values = F.array_join(
        F.transform("first_values", lambda row: F.get(row, F.col("ordinal") - 1)), ", "
    )
    column_stats = [
        F.struct(
            F.lit(column_names[ordinal - 1]).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    return (
        rows.agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .withColumn("first_values", preview_rows.scalar())
        .withColumn("first_values", first_values)
    )


def column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and character counts for every column of the given tables.

    All tables are unpivoted into a single aggregation, so the grouping key stays narrow regardless of column count.
    """
    cells = union_with_source(
        dict(enumerate(map(_unpivot_cells, tables.values()))), "table_no"
    )
    column_keys = ["table_no", "ordinal"]
    is_null = reduce(
        and_,
        (
            F.isnull(value_col)
            for value_col in cells.columns
            if value_col not in column_keys
        ),
    )
    counts = (
        cells.groupBy(*cells.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*column_keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(is_null, F.col("copies"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(F.length("string") * F.col("copies")).alias("text_chars"),
        )
    )
    metadata = [
        (table_no, table_name, ordinal, column_name)
        for table_no, (table_name, df) in enumerate(tables.items())
        for ordinal, column_name in enumerate(df.columns, start=1)
    ]
    return (
        create_small_dataframe(
            cells.sparkSession,
            metadata,
            "table_no int, table_name string, ordinal int, column_name string",
        )
        .join(counts, column_keys, "left")
        .select(
            "table_name",
            "column_name",
            "ordinal",
            "row_count",
            "null_count",
            "distinct_count",
            "text_chars",
        )
        .fillna(0)
    )


def _unpivot_cells(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column ``ordinal`` and its value in a column named after its data type."""
    dtypes = sorted({"string", *dict(rows.dtypes).values()})
    stack_rows = [
        f"{ordinal}, "
        + ", ".join(
            quote_identifier(name) if dtype == col_type else f"cast(NULL AS {dtype})"
            for dtype in dtypes
        )
        for ordinal, (name, col_type) in enumerate(rows.dtypes, start=1)
    ]
    return rows.selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})").toDF(
        "ordinal", *dtypes
    )


def count_orphans(rows: DataFrame, key: str, target: DataFrame) -> DataFrame:
    """Return one row breaking down ``row_count`` by whether ``key`` is null, missing from ``target`` or matched."""
    key_counts = rows.groupBy(key).agg(F.count("*").alias("uses"))
    joined = key_counts.join(
        target.select(key, F.lit(True).alias("is_found")), key, "left"
    )
    is_orphan = F.col(key).isNotNull() & F.col("is_found").isNull()
    return joined.agg(
        total("uses").alias("row_count"),
        total(F.when(F.col(key).isNull(), F.col("uses"))).alias("null_rows"),
        total(F.when(is_orphan, F.col("uses"))).alias("orphan_rows"),
        total(F.when(F.col("is_found"), F.col("uses"))).alias("matched_rows"),
        F.count_if(is_orphan).alias("orphan_ids"),
    )


def _as_text(value: Column, data_type: str) -> Column:
    if data_type == "double":
        text = F.format_string("%.6f", value)
    elif data_type == "timestamp_ntz":
        text = format_time(value)
    else:
        text = value.cast("string")
    return F.when(value.isNull(), NULL_DISPLAY_TEXT).otherwise(text)
