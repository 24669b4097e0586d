"""Parse and validate untrusted CSV files from external sources.

The files contain repeated headers, and lines may be empty, truncated or concatenated. Enclosing quotes are stripped,
and NA or an empty field is parsed as null. Fields in the two click files never contain commas, so their lines are split
on every comma and an unbalanced quote cannot consume adjacent fields. Other files are parsed according to RFC 4180.

The functions take the file as a DataFrame with columns ``line_id`` (increasing in file order) and ``line``.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_integer
from clicklens.sources.csv_files import EXTRACT_HEADERS, NULL_TEXT
from clicklens.sources.tables import Tables, to_ddl
from clicklens.storage import SharedPath

# Schemas of the two click files, in field order.
CATEGORY_FILE_SCHEMA = {
    "row_no": "bigint",
    "ad_id": "bigint",
    "category_id": "bigint",
    "is_click": "bigint",
    "position": "bigint",
    "parent_category_id": "bigint",
}
DEVICE_FILE_SCHEMA = {
    "row_no": "bigint",
    "user_id": "bigint",
    "parent_category_id": "bigint",
    "is_click": "bigint",
    "browser_id": "bigint",
    "device_id": "bigint",
    "os_id": "bigint",
    "view_date": "string",
    "view_year": "bigint",
    "view_month": "bigint",
    "view_day": "bigint",
    "view_hour": "bigint",
}

GOOD = "good"
HEADER = "header"
MALFORMED = "malformed"

# Ordered from narrowest to widest: each type can represent all values of the preceding types.
INFERRED_TYPES = ("bigint", "double", "string")

# Up to 18 digits cannot overflow a 64-bit integer.
_SIMPLE_INTEGER_FIELD = f'(?:[0-9]{{1,18}}+|"[0-9]{{1,18}}+"|{NULL_TEXT})'
_QUOTED_TEXT = '"(?:[^"]++|"")*+'
_STANDARD_FIELD = f'(?:{_QUOTED_TEXT}"|[^,"]*+)'


class Dialect(NamedTuple):
    """CSV parsing rules: how to split a line into raw fields (null if malformed) and how to parse each field."""

    raw_fields: Callable[[Column], Column]
    value: Callable[[Column], Column]


def _split_standard_fields(line: Column) -> Column:
    is_valid = line.rlike(rf"\A{_STANDARD_FIELD}(?:,{_STANDARD_FIELD})*+\z")
    return F.when(
        is_valid,
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_STANDARD_FIELD}),")
        ),
    )


SIMPLE_CSV = Dialect(lambda line: F.split(line, ","), lambda raw: _parse_field(raw))
STANDARD_CSV = Dialect(
    _split_standard_fields,
    lambda raw: F.replace(_parse_field(raw), F.lit('""'), F.lit('"')),
)


def read_delivered_lines(tables: Tables, name: str) -> DataFrame:
    """Read raw lines from ``<name>.csv`` (a text file or directory), falling back to the stored table."""
    path = SharedPath(tables.spark, tables.folder) / f"{name}.csv"
    if not path.exists():
        return tables[name]
    text_df = tables.spark.read.text(str(path))
    return text_df.select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def read_delivered_records(tables: Tables, name: str) -> DataFrame:
    """Like :func:`read_delivered_lines`, but keep each multiline record of a text file in a single ``line`` value."""
    lines = read_delivered_lines(tables, name)
    path = SharedPath(tables.spark, tables.folder) / f"{name}.csv"
    has_unclosed_quote = F.col("line").rlike(
        rf"\A(?:{_STANDARD_FIELD},)*+{_QUOTED_TEXT}\z"
    )
    if not path.exists() or lines.where(has_unclosed_quote).isEmpty():
        return lines
    # Multiline CSV is not splittable: finding record boundaries requires parsing from the start of the file.
    quote_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    reader = tables.spark.read.options(
        **quote_options, multiLine=True, columnNameOfCorruptRecord="malformed"
    )
    fields = reader.csv(str(path)).columns
    records = reader.csv(
        str(path), to_ddl(dict.fromkeys([*fields, "malformed"], "string"))
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    csv_line = F.to_csv(F.struct(*fields), quote_options | whitespace_options)
    return records.select(
        F.monotonically_increasing_id(), F.coalesce("malformed", csv_line)
    ).toDF(*lines.columns)


def parse_valid_rows(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse lines matching the schema into typed rows. Each ``bigint`` field must be null or a plain 64-bit integer."""
    return _parse_typed_rows(lines.where(_is_valid_line(schema)), schema)


def with_line_status(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add a ``status`` column that classifies every line, including nulls, as 'good', 'header' or 'malformed'."""
    is_header = _matches_field_patterns(
        _optionally_quoted(re.escape(EXTRACT_HEADERS.get(name, name)))
        for name in schema
    )
    return lines.withColumn(
        "status",
        F.when(_is_valid_line(schema), GOOD)
        .when(is_header, HEADER)
        .otherwise(MALFORMED),
    )


def infer_columns(lines: DataFrame, dialect: Dialect = SIMPLE_CSV) -> DataFrame:
    """Return ``ordinal``, ``column_name``, ``inferred_type``, ``data_rows`` and ``null_count`` for each header field.

    The header is the first non-empty line; an unnamed column is named ``F<ordinal>``. Type inference uses all data
    rows without sampling, and a column with no values defaults to string.
    """
    header = _find_header(lines)
    fields_df = lines.where(_matches_header_width(header, dialect)).select(
        (F.col("line") != header).alias("is_data"),
        F.posexplode(_split_raw_fields(dialect)).alias("index", "raw"),
    )
    value = dialect.value(F.col("raw"))
    type_index = (
        F.when(~F.col("is_data") | F.col("value").isNull(), None)
        .when(parse_integer(F.col("value")).isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(
            F.col("value").rlike(rf"\A{DECIMAL_PATTERN}\z"),
            INFERRED_TYPES.index("double"),
        )
        .otherwise(INFERRED_TYPES.index("string"))
    )
    stats_df = (
        fields_df.withColumn("value", value)
        .groupBy((F.col("index") + 1).alias("ordinal"))
        .agg(
            F.coalesce(
                F.get(F.lit(list(INFERRED_TYPES)), F.max(type_index)), F.lit("string")
            ).alias("inferred_type"),
            F.count_if("is_data").alias("data_rows"),
            F.count_if(F.col("is_data") & F.col("value").isNull()).alias("null_count"),
        )
    )
    header_name = dialect.value(F.get(dialect.raw_fields(header), F.col("ordinal") - 1))
    name = F.coalesce(header_name, F.concat(F.lit("F"), "ordinal"))
    return stats_df.select(
        "ordinal", name.alias("column_name"), "inferred_type", "data_rows", "null_count"
    )


def parse_with_inferred_schema(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse standard CSV using the column names and types from :func:`infer_columns`.

    Returns the parsed rows and the malformed lines. Header lines are excluded from both.
    """
    columns = sorted(infer_columns(lines, STANDARD_CSV).collect())
    schema = {column.column_name: column.inferred_type for column in columns}
    if len(schema) < len(columns):
        raise ValueError("The header names a column twice")
    header = _find_header(lines)
    is_valid = F.coalesce(_matches_header_width(header, STANDARD_CSV), F.lit(False))
    return _parse_typed_rows(
        lines.where(is_valid & (F.col("line") != header)), schema, STANDARD_CSV
    ), lines.where(~is_valid)


def _find_header(lines: DataFrame) -> Column:
    first_row = (
        lines.where(F.col("line") != "").orderBy("line_id").select("line").first()
    )
    return F.lit(first_row.line if first_row else None).cast("string")


def _matches_header_width(header: Column, dialect: Dialect) -> Column:
    return F.array_size(_split_raw_fields(dialect)) == F.array_size(
        dialect.raw_fields(header)
    )


def _split_raw_fields(dialect: Dialect = SIMPLE_CSV) -> Column:
    return dialect.raw_fields(F.col("line"))


def _parse_field(raw: Column) -> Column:
    is_quoted = raw.startswith('"') & raw.endswith('"') & (raw != '"')
    is_null = raw.isin("", '""', NULL_TEXT, f'"{NULL_TEXT}"')
    return (
        F.when(is_null, None)
        .when(is_quoted, F.substring(raw, 2, F.length(raw) - 2))
        .otherwise(raw)
    )


def _parse_typed_rows(
    lines: DataFrame, schema: Mapping[str, str], dialect: Dialect = SIMPLE_CSV
) -> DataFrame:
    return lines.select(_split_raw_fields(dialect).alias("raw")).select(
        *(
            dialect.value(F.get("raw", index)).try_cast(schema[name]).alias(name)
            for index, name in enumerate(schema)
        )
    )


def _optionally_quoted(pattern: str) -> str:
    return f'(?:"{pattern}"|{pattern})'


def _matches_field_patterns(field_patterns: Iterable[str]) -> Column:
    return F.col("line").rlike(rf"\A{','.join(field_patterns)}\z")


def _is_valid_line(schema: Mapping[str, str]) -> Column:
    """Validate a line with a fast-path regex for common cases, falling back to a full format and range check."""

    def integers_match(pattern: str) -> Column:
        return _matches_field_patterns(
            pattern if data_type == "bigint" else "[^,]*+"
            for data_type in schema.values()
        )

    int_fields = [
        F.get(_split_raw_fields(), index)
        for index, data_type in enumerate(schema.values())
        if data_type == "bigint"
    ]
    range_checks = (
        ~raw.rlike("[0-9]") | F.btrim(raw, F.lit('"')).try_cast("bigint").isNotNull()
        for raw in int_fields
    )
    full_pattern = _optionally_quoted(f"(?:{INTEGER_PATTERN}|{NULL_TEXT})?")
    return integers_match(_SIMPLE_INTEGER_FIELD) | reduce(
        and_, range_checks, integers_match(full_pattern)
    )
