"""CSV I/O for reporting tools: UTF-8, comma-separated, with a header in every file and null written as NA."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.tables import to_ddl
from clicklens.storage import claim_output_path

NULL_TEXT = "NA"

# Maps extract column names to the CSV headers that the reports expect.
EXTRACT_HEADERS = {
    "row_no": "",
    "ad_id": "AdID",
    "browser_id": "UserAgentFamilyID",
    "category_id": "CategoryID",
    "device_id": "UserDeviceID",
    "hist_ctr": "HistCTR",
    "is_click": "IsClick",
    "is_logged_on": "IsUserLoggedOn",
    "os_id": "UserAgentOSID",
    "parent_category_id": "ParentCategoryID",
    "position": "Position",
    "region_id": "RegionID",
    "search_id": "SearchID",
    "user_id": "UserID",
    "view_date": "ViewDate",
    "view_year": "Years",
    "view_month": "Month",
    "view_day": "DayOfMonth",
    "view_hour": "Hour",
}

PREDICTION_COLUMNS = {"test_id": "bigint", "score": "double"}
PREDICTION_HEADERS = {"test_id": "ID", "score": "IsClick"}

# Multiline CSV files are not splittable on read, so cap the number of rows per file.
MAX_ROWS_PER_FILE = 5_000_000

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Write a CSV directory, overwriting a previous run's output. Columns not in ``headers`` keep their names."""
    claim_output_path(df.sparkSession, path)
    renamed_df = df.toDF(*(headers.get(name, name) for name in df.columns))
    writer = renamed_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    headers: Mapping[str, str],
) -> DataFrame:
    """Read :func:`write_csv` output with an explicit schema, failing on a mismatched header or malformed value.

    The literal string NA is read as null.
    """
    schema = to_ddl(
        {headers.get(name, name): data_type for name, data_type in columns.items()}
    )
    # If unset, charToEscapeQuoteEscaping is NUL, so the parser would drop NULs from values that also contain a quote.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        enforceSchema=False,
        mode="FAILFAST",
        charToEscapeQuoteEscaping='"',
    )
    return reader.csv(path, schema, multiLine="string" in columns.values()).toDF(
        *columns
    )


def as_predictions(scored: DataFrame) -> DataFrame:
    """Select ``test_id`` and ``score``, renamed to the prediction file's headers."""
    return scored.select(
        *(F.col(name).alias(header) for name, header in PREDICTION_HEADERS.items())
    )


def write_predictions(scored: DataFrame, path: str) -> DataFrame:
    """Write ``test_id`` and ``score`` as ``ID,IsClick``, without quotes or row numbers, and read the output back."""
    write_csv(as_predictions(scored), path, {})
    return read_predictions(scored.sparkSession, path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions directory into the columns ``test_id`` and ``score``."""
    return read_csv(spark, path, PREDICTION_COLUMNS, PREDICTION_HEADERS)
