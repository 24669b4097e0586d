"""Schemas and readers for the stored tables of a classified-ads site."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicklens.storage import HIDDEN_PREFIXES, FileInfo, SharedPath, resolve_output_dir

# The first column is the primary key (unique and non-null), except in visits and phone_requests, which have none.
# All other columns are nullable, and foreign keys may reference rows that do not exist.
SOURCE_TABLES = {
    "impressions": {
        "impression_id": "bigint",
        "search_id": "bigint",
        "ad_id": "bigint",
        "position": "int",
        "object_type": "int",
        "hist_ctr": "double",
        "is_click": "int",
    },
    "scoring_impressions": {
        "test_id": "bigint",
        "search_id": "bigint",
        "ad_id": "bigint",
        "position": "int",
        "hist_ctr": "double",
    },
    "searches": {
        "search_id": "bigint",
        "user_id": "bigint",
        "search_ts": "timestamp_ntz",
        "location_id": "bigint",
        "category_id": "bigint",
        "is_logged_on": "int",
        "search_query": "string",
    },
    "ads": {
        "ad_id": "bigint",
        "category_id": "bigint",
        "location_id": "bigint",
        "price": "string",
        "is_context": "int",
        "title": "string",
        "params": "string",
    },
    "users": {
        "user_id": "bigint",
        "browser_id": "bigint",
        "os_id": "bigint",
        "device_id": "bigint",
    },
    "categories": {"category_id": "bigint", "parent_category_id": "bigint"},
    "locations": {"location_id": "bigint", "region_id": "bigint"},
    "visits": {"user_id": "bigint", "ad_id": "bigint", "view_date": "string"},
    "phone_requests": {
        "user_id": "bigint",
        "ad_id": "bigint",
        "request_date": "string",
    },
}

# Raw CSV files from external sources, stored with one row per line.
LINE_TABLES = {
    "category_click_lines": {"line_id": "bigint", "line": "string"},
    "device_click_lines": {"line_id": "bigint", "line": "string"},
    "ad_export_lines": {"line_id": "bigint", "line": "string"},
}

COLUMNS = SOURCE_TABLES | LINE_TABLES
SUFFIX = ".parquet"


class SchemaError(ValueError):
    """Raised when a declared table or column is missing, or a column has an unexpected type."""


def quote_identifier(name: str) -> str:
    """Quote a name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def escape_table_name(table: str) -> str:
    """Percent-encode a table name to prevent path traversal and keep Spark from skipping it as a hidden file."""
    escaped = quote(table, safe="")
    return (
        f"%{ord(escaped[0]):02X}{escaped[1:]}"
        if escaped.startswith(HIDDEN_PREFIXES)
        else escaped
    )


@lru_cache
def _read_cached_schema(spark: SparkSession, path: str, file: FileInfo) -> StructType:
    """Read a Parquet schema and cache it until ``file`` changes, because reading the footer triggers a Spark job."""
    return spark.read.parquet(path).schema


@dataclass(frozen=True)
class Tables:
    """A directory with one ``<name>.parquet`` file or subdirectory per table. ``tables["ads"]`` reads one lazily."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> "Tables":
        """Return a job's output tables, located in ``output_dir`` or in a new subdirectory of the shared directory."""
        return cls(spark, resolve_output_dir(spark, output_dir))

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{escape_table_name(name)}{SUFFIX}"

    def names(self) -> list[str]:
        """List all tables in the directory, declared or not. Raise if there are none, which indicates a wrong path."""
        entries = SharedPath(self.spark, self.folder).entry_names()
        table_names = [
            unquote(entry.removesuffix(SUFFIX))
            for entry in entries
            if entry.endswith(SUFFIX)
        ]
        if not table_names:
            raise FileNotFoundError(f"No stored table in {self.folder}")
        return table_names

    def whole(self, name: str) -> DataFrame:
        """Read any table, declared or not, with all of its stored columns."""
        return self.spark.read.schema(self._stored_schema(name)).parquet(
            self.path(name)
        )

    def _stored_schema(self, name: str) -> StructType:
        path = self.path(name)
        file = SharedPath(self.spark, path).first_file()
        return (
            _read_cached_schema(self.spark, path, file)
            if file
            else self.spark.read.parquet(path).schema
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read only a table's declared columns, so that extra columns cannot cause name collisions in joins.

        Columns missing from the files are omitted, so a job that requires one fails instead of silently reading nulls.
        """
        stored_columns = {column.lower() for column in self._stored_schema(name).names}
        columns = {
            column: data_type
            for column, data_type in COLUMNS[name].items()
            if column in stored_columns
        }
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path(name))

    def checked(
        self, name: str, required_columns: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the required columns (default: all declared), raising on missing columns or type mismatches."""
        expected_types = {
            column: COLUMNS[name][column]
            for column in required_columns or COLUMNS[name]
        }
        df = self.spark.read.parquet(self.path(name))
        actual_types = dict(df.dtypes)
        errors = [
            f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]
        if errors:
            raise SchemaError(f"Table {name}: {'; '.join(errors)}")
        return df.select(*expected_types)
