"""A parallel, read-only Spark source for SQLite files, and jobs that ingest them into stored tables."""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicklens.operators.profiling import column_counts
from clicklens.session import run_concurrently
from clicklens.sources import sqlite_tasks
from clicklens.sources.tables import (
    SOURCE_TABLES,
    SchemaError,
    Tables,
    to_ddl,
    quote_identifier,
)
from clicklens.storage import (
    FileInfo,
    SharedPath,
    freeing_scratch,
    materialize,
    ship_package,
    create_small_dataframe,
    materialize_table,
)

logger = logging.getLogger(__name__)

ROWS_PER_TASK = 1_000_000
MOUNTED_SCHEME = "file:"
CHANGE_LOG_SUFFIXES = ("-journal", "-wal")
COMPANION_SUFFIXES = (*CHANGE_LOG_SUFFIXES, "-shm")

# Storage classes that each Spark type represents losslessly, narrowest type first. Other combinations map to string.
STORAGE_CLASSES_BY_TYPE = {
    "bigint": {"integer", "large"},
    "double": {"integer", "real"},
}
# SQLite's type affinity rules in precedence order, mapping a substring of the declared type to a storage class.
AFFINITIES = {
    "INT": "integer",
    **dict.fromkeys(("CHAR", "CLOB", "TEXT"), "text"),
    "BLOB": "blob",
    **dict.fromkeys(("REAL", "FLOA", "DOUB"), "real"),
}

# Files already distributed to executors, keyed by SparkContext and then by file name.
_copied_files = WeakKeyDictionary()

# Table and column name mappings for the site's database. Impressions are identified only by rowid, so that database
# must be a single file.
SITE_TABLE_NAMES = {
    "impressions": "trainSearchStream",
    "scoring_impressions": "testSearchStream",
    "searches": "SearchInfo",
    "ads": "AdsInfo",
    "users": "UserInfo",
    "categories": "Category",
    "locations": "Location",
    "visits": "VisitsStream",
    "phone_requests": "PhoneRequestsStream",
}
SITE_COLUMN_NAMES = {
    "ad_id": "AdID",
    "browser_id": "UserAgentFamilyID",
    "category_id": "CategoryID",
    "device_id": "UserDeviceID",
    "hist_ctr": "HistCTR",
    "impression_id": "rowid",
    "is_click": "IsClick",
    "is_context": "IsContext",
    "is_logged_on": "IsUserLoggedOn",
    "location_id": "LocationID",
    "object_type": "ObjectType",
    "os_id": "UserAgentOSID",
    "params": "Params",
    "parent_category_id": "ParentCategoryID",
    "position": "Position",
    "price": "Price",
    "region_id": "RegionID",
    "request_date": "PhoneRequestDate",
    "search_id": "SearchID",
    "search_query": "SearchQuery",
    "search_ts": "SearchDate",
    "test_id": "TestId",
    "title": "Title",
    "user_id": "UserID",
    "view_date": "ViewDate",
}


class SqliteSource:
    """A set of tables backed by SQLite files, where a table may span any number of files.

    Tables are partitioned by rowid range, so large tables are read in parallel. Files on a mount shared by all
    executors are read in place. SQLite cannot seek in other storage systems, so Spark copies those files once to each
    executor's local disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: str | Sequence[str],
        rows_per_task: int = ROWS_PER_TASK,
    ):
        """``locations`` are paths to database files, or to directories containing only database files."""
        self._spark = spark
        self._rows_per_task = rows_per_task
        files = set()
        for location in [locations] if isinstance(locations, str) else locations:
            db_files = {
                file
                for file in SharedPath(spark, location).files()
                if not file.name.endswith(COMPANION_SUFFIXES)
            }
            if not db_files:
                raise FileNotFoundError(f"No database file at {location}")
            files |= db_files
        self._files = sorted(files)
        for file in self._files:
            for log_path in (
                SharedPath(spark, file.uri + suffix) for suffix in CHANGE_LOG_SUFFIXES
            ):
                if any(log_file.size for log_file in log_path.files()):
                    raise RuntimeError(
                        f"{log_path} holds unfinished changes; close the program that writes to the database"
                    )

    @property
    def fingerprint(self) -> str:
        """A hash of the file metadata that changes whenever a file is added, removed or modified."""
        return hashlib.sha256(repr(self._files).encode()).hexdigest()

    def table_names(self) -> list[str]:
        """Return the lowercase table names across all files."""
        return sorted(self._part_counts)

    def undeclared_columns(
        self, declared: Mapping[str, Collection[str]]
    ) -> dict[str, dict[str, str]]:
        """Infer the schema of each given table's columns that are not in ``declared``, keyed by lowercase table name.

        SQLite does not enforce declared types, so each column gets the narrowest type that fits all its values. The
        type declared in SQLite is used only if the column has no non-null values.
        """
        column_rows = (
            self._parts.select(F.lower("table_name"), F.posexplode("columns"))
            .distinct()
            .collect()
        )
        declared_names = {
            table.lower(): {name.lower() for name in names}
            for table, names in declared.items()
        }
        undeclared = {}
        for table, _, column in sorted(column_rows):
            if (
                table in declared_names
                and column.name.lower() not in declared_names[table]
            ):
                undeclared.setdefault((table, column.name.lower()), column)
        storage_classes = self._storage_classes(undeclared)
        schemas = {table: {} for table in declared_names}
        for (table, name), column in undeclared.items():
            schemas[table][column.name] = _narrowest_type(
                storage_classes[table, name] - {"null"}, column.declared
            )
        return schemas

    def read(
        self, table: str, columns: Mapping[str, str], optional: Collection[str] = ()
    ) -> DataFrame:
        """Read a table with the given column types. Names are case-insensitive.

        Empty strings become null except in string and binary columns. Any other value that cannot be cast raises an
        error, as does a file that is missing a column not listed in ``optional``.
        """
        if table.lower() not in self._part_counts:
            raise SchemaError(
                f"The source has no table {table}; it has {', '.join(self.table_names())}"
            )
        parts_df = self._parts.where(F.lower("table_name") == table.lower())
        parts_df = parts_df.repartitionByRange(
            self._part_counts[table.lower()], "path", "first_rowid"
        )
        read_parts = partial(
            sqlite_tasks.read_parts, columns=list(columns), optional=set(optional)
        )
        raw_df = parts_df.mapInArrow(
            read_parts, to_ddl(dict.fromkeys(columns, "binary"))
        )
        return raw_df.select(
            *(
                _cast_column(table, name, data_type).alias(name)
                for name, data_type in columns.items()
            )
        )

    def _storage_classes(
        self, columns: Collection[tuple[str, str]]
    ) -> dict[tuple[str, str], set[str]]:
        """Collect the storage classes of each lowercase (table, column) pair in a single scan."""

        def is_requested(column: Column) -> Column:
            return F.lower(F.concat_ws(".", "table_name", column["name"])).isin(
                [*map(".".join, columns)]
            )

        storage_classes = defaultdict(set)
        if columns:
            parts_df = self._parts.withColumn(
                "columns", F.filter("columns", is_requested)
            ).where(F.size("columns") > 0)
            parts_df = parts_df.repartitionByRange(
                sum(self._part_counts.values()), "table_name", "path", "first_rowid"
            )
            classes_df = parts_df.mapInArrow(
                sqlite_tasks.find_storage_classes,
                from_arrow_schema(sqlite_tasks.CLASS_SCHEMA),
            )
            for table, column, storage_class in classes_df.distinct().collect():
                storage_classes[table.lower(), column.lower()].add(storage_class)
        return storage_classes

    @cached_property
    def _parts(self) -> DataFrame:
        ship_package(self._spark)
        files_df = create_small_dataframe(
            self._spark,
            [(self._path_on_executors(file),) for file in self._files],
            "path string",
        )
        list_parts = partial(sqlite_tasks.list_parts, rows_per_part=self._rows_per_task)
        return materialize(
            files_df.mapInArrow(list_parts, from_arrow_schema(sqlite_tasks.PART_SCHEMA))
        )

    @cached_property
    def _part_counts(self) -> dict[str, int]:
        return dict(self._parts.groupBy(F.lower("table_name")).count().collect())

    def _path_on_executors(self, file: FileInfo) -> str:
        if file.uri.startswith(MOUNTED_SCHEME):
            return file.uri.removeprefix(MOUNTED_SCHEME)
        distributed_files = _copied_files.setdefault(self._spark.sparkContext, {})
        if file.name not in distributed_files:
            self._spark.sparkContext.addFile(file.uri)
            distributed_files[file.name] = file
        if distributed_files[file.name] != file:
            raise FileExistsError(
                f"The executors already hold another {file.name}; load {file.uri} under a new name"
            )
        return file.name


def _narrowest_type(classes: set[str], declared: str) -> str:
    classes = classes or {
        next(
            (
                affinity
                for token, affinity in AFFINITIES.items()
                if token in declared.upper()
            ),
            "text",
        )
    }
    if "blob" in classes:
        return "binary"
    return next(
        (
            data_type
            for data_type, allowed in STORAGE_CLASSES_BY_TYPE.items()
            if classes <= allowed
        ),
        "string",
    )


def _cast_column(table: str, name: str, data_type: str) -> Column:
    if data_type in ("string", "binary"):
        return F.col(quote_identifier(name)).cast(data_type)
    text = F.col(quote_identifier(name)).cast("string")
    cast_error = F.raise_error(
        F.concat(F.lit(f"{table}.{name} should be {data_type} but holds "), text)
    )
    return F.when(text != "", F.coalesce(text.try_cast(data_type), cast_error))


def _store_tables(
    table_dfs: Mapping[str, DataFrame], target: Tables, database: SqliteSource
) -> None:
    """Write tables concurrently, skipping any already completed from the same files with the same schema."""

    def store_table(table: str) -> None:
        fingerprint = f"{database.fingerprint} {table_dfs[table].schema.simpleString()}"
        materialize_table(
            target.spark, target.path(table), lambda: table_dfs[table], fingerprint
        )

    run_concurrently(target.spark, store_table, table_dfs)


def load_database(source: str | Sequence[str], target: Tables) -> list[str]:
    """Load all tables and columns from SQLite files into ``target`` and return the lowercase table names."""
    database = SqliteSource(target.spark, source)
    schemas = database.undeclared_columns(dict.fromkeys(database.table_names(), ()))
    if not schemas:
        raise SchemaError("The source has no table")
    _store_tables(
        {
            table: database.read(table, columns, columns)
            for table, columns in schemas.items()
        },
        target,
        database,
    )
    return list(schemas)


@freeing_scratch()
def ingest_database(
    spark: SparkSession,
    source: str | Sequence[str],
    output_dir: str | None = None,
    *,
    site_names: bool = False,
) -> DataFrame:
    """Load the nine source tables from SQLite files into the stored tables that all other jobs read.

    The files must use the stored tables' names, or the site database's names if ``site_names`` is set. Extra columns
    are appended after the declared ones. Nothing is written if a table is missing. A restart skips tables already
    completed from the same files and reloads the rest. Returns the row, null and distinct counts of every column.
    """
    database = SqliteSource(spark, source)
    logger.info("The source has the tables %s", ", ".join(database.table_names()))
    table_mapping, column_mapping = (
        (SITE_TABLE_NAMES, SITE_COLUMN_NAMES) if site_names else ({}, {})
    )
    declared = {
        table_mapping.get(table, table).lower(): {
            column_mapping.get(name, name): data_type
            for name, data_type in columns.items()
        }
        for table, columns in SOURCE_TABLES.items()
    }
    extra = database.undeclared_columns(declared)
    table_dfs = {
        table: database.read(
            src_table, declared[src_table] | extra[src_table], extra[src_table]
        ).toDF(*columns, *extra[src_table])
        for (table, columns), src_table in zip(
            SOURCE_TABLES.items(), declared, strict=True
        )
    }
    target = Tables.for_output(spark, output_dir)
    _store_tables(table_dfs, target, database)
    return column_counts({table: target.whole(table) for table in table_dfs}).drop(
        "text_chars"
    )
