"""Executor-side functions for partitioning, inspecting and reading SQLite files."""

import os
import sqlite3
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles

PART_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "table_name": pa.string(),
        "columns": pa.list_(pa.struct({"name": pa.string(), "declared": pa.string()})),
        "first_rowid": pa.int64(),
        "last_rowid": pa.int64(),
    }
)
CLASS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "storage_class": pa.string(),
    }
)
ROWS_PER_BATCH = 10_000
LIST_TABLES = (
    "SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT GLOB 'sqlite_*'"
)
LIST_COLUMNS = "SELECT name, type FROM pragma_table_xinfo(?) WHERE hidden <> 1"
# SQLite's native storage classes, plus 'large' for integers outside the range that a double represents exactly.
STORAGE_CLASS = f"iif(typeof({{0}}) = 'integer' AND {{0}} NOT BETWEEN {-(2**53)} AND {2**53}, 'large', typeof({{0}}))"


def list_parts(
    files: Iterable[pa.RecordBatch], rows_per_part: int
) -> Iterator[pa.RecordBatch]:
    """Partition every table in the given files into rowid ranges that can be read independently."""
    for file in _iter_records(files):
        with closing(_connect(file)) as conn:
            for (table,) in conn.execute(LIST_TABLES).fetchall():
                metadata = {
                    **file,
                    "table_name": table,
                    "columns": conn.execute(LIST_COLUMNS, [table]).fetchall(),
                }
                ranges = _rowid_ranges(conn, _quote_identifier(table), rows_per_part)
                parts = [
                    metadata | {"first_rowid": first, "last_rowid": last}
                    for first, last in ranges
                ]
                yield pa.RecordBatch.from_pylist(parts, PART_SCHEMA)


def find_storage_classes(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct storage classes of the listed columns in each partition."""
    for part in _iter_records(parts):
        names = [column["name"] for column in part["columns"]]
        with closing(_connect(part)) as conn:
            agg_exprs = [
                f"group_concat(DISTINCT {STORAGE_CLASS.format(_quote_identifier(name))})"
                for name in names
            ]
            column_classes = zip(
                names, _select(conn, agg_exprs, part).fetchone(), strict=True
            )
        rows = [
            (part["table_name"], name, storage_class)
            for name, classes in column_classes
            for storage_class in (classes or "null").split(",")
        ]
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=CLASS_SCHEMA)


def read_parts(
    parts: Iterable[pa.RecordBatch], columns: Sequence[str], optional: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Read the given columns as bytes, because SQLite allows mixed types within a column.

    An ``optional`` column is filled with nulls for files that do not contain it.
    """
    for part in _iter_records(parts):
        file_columns = {column["name"].lower() for column in part["columns"]}
        select_exprs = [
            (
                "NULL"
                if name in optional and name.lower() not in file_columns
                else _quote_identifier(name)
            )
            for name in columns
        ]
        with closing(_connect(part)) as conn:
            conn.text_factory = bytes
            cursor = _select(conn, select_exprs, part)
            while rows := cursor.fetchmany(ROWS_PER_BATCH):
                yield pa.record_batch(
                    [_as_bytes(values) for values in zip(*rows, strict=True)],
                    names=list(columns),
                )


def _select(
    conn: sqlite3.Connection, expressions: Sequence[str], part: dict
) -> sqlite3.Cursor:
    where_clause = (
        ""
        if part["first_rowid"] is None
        else "WHERE _rowid_ BETWEEN :first_rowid AND :last_rowid"
    )
    return conn.execute(
        f"SELECT {', '.join(expressions)} FROM {_quote_identifier(part['table_name'])} {where_clause}",
        part,
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _connect(file: dict) -> sqlite3.Connection:
    """Open a database read-only without creating sidecar files. A bare file name resolves to the executor's copy."""
    path = file["path"] if os.path.isabs(file["path"]) else SparkFiles.get(file["path"])
    return sqlite3.connect(f"{Path(path).as_uri()}?mode=ro&immutable=1", uri=True)


def _quote_identifier(name: str) -> str:
    # Use backticks because SQLite treats an unknown double-quoted identifier as a string literal.
    return "`" + name.replace("`", "``") + "`"


def _rowid_ranges(
    conn: sqlite3.Connection, table: str, rows_per_part: int
) -> list[tuple[int | None, int | None]]:
    def query_scalar(sql: str, *parameters: int) -> int | None:
        return conn.execute(f"SELECT ({sql})", parameters).fetchone()[0]

    full_scan = [(None, None)]
    try:
        min_rowid = query_scalar(f"SELECT min(_rowid_) FROM {table}")
        max_rowid = query_scalar(f"SELECT max(_rowid_) FROM {table}")
    except sqlite3.OperationalError as error:
        if "no such column" in str(error):
            return full_scan
        raise
    if min_rowid is None:
        return full_scan

    file_bytes = query_scalar(
        "SELECT page_count * page_size FROM pragma_page_count(), pragma_page_size()"
    )
    if max_rowid - min_rowid < file_bytes:
        starts = list(range(min_rowid, max_rowid + 1, rows_per_part))
    else:
        # The rowids are sparse, so equal-width ranges would be mostly empty. Page through the index instead.
        starts = [min_rowid]
        next_start_sql = f"SELECT _rowid_ FROM {table} WHERE _rowid_ >= ? ORDER BY _rowid_ LIMIT 1 OFFSET ?"
        while (
            start := query_scalar(next_start_sql, starts[-1], rows_per_part)
        ) is not None:
            starts.append(start)
    return list(
        zip(starts, [start - 1 for start in starts[1:]] + [max_rowid], strict=True)
    )


def _as_bytes(values: Sequence) -> pa.Array:
    if len(set(map(type, values)) - {type(None)}) > 1:
        values = [
            value if value is None or isinstance(value, bytes) else str(value).encode()
            for value in values
        ]
    array = pa.array(values)
    return (
        array
        if pa.types.is_binary(array.type)
        else array.cast(pa.string()).cast(pa.binary())
    )
