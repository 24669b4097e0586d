"""Helpers for comparing Spark results with DuckDB and with plain Python."""

from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clicklens.sources.tables import COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Dataset:
    """A directory of Parquet tables, each registered as a DuckDB view of the same name."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._database.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    @classmethod
    def of(cls, folder: Path, **rows_by_table: Iterable[Sequence]) -> "Dataset":
        """Write the given rows as Parquet tables; all other tables are empty."""
        folder.mkdir(parents=True, exist_ok=True)
        for name in COLUMNS:
            pq.write_table(
                to_arrow_table(name, rows_by_table.get(name, [])),
                folder / f"{name}.parquet",
            )
        return cls(folder)

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql))

    def frame(self, sql: str) -> pd.DataFrame:
        return self.query(sql).to_pandas()

    def rows(self, table: str) -> list[tuple]:
        """Return all rows of a table as named tuples."""
        row_type = namedtuple("Row", COLUMNS[table])
        return [
            row_type(**record) for record in self.query(f"FROM {table}").to_pylist()
        ]


def to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema, padding short rows with nulls."""
    schema = pa.schema(
        (column, ARROW_TYPES[data_type])
        for column, data_type in COLUMNS[table_name].items()
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by the relative tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_lines(folder: Path) -> tuple[set[str], list[str]]:
    """Return the distinct headers and all data lines from the CSV files in a directory."""
    lines_per_file = [file.read_text().splitlines() for file in folder.glob("*.csv")]
    return {lines[0] for lines in lines_per_file if lines}, [
        line for lines in lines_per_file for line in lines[1:]
    ]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def read_output_table(spark: SparkSession, folder: Path, table_name: str) -> DataFrame:
    """Read a Parquet table from a job's output directory."""
    return spark.read.parquet(str(folder / f"{table_name}.parquet"))
