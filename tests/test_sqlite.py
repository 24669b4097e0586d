import sqlite3
from contextlib import closing

import pytest

from clicklens.plans.exploration import run_sql_statements
from clicklens.plans.extracts import mirror_database
from clicklens.sources.sqlite import (
    SITE_COLUMN_NAMES,
    SITE_TABLE_NAMES,
    SqliteSource,
    ingest_database,
)
from clicklens.sources.tables import SOURCE_TABLES, SchemaError, Tables
from clicklens.storage import COMPLETION_MARKER
from tests.support import assert_same_rows, collect_sorted_rows

STORED_AS_TEXT = ("hist_ctr", "is_click", "search_ts")


def create_table(path, table, columns, rows, suffix=""):
    path.parent.mkdir(exist_ok=True)
    with closing(sqlite3.connect(path)) as conn:
        conn.execute(f"CREATE TABLE {table} ({', '.join(columns)}) {suffix}")
        conn.executemany(
            f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})", rows
        )
        conn.commit()


def to_loosely_typed_rows(dataset, table):
    def to_sqlite_value(name, value):
        return (
            value if name not in STORED_AS_TEXT else "" if value is None else str(value)
        )

    return [
        [to_sqlite_value(*cell) for cell in row.items()]
        for row in dataset.query(f"FROM {table}").to_pylist()
    ]


def read_files(directory):
    return {file.name: file.read_bytes() for file in directory.iterdir()}


def test_ingest_round_trips_tables_and_resumes_after_restart(spark, awkward, tmp_path):
    source, target = tmp_path / "source #1 100%", tmp_path / "target"
    for table, columns in SOURCE_TABLES.items():
        rows = to_loosely_typed_rows(awkward, table)
        create_table(
            source / "first.sqlite",
            table.upper(),
            [name.upper() for name in columns],
            rows[::2],
        )
        create_table(source / "second.sqlite", table, columns, rows[1::2])
    source_files = read_files(source)

    ingest_database(spark, str(source), str(target))
    ads_files = read_files(target / "ads.parquet")
    (target / "visits.parquet" / COMPLETION_MARKER).unlink()
    counts_df = ingest_database(spark, str(source), str(target))

    for table in SOURCE_TABLES:
        assert_same_rows(
            Tables(spark, str(target)).checked(table),
            awkward.query(f"FROM {table}"),
            tolerance=0,
        )
    assert (
        read_files(source) == source_files
        and read_files(target / "ads.parquet") == ads_files
    )
    expected = awkward.query(
        """SELECT 'ads' AS table_name, 'title' AS column_name, 6 AS ordinal, count(*) AS row_count,
                  count(*) - count(title) AS null_count, count(DISTINCT title) AS distinct_count FROM ads"""
    )
    assert_same_rows(counts_df.where("column_name = 'title'"), expected)


def test_ingest_maps_site_names_to_canonical_names(spark, awkward, tmp_path):
    for table, columns in SOURCE_TABLES.items():
        start_index = int(table == "impressions")
        site_columns = [SITE_COLUMN_NAMES[name] for name in columns][start_index:]
        rows = [
            [*row[start_index:], 2**40] for row in to_loosely_typed_rows(awkward, table)
        ]
        create_table(
            tmp_path / "site.sqlite",
            SITE_TABLE_NAMES[table],
            [*site_columns, "Extra"],
            rows,
        )

    ingest_database(
        spark, str(tmp_path / "site.sqlite"), str(tmp_path / "target"), site_names=True
    )

    target = Tables(spark, str(tmp_path / "target"))
    assert_same_rows(
        target.whole("users"), awkward.query(f"SELECT *, {2**40} AS Extra FROM users")
    )
    expected_impressions = awkward.query(
        "SELECT * REPLACE (row_number() OVER () AS impression_id) FROM impressions"
    )
    assert_same_rows(target["impressions"], expected_impressions)


@pytest.mark.parametrize(
    ("key", "suffix", "keys", "tasks"),
    [
        ("id INTEGER", "", range(95), 10),
        (
            "id INTEGER PRIMARY KEY",
            "",
            [-(2**63), *(3**power for power in range(38)), 2**63 - 1],
            4,
        ),
        ("id INTEGER PRIMARY KEY", "WITHOUT ROWID", range(95), 1),
        ("id INTEGER", "", [], 1),
    ],
    ids=["dense rowids", "sparse rowids", "no rowids", "no rows"],
)
def test_read_partitions_table_by_rowid(spark, tmp_path, key, suffix, keys, tasks):
    create_table(
        tmp_path / "one.db", "things", [key], [(value,) for value in keys], suffix
    )
    df = SqliteSource(spark, str(tmp_path), rows_per_task=10).read(
        "Things", {"ID": "bigint"}
    )
    assert (
        collect_sorted_rows(df) == [(value,) for value in keys]
        and df.rdd.getNumPartitions() == tasks
    )


def test_database_on_remote_filesystem_is_read_in_parallel(spark, tmp_path):
    create_table(tmp_path / "remote.db", "things", ["id"], zip(range(95)))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./data", tmp_path.as_uri()
    )
    df = SqliteSource(spark, "viewfs://store/data/remote.db", rows_per_task=10).read(
        "things", {"id": "bigint"}
    )
    assert (
        collect_sorted_rows(df) == list(zip(range(95)))
        and df.rdd.getNumPartitions() == 10
    )

    create_table(tmp_path / "remote.db", "later", ["id"], [])
    with pytest.raises(FileExistsError, match="another remote.db"):
        SqliteSource(spark, "viewfs://store/data/remote.db").table_names()


def test_mirrors_entire_database_without_declared_schema(spark, tmp_path):
    columns = [
        "row_no INTEGER",
        '"a.b `c`" INTEGER',
        "amount",
        "wide",
        "image BLOB",
        "unused REAL",
    ]
    rows = [
        (1, 7, 1, 2**60 + 1, b"\xff", None),
        (1, ' "x",\n\x00É', 0.5, 0.5, None, None),
    ]
    create_table(tmp_path / "source" / "a.db", '"../Odd"', columns, rows)
    create_table(
        tmp_path / "source" / "b.db", '"../odd"', ["ROW_NO", "note"], [(2, "NA")]
    )
    create_table(tmp_path / "source" / "b.db", "_void", ["x INT"], [])

    counts_df = mirror_database(
        spark, str(tmp_path / "source"), str(tmp_path / "target")
    )

    mirrored_df = run_sql_statements(
        spark, str(tmp_path / "target"), {"odd": "SELECT * EXCEPT (note) FROM `../odd`"}
    )
    assert [dtype for _, dtype in mirrored_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "string",
        "binary",
        "double",
    ]
    assert collect_sorted_rows(mirrored_df) == [
        (1, ' "x",\n\x00É', 0.5, "0.5", None, None),
        (1, "7", 1.0, str(2**60 + 1), b"\xff", None),
        (2, None, None, None, None, None),
    ]
    stored_counts, csv_counts = (
        collect_sorted_rows(counts_df.where(counts_df.stage == stage).drop("stage"))
        for stage in ("stored", "csv")
    )
    assert (
        stored_counts == csv_counts
        and len(stored_counts) == 8
        and ("_void", "x", 1, 0, 0, 0, 0) in stored_counts
    )
    assert {path.name for path in tmp_path.iterdir()} == {"source", "target"}


def test_values_of_mixed_types_are_cast(spark, tmp_path):
    create_table(
        tmp_path / "a.db",
        "rates",
        ["rate"],
        [(1,), (0.1 + 0.2,), ("2.5",), ("",), (None,)],
    )
    create_table(tmp_path / "b.db", "Other", ["x"], [])
    source = SqliteSource(spark, [str(tmp_path / "a.db"), str(tmp_path / "b.db")])
    assert source.table_names() == ["other", "rates"]
    assert collect_sorted_rows(source.read("rates", {"rate": "double"})) == [
        (0.1 + 0.2,),
        (1.0,),
        (2.5,),
        (None,),
        (None,),
    ]


def test_raises_on_missing_input_or_type_mismatch(spark, tmp_path):
    create_table(tmp_path / "source" / "a.db", "ads", ["ad_id"], [("seven",)])
    source = SqliteSource(spark, str(tmp_path / "source"))
    with pytest.raises(FileNotFoundError):
        ingest_database(spark, str(tmp_path / "absent.db"), str(tmp_path / "target"))
    with pytest.raises(SchemaError, match="no table impressions"):
        ingest_database(spark, str(tmp_path / "source"), str(tmp_path / "target"))
    with pytest.raises(Exception, match="no such column: title"):
        source.read("ads", {"title": "string"}).collect()
    with pytest.raises(Exception, match="ads.ad_id should be bigint but holds seven"):
        source.read("ads", {"ad_id": "bigint"}).collect()
    assert [path.name for path in tmp_path.iterdir()] == ["source"]
