import csv
import math
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.operators import pairs
from clicklens.plans import deliveries, extracts, extracts_sql
from clicklens.sources.csv_files import read_csv, write_csv
from clicklens.sources.tables import to_ddl
from clicklens.storage import Scratch, create_small_dataframe, store
from tests.awkward import CATEGORY_HEADER, DEVICE_HEADER
from tests.support import (
    Dataset,
    assert_same_rows,
    read_csv_lines,
    collect_sorted_rows,
    read_output_table,
)

REGION_HEADER = '"",RegionID,IsUserLoggedOn,IsClick,ParentCategoryID,SearchID,ViewDate,Years,Month,DayOfMonth,Hour'

NUMBERED_EXTRACTS = {
    "category_position": (
        extracts.extract_category_position,
        extracts_sql.CATEGORY_POSITION_SQL,
        CATEGORY_HEADER,
    ),
    "region_time": (
        extracts.extract_region_time,
        extracts_sql.REGION_TIME_SQL,
        REGION_HEADER,
    ),
    "device_time": (
        extracts.extract_device_time,
        extracts_sql.DEVICE_TIME_SQL,
        DEVICE_HEADER,
    ),
}


def assert_numbered_rows(result, expected):
    rows = result.toArrow()
    assert rows.column_names[0] == "row_no" and sorted(
        rows["row_no"].to_pylist()
    ) == list(range(1, len(rows) + 1))
    assert_same_rows(rows.drop("row_no"), expected)


@pytest.fixture
def two_clicks_three_visits(tmp_path):
    return Dataset.of(
        tmp_path / "tables",
        impressions=[(1, 10, 20, 1, 3, 0.1 + 0.2, 1), (2, 10, 20, None, 3, None, 1)],
        searches=[(10, 30, None, 40, 50, None)],
        ads=[(20, 50)],
        users=[(30, 1, 2, 3)],
        categories=[(50, 5)],
        locations=[(40, 4)],
        visits=[(30, 1, "2024-01-05 07:08:09.0"), (30, 1, "NA"), (30, 1, None)],
    )


@pytest.mark.parametrize("name", NUMBERED_EXTRACTS)
def test_numbered_extract(spark, site, tmp_path, name):
    job, sql, header = NUMBERED_EXTRACTS[name]
    assert_numbered_rows(job(spark, site.folder, str(tmp_path)), site.query(sql))
    (written_header,), _ = read_csv_lines(tmp_path / name)
    assert written_header.replace('"', "") == header.replace('"', "")


def test_skewed_users_are_numbered_across_balanced_partitions(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairs, "ROWS_PER_BUNCH", 7)
    monkeypatch.setattr(pairs, "MIN_PAIRS_PER_TASK", 1)
    result = extracts.extract_region_time(spark, awkward.folder, str(tmp_path))
    assert_numbered_rows(result, awkward.query(extracts_sql.REGION_TIME_SQL))
    partition_sizes = [
        count for _, count in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )


@pytest.mark.parametrize(
    "job",
    [extracts.extract_device_time, extracts.export_tables_csv],
    ids=["pairs", "dump"],
)
def test_output_is_not_staged_and_scratch_is_cleaned_up(
    spark, awkward, tmp_path, monkeypatch, job
):
    original_store = Scratch.store
    scratch_row_counts = [0]

    def store_spy(scratch, df):
        scratch_row_counts.append((table := original_store(scratch, df)).count())
        return table

    monkeypatch.setattr(Scratch, "store", store_spy)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result = job(spark, awkward.folder, str(tmp_path))
    assert (
        max(scratch_row_counts) < result.count() / 20
        and set(checkpoint_dir.iterdir()) == paths_before
    )


def test_rerun_overwrites_files_and_writes_null_as_na(
    spark, awkward, two_clicks_three_visits, tmp_path
):
    for dataset in (awkward, two_clicks_three_visits):
        extracts.extract_ctr_position(spark, dataset.folder, str(tmp_path))
    headers, lines = read_csv_lines(tmp_path / "ctr_position")
    assert headers == {'"",HistCTR,IsClick,Position'}
    assert sorted(lines) == ["1,0.30000000000000004,1,1", "2,NA,1,NA"]


def test_device_extract_round_trips_through_delivery_reader(
    spark, two_clicks_three_visits, tmp_path
):
    exported = extracts.extract_device_time(
        spark, two_clicks_three_visits.folder, str(tmp_path)
    )
    (tmp_path / "device_click_lines.csv").symlink_to(tmp_path / "device_time")
    loaded = collect_sorted_rows(deliveries.read_device_file(spark, str(tmp_path)))
    assert loaded == collect_sorted_rows(exported) and len(loaded) == 6
    assert [row[1:] for row in loaded].count(
        (30, 5, 1, 1, 3, 2, datetime(2024, 1, 5, 7, 8, 9), 2024, 1, 5, 7)
    ) == 2


EDGE_CASE_TEXT = st.text(
    st.sampled_from(',"\\\r\n\t #\x00\ufeffNAé😀'), max_size=6
) | st.text(max_size=20)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, st.floats() | st.none()), min_size=80, max_size=160
    )
)
def test_strings_and_doubles_round_trip_through_csv(spark, tmp_path_factory, values):
    columns = {"key": "bigint", "first": "string", "number": "double", "last": "string"}
    values = [
        *values,
        ("", math.nan),
        (None, -math.inf),
        ("\n\x00", 5e-324),
        ('"\x00', 0.1),
    ]
    rows = [(key, text, number, text) for key, (text, number) in enumerate(values)]
    source_df = create_small_dataframe(spark, rows, to_ddl(columns))
    output_dir = tmp_path_factory.mktemp("csv")

    write_csv(source_df.coalesce(1), str(output_dir), {"key": ""})

    with next(output_dir.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert [row["last"] for row in csv.DictReader(file)] == [
            "NA" if text is None else text for text, _ in values
        ]
    na_as_null = F.expr("nullif(first, 'NA')")
    expected_df = source_df.withColumns({"first": na_as_null, "last": na_as_null})
    assert_same_rows(
        read_csv(spark, str(output_dir), columns, {"key": ""}), expected_df, tolerance=0
    )


def test_read_csv_validates_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}, {}).collect()


def test_restart_skips_completed_extracts_and_overwrites_partial_output(
    spark, awkward, tmp_path
):
    def fail_after_partial_write(tables):
        store(spark.range(3), str(tmp_path / "region_time.parquet"))
        raise KeyboardInterrupt

    failing_extracts = extracts.REPORT_EXTRACTS | {
        "region_time": fail_after_partial_write
    }
    with pytest.raises(KeyboardInterrupt):
        extracts.run_extracts(spark, awkward.folder, str(tmp_path), failing_extracts)
    first_attempt_files = set((tmp_path / "category_position.parquet").iterdir())

    attempts = extracts.run_extracts(spark, awkward.folder, str(tmp_path)).select(
        "extract_name", "attempt"
    )

    assert dict(attempts.collect()) == {
        "category_position": 1,
        "region_time": 2,
        "ctr_position": 2,
    }
    assert (
        set((tmp_path / "category_position.parquet").iterdir()) == first_attempt_files
    )
    assert_numbered_rows(
        read_output_table(spark, tmp_path, "region_time"),
        awkward.query(extracts_sql.REGION_TIME_SQL),
    )
    assert_same_rows(
        read_output_table(spark, tmp_path, "ctr_position"),
        awkward.query(extracts_sql.CTR_POSITION_SQL),
    )


def test_row_limits_are_configurable(spark, awkward):
    capped_df = extracts.capped_extracts(
        spark, awkward.folder, ctr_position_cap=2_500, category_position_cap=-1
    )
    sql = extracts_sql.CAPPED_EXTRACTS_SQL.replace(
        "LIMIT 1000000", "LIMIT 2500"
    ).replace("LIMIT 1000", "")
    assert_same_rows(capped_df, awkward.query(sql))
