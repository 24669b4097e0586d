from types import SimpleNamespace

import pytest

from clicklens import cli, storage
from clicklens.plans.dashboards_sql import FILTER_CHOICES_SQL
from clicklens.session import run_concurrently, session_settings
from clicklens.sources.csv_files import write_csv
from tests.support import assert_same_rows


def test_intermediate_tables_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in file for file in storage.materialize(spark.range(9)).inputFiles()
    )
    assert storage.resolve_output_dir(spark, None).startswith(shared_dir)


def test_job_cleans_up_only_its_own_scratch_tables(spark):
    existing_df = storage.materialize(spark.range(1))
    with storage.freeing_scratch():
        files = run_concurrently(
            spark, lambda n: storage.materialize(spark.range(n)).inputFiles()[0], [1, 2]
        )
    assert existing_df.count() == 1 and not any(
        storage.SharedPath(spark, file).exists() for file in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)


def test_commit_text_does_not_overwrite_existing_file(spark, tmp_path):
    directory = storage.SharedPath(spark, str(tmp_path / "new"))
    (directory / "note").commit_text("première")
    with pytest.raises(FileExistsError):
        (directory / "note").commit_text("second")
    assert (directory / "note").read_text() == "première" and [
        file.name for file in directory.files()
    ] == ["note"]


def test_materialized_table_is_rebuilt_when_source_changes(spark, tmp_path):
    for source, num_rows, expected in [
        ("a", 1, 1),
        ("a", 2, 1),
        ("b", 3, 3),
        ("a", 4, 4),
    ]:
        storage.materialize_table(
            spark,
            str(tmp_path),
            lambda num_rows=num_rows: spark.range(num_rows),
            source,
        )
        assert spark.read.parquet(str(tmp_path)).count() == expected


def test_unmanaged_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "notes.txt").write_text("keep")
    for path in (tmp_path / "users", tmp_path / "users" / "notes.txt"):
        with pytest.raises(FileExistsError):
            storage.store(spark.range(1), str(path))
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path), {})
    assert (tmp_path / "users" / "notes.txt").read_text() == "keep"


def test_settings_are_restored_after_an_error(spark):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, dict.fromkeys(conf_keys, "77")
    ):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values


def test_cli_saves_result(spark, awkward, tmp_path):
    options = [
        "--data-dir",
        awkward.folder,
        "--parents",
        "[5]",
        "--positions",
        "null",
        "--save",
        str(tmp_path / "out"),
    ]
    cli.main(["filter_choices", *options], spark)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), awkward.query(FILTER_CHOICES_SQL)
    )


def test_cli_prints_result(spark, awkward, capsys):
    cli.main(
        [
            "frequency_table",
            "--data-dir",
            awkward.folder,
            "--table",
            "ads",
            "--column",
            "category_id",
        ],
        spark,
    )
    assert "500001" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in cli.find_jobs())], ids=str
)
def test_every_job_has_help(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: clicklens" in capsys.readouterr().out
