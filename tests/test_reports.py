import csv
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from clicklens.operators.drift import compute_distribution_distances
from clicklens.operators.encoding import Features
from clicklens.operators.forecast import forecast_daily
from clicklens.plans import dashboards, deliveries, exploration, features, quality
from clicklens.plans.dashboards_sql import (
    AUDIENCE_DASHBOARD_SQL,
    DAILY_CLICKS_PER_PARENT_SQL,
    FILTERED_LAYERS_AND_LINES_SQL,
    HOURLY_CATEGORY_STACK_SQL,
    HOURLY_REFERENCE_LINES_SQL,
)
from clicklens.plans.deliveries_sql import DELIVERED_DASHBOARD_SQL, FILES_OUTER_JOIN_SQL
from clicklens.sources.tables import SchemaError, Tables
from clicklens.sources.workspace import SqlWorkspace
from clicklens.storage import create_small_dataframe
from tests import brute_force
from tests.awkward import DEVICE_HEADER
from tests.support import (
    Dataset,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    read_output_table,
    to_pandas,
)


def test_filtered_click_explorer_preserves_overall_mean(spark, tmp_path):
    positions = [1] + [4] * 2 + [7] * 6
    clicks = [
        (key, None, 20, position, 3, None, 1) for key, position in enumerate(positions)
    ]
    dataset = Dataset.of(
        tmp_path, impressions=clicks, ads=[(20, 50)], categories=[(50, 5)]
    )
    assert collect_sorted_rows(
        dashboards.click_explorer(spark, dataset.folder, category=50, position=1)
    ) == [(50, 1, 1, 3.0)]
    assert (
        collect_sorted_rows(
            dashboards.click_explorer(spark, dataset.folder, category=51)
        )
        == []
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, typical):
    plan = physical_plan(dashboards.click_explorer(spark, typical.folder))
    assert (
        "EqualTo(is_click,1)" in plan and "hist_ctr" not in plan and "title" not in plan
    )
    assert (
        physical_plan(exploration.user_history(spark, typical.folder, 7)).count(
            "EqualTo(user_id,7)"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (dashboards.hourly_reference_lines, HOURLY_REFERENCE_LINES_SQL),
        (dashboards.hourly_category_stack, HOURLY_CATEGORY_STACK_SQL),
    ],
    ids=["lines", "stack"],
)
def test_hourly_reports_filter_before_aggregating(spark, typical, job, sql):
    result = job(
        spark,
        typical.folder,
        browsers=[1, 2],
        operating_systems=[1, None],
        search_parents=[3, 5],
    )
    predicate = "browser_id IN (1, 2) AND coalesce(os_id, 1) = 1 AND parent_category_id IN (3, 5)"
    assert_same_rows(
        result,
        typical.query(sql.replace("is_click = 1", f"is_click = 1 AND {predicate}")),
    )


def test_every_dashboard_filter_is_applied(spark, awkward):
    sheets = dashboards.audience_dashboard(
        spark,
        awkward.folder,
        browsers=None,
        operating_systems=[1, None],
        search_parents=[1, 2, None],
        ad_parents=[5, None],
        devices=[2, None],
        ad_categories=None,
    )
    shared_predicate = """coalesce(u.os_id, 1) = 1 AND coalesce(sc.parent_category_id, 1) IN (1, 2)
                AND coalesce(ac.parent_category_id, 5) = 5"""
    sql = (
        AUDIENCE_DASHBOARD_SQL.replace(
            "u.browser_id IN (1, 2) OR u.browser_id IS NULL", shared_predicate
        )
        .replace("device_id = 1", "coalesce(device_id, 2) = 2")
        .replace("category_id = 500001", "true")
    )
    assert_same_rows(sheets, awkward.query(sql))


@pytest.mark.parametrize(
    ("filters", "shared", "on_device", "in_category"),
    [
        ({"browsers": [1], "devices": [2]}, "browser_id = 1", "device_id = 2", "true"),
        (
            {"ad_parents": [5], "ad_categories": [2, 7]},
            "parent_category_id_right = 5",
            "true",
            "category_id IN (2, 7)",
        ),
        (
            {
                "operating_systems": [1, None],
                "search_parents": [6, None],
                "ad_parents": [5, None],
            }
            | {"devices": [None], "ad_categories": [None]},
            "coalesce(os_id = 1, true) AND coalesce(parent_category_id = 6, true)"
            " AND coalesce(parent_category_id_right = 5, true)",
            "device_id IS NULL",
            "category_id IS NULL",
        ),
    ],
    ids=["device side", "category side", "nulls chosen"],
)
def test_weighted_file_aggregation_matches_filtered_outer_join(
    spark, awkward, filters, shared, on_device, in_category
):
    sql = (
        DELIVERED_DASHBOARD_SQL.replace(
            FILES_OUTER_JOIN_SQL, f"FROM ({FILES_OUTER_JOIN_SQL}) WHERE {shared}"
        )
        .replace(
            "pairs GROUP BY view_hour, parent",
            f"pairs WHERE {on_device} GROUP BY view_hour, parent",
        )
        .replace(
            "pairs GROUP BY position", f"pairs WHERE {in_category} GROUP BY position"
        )
    )
    assert_same_rows(
        deliveries.dashboard_from_files(spark, awkward.folder, **filters),
        awkward.query(sql),
    )


def test_device_file_data_lines_are_parsed_or_quarantined(spark, awkward, tmp_path):
    valid_df = deliveries.read_device_file(spark, awkward.folder, str(tmp_path))
    lines = dict(Tables(spark, awkward.folder)["device_click_lines"].collect())
    quarantined = dict(
        read_output_table(spark, tmp_path, "quarantined_lines").collect()
    )
    assert quarantined.items() <= lines.items() and {None, ""} <= set(
        quarantined.values()
    )
    assert valid_df.count() + len(quarantined) + list(lines.values()).count(
        DEVICE_HEADER
    ) == len(lines)


def test_infers_schema_for_undeclared_text_file(spark, tmp_path):
    header = '"","Hour",Big,Rate,Word,Void'
    lines = [
        "",
        header,
        '"1","07",1,1,2,NA',
        header,
        "2,NA,9223372036854775808,-.5e1, 3,",
        "3,cut off",
    ]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    df = deliveries.read_with_inferred_schema(spark, str(tmp_path), "upload")
    assert (
        df.schema.simpleString()
        == "struct<F1:bigint,Hour:bigint,Big:double,Rate:double,Word:string,Void:string>"
    )
    assert collect_sorted_rows(df) == [
        (1, 7, 1.0, 1.0, "2", None),
        (2, None, 2.0**63, -5.0, " 3", None),
    ]


@pytest.mark.parametrize("last_text", ["plain", "two\nlines"])
def test_preserves_quoted_text_and_quarantines_malformed_lines(
    spark, tmp_path, last_text
):
    lines = [
        "id,text",
        '1,"a, b"',
        '2,"say ""hi"""',
        '3,"""\x00 \\"',
        "4,one,too many",
        f'5,"{last_text}"',
    ]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    df = deliveries.read_with_inferred_schema(
        spark, str(tmp_path), "upload", str(tmp_path / "output")
    )
    assert collect_sorted_rows(df) == [
        (1, "a, b"),
        (2, 'say "hi"'),
        (3, '"\x00 \\'),
        (5, last_text),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path / "output", "quarantined_lines").select(
            "line"
        )
    ) == [(lines[4],)]


def test_ad_export_records_are_parsed_or_quarantined(spark, typical, tmp_path):
    ads_df = deliveries.read_ad_export(spark, typical.folder, str(tmp_path))
    header, *lines = sorted(typical.rows("ad_export_lines"))
    quarantined = collect_sorted_rows(
        read_output_table(spark, tmp_path, "quarantined_lines")
    )
    valid_lines = [
        line
        for line_id, line in lines
        if (line_id, line) not in quarantined and line != header.line
    ]
    records = [
        [None if field in ("", "NA") else field for field in row]
        for row in csv.reader(valid_lines)
    ]
    assert collect_sorted_rows(ads_df.select("F1", "Title", "Params")) == sorted(
        (int(row[0]), row[4], row[5]) for row in records
    )
    assert (
        0 < len(quarantined) < 0.02 * len(lines)
        and dict(ads_df.dtypes)["Price"] == "double"
    )


def test_filtered_hourly_sheets(spark, site):
    sheets = dashboards.filtered_hourly_sheets(spark, site.folder).toArrow()
    assert_same_rows(
        sheets.drop("cluster_id"), site.query(FILTERED_LAYERS_AND_LINES_SQL)
    )
    hourly_clicks = sheets.to_pandas()[
        ["view_hour", "hour_clicks", "cluster_id"]
    ].drop_duplicates()
    centroids = hourly_clicks.groupby("cluster_id")["hour_clicks"].transform("mean")
    brute_force.assert_stable_clusters(
        hourly_clicks.assign(centre=centroids), "hour_clicks"
    )


def test_ad_filter_applies_to_all_hourly_sheets_and_device_filter_only_to_layers(
    spark, awkward
):
    filters = {"browsers": None, "ad_parents": [5, None]}
    sheets = dashboards.filtered_hourly_sheets(
        spark, awkward.folder, devices=[2], **filters
    )
    layers = dashboards.hourly_category_stack(
        spark, awkward.folder, devices=[2], **filters
    ).drop("lower_edge")
    assert_same_rows(sheets.where("clicks > 0").select(layers.columns), layers)
    hourly_clicks = collect_sorted_rows(
        sheets.select("view_hour", "hour_clicks").distinct()
    )
    for job in (dashboards.hourly_reference_lines, dashboards.hourly_click_clusters):
        assert (
            collect_sorted_rows(
                job(spark, awkward.folder, **filters).select("view_hour", "clicks")
            )
            == hourly_clicks
        )
    assert (
        collect_sorted_rows(
            dashboards.hourly_reference_lines(spark, awkward.folder).select(
                "view_hour", "clicks"
            )
        )
        != hourly_clicks
    )


def test_distribution_distances_match_known_values(spark):
    schema = "number double, code int, apart int, void int"
    train_df = create_small_dataframe(
        spark, [(1.0, 1, 1, 1), (2.0, 1, 1, 1), (3.0, 2, 1, 1), (4.0, 3, 1, 1)], schema
    )
    scoring_df = create_small_dataframe(
        spark, [(3.5, 1, 2, None), (float("nan"), 4, 2, None)], schema
    )
    assert collect_sorted_rows(
        compute_distribution_distances(
            train_df, scoring_df, Features(("number",), ("code", "apart", "void"))
        )
    ) == [
        ("apart", 4, 2, 0, 0, 1.0),
        ("code", 4, 2, 0, 0, 0.5),
        ("number", 4, 2, 0, 1, 0.75),
        ("void", 4, 2, 0, 2, None),
    ]


def test_forecast_captures_weekly_seasonality_and_zero_fills_missing_days(spark):
    history = {
        "constant": [5] * 17,
        "young": [4] * 3,
        "weekly": [900] * 7 + [3, 0, 0, 0, 0, 0, 30] + [6, 0, 0, 0, 0, 0, 60],
        "ended": [8] * 7 + [0] * 14,
    }
    last_day = date(2024, 1, 31)
    rows = [
        (name, last_day - timedelta(lag), n)
        for name, counts in history.items()
        for lag, n in enumerate(counts[::-1])
    ]
    daily_df = create_small_dataframe(
        spark, rows, "name string, day date, n int"
    ).where("n > 0")

    forecast = to_pandas(forecast_daily(daily_df, "name", "day", "n", horizon=8))

    assert set(forecast["day"]) == {
        last_day + timedelta(days_ahead) for days_ahead in range(1, 9)
    }
    assert forecast.sort_values("day").groupby("name")["estimate"].agg(
        list
    ).to_dict() == {
        "constant": pytest.approx([5] * 8),
        "young": pytest.approx([4] * 8),
        "weekly": pytest.approx([5, 0, 0, 0, 0, 0, 50, 5]),
        "ended": [0] * 8,
    }


def test_daily_click_forecast_appends_seven_days_to_actuals(spark, site):
    result = dashboards.forecast_daily_clicks(spark, site.folder)
    expected = site.query(DAILY_CLICKS_PER_PARENT_SQL)
    assert_same_rows(
        result.where("indicator = 'Actual' AND estimate IS NULL").select(
            *expected.column_names
        ),
        expected,
    )
    max_clicks = expected.to_pandas().groupby("parent_category_id")["clicks"].max()
    forecast = to_pandas(result.where("indicator = 'Estimate' AND clicks IS NULL"))
    estimates = forecast.groupby("parent_category_id")["estimate"]
    assert estimates.size().to_dict() == dict.fromkeys(max_clicks.index, 7)
    assert (estimates.min() >= 0).all() and (estimates.max() <= max_clicks + 1e-9).all()


def test_sql_statements_are_case_insensitive_and_bind_parameters(spark, awkward):
    statements = {
        "Cheap": "SELECT AD_ID FROM Ads WHERE Price = :price",
        "counted": "SELECT count(ad_id) FROM cheap",
    }
    assert collect_sorted_rows(
        exploration.run_sql_statements(
            spark, awkward.folder, statements, {"price": "100"}
        )
    ) == [(1,)]
    assert collect_sorted_rows(
        exploration.run_sql_statements(
            spark, awkward.folder, statements, {"price": "' OR ''='"}
        )
    ) == [(0,)]


@pytest.mark.parametrize(
    "statement", ["SELECT * FROM nowhere", "SELECT nothing FROM ads"]
)
def test_unknown_table_or_column_raises_analysis_exception(spark, awkward, statement):
    workspace = SqlWorkspace(Tables(spark, awkward.folder))
    workspace.name_result("Numbers", spark.range(3))
    assert {"ads", "numbers", "visits"} <= set(workspace.table_names())
    with pytest.raises(AnalysisException):
        workspace.run(statement)


def test_design_matrix_uses_all_non_label_columns_when_features_is_none(spark, awkward):
    terms = collect_sorted_rows(
        features.design_matrix(spark, awkward.folder, features=None)
        .select("column_no", "term")
        .distinct()
    )
    assert [column_no for column_no, _ in terms] == list(range(1, len(terms) + 1))
    feature_names = list(dict.fromkeys(term.split("=")[0] for _, term in terms))
    assert feature_names == ["price", "hist_ctr", *features.FACTOR_COLUMNS]


def test_validation_writes_each_impression_once_and_unchanged(spark, awkward, tmp_path):
    reasons_df = (
        quality.validate_impressions(spark, awkward.folder, str(tmp_path))
        .select("reason")
        .distinct()
    )
    valid_df, rejected_df = (
        read_output_table(spark, tmp_path, f"{name}_impressions")
        for name in ("sound", "quarantined")
    )
    assert reasons_df.count() == 8
    assert_same_rows(
        valid_df.union(rejected_df.drop("reason")),
        awkward.query("FROM impressions WHERE object_type = 3"),
    )


@pytest.mark.parametrize(
    ("columns", "fault"),
    [(["id AS ad_id"], "missing"), (["id AS ad_id", "'1' AS is_context"], "string")],
)
def test_schema_mismatch_fails_before_writing_output(spark, tmp_path, columns, fault):
    dataset = Dataset.of(tmp_path / "tables")
    spark.range(1).selectExpr(*columns).write.parquet(
        f"{dataset.folder}/ads.parquet", mode="overwrite"
    )
    with pytest.raises(SchemaError, match=f"is_context should be int but is {fault}"):
        quality.validate_impressions(spark, dataset.folder, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_renamed_column_fails_only_dependent_jobs(spark, tmp_path):
    dataset = Dataset.of(tmp_path)
    renamed_df = spark.range(1).selectExpr(
        "id AS ad_id", "id AS category", "1 AS is_context"
    )
    renamed_df.write.parquet(f"{dataset.folder}/ads.parquet", mode="overwrite")
    assert exploration.click_ratio_by_ad_kind(spark, dataset.folder).count() == 0
    with pytest.raises(AnalysisException, match="category_id"):
        dashboards.click_explorer(spark, dataset.folder)


def test_undeclared_tables_and_columns_are_discovered_after_write(spark, tmp_path):
    dataset = Dataset.of(
        tmp_path, impressions=[(1, 2, 0, 7, 3, 0.5, 1)], searches=[(2, 4)], users=[(4,)]
    )
    assert ("ads", 7, 0) in collect_sorted_rows(
        exploration.list_tables(spark, dataset.folder)
    )
    for name in ("ads", "notes"):
        df = spark.range(2).selectExpr(
            "id AS ad_id", "'red' AS colour", "'top' AS position"
        )
        df.write.parquet(f"{dataset.folder}/{name}.parquet", mode="overwrite")

    assert {("ads", 3, 2), ("notes", 3, 2), ("users", 4, 1)} < set(
        collect_sorted_rows(exploration.list_tables(spark, dataset.folder))
    )
    statements = {"colours": "SELECT ads.colour FROM ads JOIN Notes USING (ad_id)"}
    assert (
        collect_sorted_rows(
            exploration.run_sql_statements(spark, dataset.folder, statements)
        )
        == [("red",)] * 2
    )
    wide_df = exploration.clicked_impressions_wide(spark, dataset.folder)
    assert collect_sorted_rows(
        wide_df.select("colour", "ad_position", "impression_position")
    ) == [("red", "top", 7)]


def test_sql_workspace_isolates_temp_views_and_inherits_session_config(spark, awkward):
    spark.range(3).createTempView("users")
    try:
        workspace = SqlWorkspace(Tables(spark, awkward.folder))
        workspace.name_result("numbers", spark.table("users"))
        counts = workspace.run(
            "SELECT (SELECT count(*) FROM users), count(*), current_timezone() FROM numbers"
        )
        assert counts.first() == (
            len(awkward.rows("users")),
            3,
            spark.conf.get("spark.sql.session.timeZone"),
        )
        assert spark.table("users").columns == ["id"] and not spark.catalog.tableExists(
            "numbers"
        )
    finally:
        spark.catalog.dropTempView("users")
