import re
from datetime import date
from pathlib import Path

import pytest

from dewline.cli import main
from dewline.models import climates, early_warning, forecast
from dewline.plans.training import load_model
from dewline.queries import workspace
from dewline.queries.catalog import all_queries
from dewline.sources.archive import ARCHIVED_TABLES
from dewline.streaming.totals import sliding_weeks
from tests.helpers import at, row_multiset, land_config, land_hour


def test_warehouse_lifecycle_end_to_end(landing, warehouse, tmp_path, capsys):
    def run_cli(command: str, *args: str) -> str:
        main(
            [
                command,
                "--warehouse",
                warehouse.folder.root,
                "--now",
                "2025-03-10",
                *args,
            ]
        )
        return capsys.readouterr().out

    landing_args = ("--landing", landing.folder.root)
    land_config(landing, "a,soil,1,0,2025-03-01")
    for hour in (1, 2, 4):
        land_hour(landing, at(9, hour), [("a", at(9, hour), 10.0 * hour, 50.0)] * 2)

    assert (
        run_cli("dry-run", *landing_args, "2025-03-09T00", "2025-03-09T23").count(
            "duplicate_check"
        )
        == 3
    )
    assert not warehouse.telemetry.exists() and warehouse.ledger.read().isEmpty()
    assert "1 hours loaded" in run_cli("run-hour", *landing_args, "2025-03-09T01")
    catch_up_output = run_cli(
        "catch-up", *landing_args, "2025-03-09T01", "2025-03-09T03"
    )
    assert (
        "1 hours loaded, 1 skipped" in catch_up_output
        and "no file for 2025-03-09 03:00" in catch_up_output
    )
    status_output = run_cli("status", *landing_args)
    assert (
        "2025-03-09 03:00:00|missing" in status_output
        and "2025-03-09 04:00:00|pending" in status_output
    )
    assert "rewritten" not in status_output
    run_cli(
        "stream", *landing_args, "ingest", "--checkpoint", str(tmp_path / "checkpoint")
    )
    assert "nothing to do" in run_cli("stage", *landing_args, "load", "2025-03-09T04")
    land_hour(landing, at(9, 1), [])
    assert "2025-03-09 01:00:00|rewritten" in run_cli("status", *landing_args)

    run_cli("compact")
    run_cli("deduplicate")
    assert "1 flags changed" in run_cli("reflag", "--hot", "30")
    run_cli("refresh-means", "--rolling-rows", "2")
    assert row_multiset(
        warehouse.telemetry.read(), "rolling_7d_temp", "anomaly_flag", "ingestion_ts"
    ) == row_multiset(
        [(10.0, False, at(10)), (15.0, False, at(10)), (30.0, True, at(10))]
    )
    assert "1 dates recomputed" in run_cli("summarize")

    reconcile_output = run_cli(
        "reconcile",
        *landing_args,
        "2025-03-09T02",
        "2025-03-09T23",
        "--replay",
        str(tmp_path / "replay")
    )
    assert reconcile_output.count("|complete") == 2
    run_cli("stream", *landing_args, "sliding_weeks")
    assert row_multiset(
        sliding_weeks(warehouse.table("sliding_weeks")), "readings", "anomalies"
    ) == {(3, 1): 7}

    history = row_multiset(warehouse.run_history.read())
    run_cli("compact-logs")
    assert (
        row_multiset(warehouse.run_history.read()) == history
        and warehouse.ledger.read().count() == 3
    )
    assert (
        len(warehouse.folder.files("ledger/part-*"))
        == len(warehouse.load_log.files())
        == 1
    )
    assert "8 commits expired" in run_cli(
        "expire", "--before", "2026-01-01", "--retain", "1"
    )
    assert warehouse.load_log.read().count() == 1


def test_status_output_is_not_truncated(landing, warehouse, capsys):
    for day in (1, 4):
        land_hour(landing, at(day), [])
    main(
        [
            "status",
            "--landing",
            landing.folder.root,
            "--warehouse",
            warehouse.folder.root,
        ]
    )
    assert capsys.readouterr().out.count("|missing") == 71


@pytest.mark.parametrize(
    "job",
    [
        "first_arrivals",
        "rolling_means",
        "calibrated",
        "hourly_means",
        "device_state",
        "sessions",
        "quality_counters",
    ],
)
def test_stream_writes_to_table_named_after_job(landing, warehouse, job):
    land_config(landing, "a,soil,1,0,2025-03-01")
    land_hour(landing, at(1), [("a", at(1), 10.0, 50.0)])
    main(
        [
            "stream",
            job,
            "--landing",
            landing.folder.root,
            "--warehouse",
            warehouse.folder.root,
        ]
    )
    assert warehouse.table(job).read().count() == 1


def test_train_persists_models_for_inference(spark, small_dir):
    warehouse = workspace.restore_warehouse(spark, small_dir, ledger=False)
    with pytest.raises(FileNotFoundError):
        load_model(warehouse, "climates")
    main(
        [
            "train",
            "--warehouse",
            warehouse.folder.root,
            "--since",
            "2025-02-21",
            "--now",
            "2025-03-01",
        ]
    )

    telemetry_df = warehouse.telemetry.read()
    for table_name in ("baselines", "limits", "joint_normals", "humidity_lines"):
        assert not warehouse.table(table_name).read().isEmpty()
    assert min(
        row.first_date for row in warehouse.table("drift").read().collect()
    ) == date(2025, 2, 21)
    assert (
        forecast.backtest(
            warehouse.table("forecast").read(), telemetry_df, at(1)
        ).count()
        >= 100
    )
    assert load_model(warehouse, "climates").transform(
        climates.climate_features(telemetry_df)
    ).first().cluster_id in range(5)
    predictions_df = early_warning.predict_anomaly_probability(
        load_model(warehouse, "early_warning"),
        early_warning.build_hourly_examples(telemetry_df),
    )
    assert 0 < predictions_df.filter("was_anomalous IS NULL").first().probability < 1


def test_query_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "latest_load",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_docs_match_query_catalog_and_archived_tables():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == {
        *all_queries(),
        *ARCHIVED_TABLES,
    }
