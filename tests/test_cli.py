"""End-to-end CLI tests, from initial training through streaming and querying."""

import pytest

from floorwatch.cli import main
from floorwatch.sources.dataset import table_path
from floorwatch.sources.tables import scan_readings
from tests import naive
from tests.support import load


def run(*command, **options):
    main(
        [
            *command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ([], "check-drift"),
        (["query"], "drift_report"),
        (["query", "outliers_count"], "--now"),
    ],
)
def test_help_lists_commands_and_options(capsys, command, expected):
    with pytest.raises(SystemExit, match="0"):
        run(*command, "--help")
    assert expected in capsys.readouterr().out


def test_query_accepts_arguments_and_saves_result(spark, awkward_dir, tmp_path):
    run(
        "query",
        "latest_anomalies",
        data_dir=awkward_dir,
        limit=3,
        save_to=tmp_path / "out",
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_invalid_argument_exits_with_error_message(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(
            "outliers-count",
            table=table_path(awkward_dir, "scored_readings"),
            time_range="5s",
        )
    assert "digits followed by m, h or d" in capsys.readouterr().err


def test_end_to_end_training_and_streaming_ingestion(
    spark, awkward_dir, tmp_path, capsys
):
    snapshot, store, backup, table = (
        tmp_path / name for name in ("csv", "store", "bak", "table")
    )
    run("export", table=table_path(awkward_dir, "training_snapshot"), snapshot=snapshot)
    run(
        "train",
        "--promote",
        snapshot=snapshot,
        store=store,
        trees=20,
        contamination=0.1,
    )
    model_id = capsys.readouterr().out.split()[-1]
    run("backup", snapshot=snapshot, store=store, model=model_id, output=backup)
    run("restore", backup=backup, table=table, quarantine=tmp_path / "refused")
    restored_count = scan_readings(spark, table).count()

    source_options = f"path={table_path(awkward_dir, 'sensor_*')}"
    paths = {"store": store, "table": table, "output": tmp_path / "stream"}
    run(
        "stream",
        job="score-and-store",
        source="parquet",
        options=source_options,
        **paths,
    )
    latest_date = max(
        row["record_date"] for row in scan_readings(spark, table).collect()
    )
    run("compact", table=table, day=latest_date)

    valid_messages = naive.filter_valid_messages(load(awkward_dir, "sensor_messages"))
    stored_df = scan_readings(spark, table)
    assert stored_df.filter("msg_offset IS NULL").count() == restored_count > 0
    assert stored_df.filter("msg_offset IS NOT NULL").count() == len(valid_messages)
    run("latest-anomalies", table=table, limit=1)
    assert model_id in capsys.readouterr().out
