"""Tests for writing, updating, exporting and restoring the readings table."""

import csv
import gzip
from datetime import date
from functools import partial
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from floorwatch.models.store import ModelStore
from floorwatch.operators.readings import filter_time_range
from floorwatch.plans import backups, maintenance
from floorwatch.queries import tables
from floorwatch.schemas import READING_COLUMNS, WRITES_SCHEMA
from floorwatch.sources.folders import Folder
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.scratch import create_scratch_folder, scratch_scope
from floorwatch.sources.snapshots import export_snapshot, read_snapshot
from floorwatch.sources.tables import DailyTable, scan_readings
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    load,
    make_reading,
    create_readings_df,
    rows_of,
)

ROWS = [
    make_reading(name, at(second, day))
    for name in "ab"
    for day in (0, 1)
    for second in (1, 7200)
]


def read_stored_rows(table) -> list[dict]:
    return rows_of(table.rows().select(*READING_COLUMNS))


@pytest.fixture
def table(spark, tmp_path):
    return maintenance.build_scored_table(
        create_readings_df(spark, ROWS), f"{tmp_path}/my table"
    )


def test_table_build_is_idempotent_in_storage_and_catalog(spark, tmp_path):
    for _ in range(2):
        table = maintenance.build_scored_table(
            create_readings_df(spark, ROWS),
            f"{tmp_path}/plant's table",
            "plant.readings",
        )
    assert_same_rows(read_stored_rows(table), ROWS)
    assert_same_rows(spark.table("plant.readings").select(*READING_COLUMNS), ROWS)
    with pytest.raises(ValueError, match="another table"):
        DailyTable(spark, f"{tmp_path}/elsewhere").create("plant.readings")


def test_files_are_sorted_by_station_and_descending_time(spark, table):
    stored_df = table.read().select("*", F.input_file_name().alias("file"))
    for rows in naive.group_by(rows_of(stored_df), lambda row: row["file"]).values():
        assert rows == sorted(
            rows, key=lambda r: (r["station_id"], -r["record_time"].timestamp())
        )


def test_time_range_filter_prunes_date_partitions(spark, table, tmp_path):
    recent_df = filter_time_range(
        scan_readings(spark, table.folder.location), "1h", at(7200, 1)
    )
    # Corrupt the out-of-range partition so the query fails unless it is pruned.
    for file in tmp_path.rglob("record_date=2025-04-04/*.parquet"):
        file.write_bytes(b"not parquet")
    assert recent_df.count() == 2


def test_apply_writes_is_idempotent_and_preserves_existing_files(
    spark, table, tmp_path
):
    updated_row = make_reading("a", at(1), None, outlier=None)
    missing_key_row = make_reading("", at())
    writes = [
        dict(updated_row, write_id=2),
        dict(ROWS[0], write_id=1),
        dict(missing_key_row, write_id=3),
    ]
    original_files = set(table.read().inputFiles())

    for _ in range(2):
        maintenance.apply_writes(
            table,
            create_local_dataframe(spark, writes, WRITES_SCHEMA),
            f"{tmp_path}/refused",
        )

    assert_same_rows(read_stored_rows(table), [updated_row, *ROWS[1:]])
    assert original_files < set(table.read().inputFiles())
    assert_same_rows(
        Folder(spark, f"{tmp_path}/refused").newest_version().read(WRITES_SCHEMA),
        writes[2:],
    )


def test_upsert_writes_only_incoming_rows_and_is_visible_in_sql(spark, table, tmp_path):
    updated_row = make_reading("a", at(1), 1.0)
    inserted_row = make_reading("c", at(days=9))
    writes = [dict(row, write_id=1) for row in (updated_row, inserted_row)]

    table.create("plant.upserted").upsert(
        create_local_dataframe(spark, writes, WRITES_SCHEMA)
    )

    assert spark.read.parquet(table.folder.newest_version().location).count() == len(
        writes
    )
    for _ in range(2):
        catalog_df = spark.table("plant.upserted").select(*READING_COLUMNS)
        assert_same_rows(catalog_df, [updated_row, inserted_row, *ROWS[1:]])
        table.compact([date(2025, 4, 4)])


def test_commit_does_not_list_previous_versions(spark, table, monkeypatch):
    patterns, original_glob = [], Folder.glob
    monkeypatch.setattr(
        Folder, "glob", lambda self, p: patterns.append(p) or original_glob(self, p)
    )
    table.append(create_readings_df(spark, [make_reading("c", at(5))]), "batch-1")
    assert {pattern.partition("/")[0] for pattern in patterns} == {"version=2"}


def test_failed_write_leaves_table_unchanged(table, tmp_path):
    def inject_failure(df):
        return df.withColumn(
            "humidity", F.raise_error(F.lit("stopped midway")).cast("double")
        )

    with pytest.raises(Exception, match="stopped midway"):
        table.rewrite_days([date(2025, 4, 4)], inject_failure)
    assert_same_rows(read_stored_rows(table), ROWS)
    assert not list(tmp_path.rglob("_staging*"))


def test_conflicting_rewrite_fails_and_preserves_concurrent_append(spark, table):
    appended_row = make_reading("c", at(5))

    def append_concurrently(df):
        table.append(create_readings_df(spark, [appended_row]), "other-job")
        return df

    with pytest.raises(FileExistsError):
        table.rewrite_days([date(2025, 4, 4)], append_concurrently)
    assert_same_rows(read_stored_rows(table), [*ROWS, appended_row])


def test_rewrite_allows_concurrent_append_to_another_partition(spark, table):
    appended_row = make_reading("c", at(5, days=1))

    def append_concurrently(df):
        table.append(create_readings_df(spark, [appended_row]), "other-job")
        return df

    table.rewrite_days([date(2025, 4, 4)], append_concurrently)
    assert_same_rows(read_stored_rows(table), [*ROWS, appended_row])


@pytest.mark.parametrize(
    "merge", [DailyTable.upsert, partial(maintenance.merge_into, order="write_id")]
)
def test_stale_write_does_not_overwrite_newer_row_after_compaction(spark, table, merge):
    newer_row = make_reading("a", at(1), 2.0)
    older_row = make_reading("a", at(1), 1.0)
    for write in (dict(newer_row, write_id=2), dict(older_row, write_id=1)):
        merge(table, create_local_dataframe(spark, [write], WRITES_SCHEMA))
        table.compact([date(2025, 4, 4)])
    assert_same_rows(read_stored_rows(table), [newer_row, *ROWS[1:]])


def test_append_is_idempotent_after_compaction(spark, table):
    batch_df = create_readings_df(spark, [make_reading("c", at(5))])
    table.append(batch_df, "batch-1")
    table.compact([date(2025, 4, 4)])
    table.append(batch_df, "batch-1")
    assert_same_rows(read_stored_rows(table), ROWS + rows_of(batch_df))
    assert [path.split("/")[-3:] for path in table.superseded()] == [
        ["version=1", "write=replace", "record_date=2025-04-04"],
        ["version=2", "write=append-batch-1", "record_date=2025-04-04"],
    ]


def test_rollup_refresh_overwrites_only_affected_hours(spark, tmp_path):
    maintenance.refresh_hourly_rollup(create_readings_df(spark, ROWS), str(tmp_path))
    corrected_df = create_readings_df(
        spark, [make_reading("a", at(1)), make_reading("a", at(2))]
    )

    rollup = rows_of(
        maintenance.refresh_hourly_rollup(corrected_df, str(tmp_path)).rows()
    )

    assert len(rollup) == len(ROWS) - 1
    assert [row["readings"] for row in rollup if row["hour_start"] == at()] == [2]


def test_repeated_rescoring_writes_no_new_files(spark, table, awkward_dir):
    model = ModelStore(spark, awkward_dir).load_model()
    maintenance.rescore_stale_readings(table, model)
    files = set(table.read().inputFiles())

    maintenance.rescore_stale_readings(table, model)

    assert set(table.read().inputFiles()) == files
    assert [row["model_id"] for row in table.rows().collect()] == [
        model.model_id
    ] * len(ROWS)


@pytest.mark.parametrize("more_names", [["y\nz", "c\r\nd\r"], ["\0", 'e,"f"']])
def test_snapshot_round_trips_and_supersedes_previous_version(
    spark, tmp_path, more_names
):
    names = [
        "station_id",
        " a ",
        "#b",
        '"\0',
        "x\\",
        *more_names,
        "\ufeffe",
        "null",
        "\t",
    ]
    numbers = [
        None,
        nan,
        inf,
        -inf,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        -0.0,
        1e22,
        1e-7,
    ]
    rows = [
        make_reading(
            name, at(0.000001 * i, -9999 * i), number, outlier=None, model=name
        )
        for i, (name, number) in enumerate(zip(names, numbers))
    ]
    first_snapshot_path = export_snapshot(
        create_readings_df(spark, ROWS), str(tmp_path)
    )
    export_snapshot(create_readings_df(spark, rows), str(tmp_path))

    assert_same_rows(read_snapshot(spark, str(tmp_path)), rows, tolerance=0)
    assert_same_rows(read_snapshot(spark, first_snapshot_path), ROWS)


def test_large_snapshot_file_is_split_across_partitions(spark, tmp_path):
    line = '"a, ""7""",2025-04-04 00:00:01,60,50,25,False,m\n'
    (tmp_path / "one.csv").write_text(",".join(READING_COLUMNS) + "\n" + line * 60_000)
    partition_counts = (
        read_snapshot(spark, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_counts) > 1
    assert sum(row["count"] for row in partition_counts) == 60_000


def test_export_writes_gzipped_csv_files_readable_in_parallel(spark, tmp_path):
    readings_df = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "concat('station_', id div 1000) AS station_id",
        "timestamp_seconds(id) AS record_time",
        "60 + randn(1) AS humidity",
        "50 + randn(2) AS noise_level",
        "25 + randn(3) AS temperature",
        "false AS is_outlier",
        "md5('model') AS model_id",
    )
    snapshot_path = export_snapshot(readings_df, str(tmp_path))

    csv_texts = [
        gzip.decompress(file.read_bytes()).decode()
        for file in Path(snapshot_path).glob("part-*")
    ]
    assert [next(csv.reader(text.splitlines())) for text in csv_texts] == [
        list(READING_COLUMNS)
    ] * 2
    assert Folder(spark, snapshot_path).size() < sum(map(len, csv_texts)) / 3
    snapshot_df = read_snapshot(spark, snapshot_path)
    assert snapshot_df.select(F.spark_partition_id()).distinct().count() == 2
    assert snapshot_df.count() == snapshot_df.intersect(readings_df).count() == 150_000


def test_restore_keeps_last_valid_line_per_key(spark, data_dir):
    lines = sorted(load(data_dir, "backup_lines"), key=lambda row: row["line_no"])
    parsed = filter(None, (naive.parse_backup_line(row["line"]) for row in lines))
    expected = {(row["station_id"], row["record_time"]): row for row in parsed}
    assert_same_rows(
        tables.restore_backup(spark, data_dir), list(expected.values()), tolerance=0
    )


def test_restore_reads_files_in_order_and_quarantines_malformed_lines(spark, tmp_path):
    # Create a two-file backup containing one truncated line.
    (tmp_path / "backup").mkdir()
    (tmp_path / "backup/1.csv").write_text(
        "a,2025-04-04 00:00:01,1,50,25,False,m\na,2025-\n"
    )
    (tmp_path / "backup/2.csv").write_text(
        "a,2025-04-04 00:00:01,2,50,25,False,m\na,2025-04-04 00:00:01,3,50,25,False,m\n"
    )
    for _ in range(2):
        table = backups.restore_backup(
            spark, f"{tmp_path}/backup", f"{tmp_path}/table", f"{tmp_path}/refused"
        )

    assert read_stored_rows(table) == [make_reading("a", at(1), 3.0)]
    quarantined_df = spark.read.parquet(
        Folder(spark, f"{tmp_path}/refused").newest_version().location
    )
    assert quarantined_df.collect() == [(2, "a,2025-", "malformed")]


def test_exported_snapshot_can_be_restored(spark, tmp_path):
    export_snapshot(create_readings_df(spark, ROWS), f"{tmp_path}/backup")
    table = backups.restore_backup(
        spark, f"{tmp_path}/backup", f"{tmp_path}/t", f"{tmp_path}/q"
    )
    assert_same_rows(read_stored_rows(table), ROWS)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_path = create_scratch_folder(spark, "before")
    with scratch_scope():
        scoped_path = create_scratch_folder(spark, "inside")
    assert [Folder(spark, path).exists() for path in (unscoped_path, scoped_path)] == [
        True,
        False,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
