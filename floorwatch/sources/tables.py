"""A Parquet table partitioned by UTC date, with atomic writes."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from floorwatch.functions.clock import utc_date
from floorwatch.schemas import (
    READING_COLUMNS,
    READING_KEY,
    READINGS_SCHEMA,
    STORED_READINGS_SCHEMA,
)
from floorwatch.sources.folders import Folder, read_parquet

REPLACE, UPSERT = "replace", "upsert"
PARTITION_SCHEMA = "version int, write string, record_date date"
_MERGE_KEY = (*READING_KEY, "record_date")
_MERGE_CONDITION = " AND ".join(
    f"settled.{name} = pending.{name}" for name in _MERGE_KEY
)
_LATEST_ROW_COLUMNS_SQL = ", ".join(
    name if name in _MERGE_KEY else f"winner.{name}"
    for name in ("msg_offset", *READING_COLUMNS, "write_id", "record_date")
)
# Merge pending upserts into the stored readings. Only keys with a pending upsert are aggregated.
MERGED_READINGS_SQL = f"""
WITH pending AS (SELECT * EXCEPT (version, write) FROM {{files}} WHERE write = '{UPSERT}'),
     settled AS (SELECT * EXCEPT (version, write) FROM {{files}} WHERE write != '{UPSERT}'),
     contenders AS (
         SELECT * FROM pending UNION ALL
         SELECT settled.* FROM settled SEMI JOIN pending ON {_MERGE_CONDITION})
SELECT settled.* FROM settled ANTI JOIN pending ON {_MERGE_CONDITION}
UNION ALL
SELECT {_LATEST_ROW_COLUMNS_SQL} FROM (
    SELECT {", ".join(_MERGE_KEY)}, max_by(struct(*), write_id) AS winner FROM contenders GROUP BY ALL)
"""


class DailyTable:
    """A versioned table partitioned as `version=N/write=W/record_date=D`.

    Rows are sorted by `cluster_by`, then by time descending. Columns omitted from a write are null.

    Each write commits a new version containing only the affected days. Reading a day returns its
    latest replacement plus subsequent appends, so the previous state stays readable until a write
    commits. Concurrent writers are supported: a rewrite fails, and can be retried, if another job
    wrote to one of its days in the meantime.

    Versions are immutable and numbered consecutively, so a long-running job lists only new
    versions and the cost of a write does not grow with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str = STORED_READINGS_SCHEMA,
        time_column: str = "record_time",
        cluster_by: str = "station_id",
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema
        self.time_column = time_column
        self.cluster_by = cluster_by
        self.name = None
        self._newest: int | None = None
        self._live: dict[str, list[str]] = {}
        self._last_appends: dict[str, str] = {}

    def create(self, name: str | None = None) -> "DailyTable":
        """Create the table if absent. If given a `namespace.table` name, add it to the catalog."""
        (self.folder / "version=0").create()
        if name:
            self._register(name)
        return self

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default), including `record_date` for partition pruning."""
        live_partitions = self._live_partitions(days)
        root = self.folder.location
        paths = [f"{root}/{path}" for path in live_partitions]
        raw_df = read_parquet(
            self.spark, f"{self.schema}, {PARTITION_SCHEMA}", paths, basePath=root
        )
        if any(f"/write={UPSERT}/" in path for path in live_partitions):
            return self.spark.sql(MERGED_READINGS_SQL, files=raw_df)
        return raw_df.drop("version", "write")

    def rows(self, days: Collection[date] | None = None) -> DataFrame:
        """Like `read`, but without the `record_date` partition column."""
        return self.read(days).drop("record_date")

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct UTC dates in `df`. Their low cardinality makes collecting safe."""
        return [
            row[0] for row in df.select(utc_date(self.time_column)).distinct().collect()
        ]

    def append(self, df: DataFrame, idempotency_key: str) -> None:
        """Append the rows, unless `idempotency_key` (WRITER-BATCH) is that writer's latest."""
        self._catch_up()
        if f"append-{idempotency_key}" not in self._last_appends.values():
            self._commit(df, f"append-{idempotency_key}")

    def upsert(self, updates: DataFrame) -> None:
        """Upsert into a readings table, keeping the row with the highest `write_id` per key.

        Only the updates are written. They are merged on read until `compact` persists the result.
        """
        self._commit(updates, UPSERT)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`."""
        self._commit(df, REPLACE)

    def rewrite_days(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given days with `transform`, which must return at least one row per day."""
        initial_partitions = self._live_partitions(days)

        def check_for_conflicts() -> None:
            if self._live_partitions(days) != initial_partitions:
                raise FileExistsError(
                    f"another job wrote the same days of {self.folder.location}"
                )

        if days:
            self._commit(transform(self.rows(days)), REPLACE, check_for_conflicts)

    def compact(self, days: Collection[date]) -> None:
        """Compact the given days' small appends and upserts into fewer sorted files."""
        self.rewrite_days(days, lambda df: df)

    def superseded(self) -> list[str]:
        """Return superseded partition paths, which can be deleted once no running job reads them."""
        all_partitions = self.folder.glob("version=*/write=*/record_date=*")
        live_partitions = set(self._live_partitions())
        return [
            f"{self.folder.location}/{path}"
            for path in all_partitions
            if path not in live_partitions
        ]

    def _commit(
        self, df: DataFrame, operation: str, pre_commit_check: Callable = lambda: None
    ) -> None:
        columns = (
            field.name if field.name in df.columns else _null_column(field)
            for field in StructType.fromDDL(self.schema)
        )
        dated_df = df.select(*columns, utc_date(self.time_column).alias("record_date"))
        # Range partitioning spreads a skewed day or station across files. The row hash acts as a
        # salt for the rows of a micro-batch, which share a timestamp.
        sort_keys = ["record_date", self.cluster_by, F.desc(self.time_column)]
        row_hash = F.hash(
            *(name for name, dtype in dated_df.dtypes if not dtype.startswith("map"))
        )
        sorted_df = dated_df.repartitionByRange(
            *sort_keys, row_hash
        ).sortWithinPartitions(*sort_keys)
        writer = sorted_df.write.format("parquet").partitionBy("record_date")

        def resolve_version() -> Folder:
            version = self.folder / f"version={self._catch_up() + 1}"
            pre_commit_check()
            return version

        self.folder.publish_version(writer, f"write={operation}", resolve_version)
        self._catch_up()

    def _catch_up(self) -> int:
        """Load versions committed since the last refresh and return the latest version number."""
        if self._newest is None:
            self._newest = max(self.folder.numbers("version"), default=0)
            self._take_in("version=*")
        while (self.folder / f"version={self._newest + 1}").exists():
            self._newest += 1
            self._take_in(f"version={self._newest}")
        return self._newest

    def _take_in(self, version_glob: str) -> None:
        def list_partitions(pattern: str) -> list[tuple]:
            entries = (
                (*_partition_values(path), path) for path in self.folder.glob(pattern)
            )
            return sorted(entry for entry in entries if entry[0] <= self._newest)

        for _, operation, _ in list_partitions(f"{version_glob}/write=append-*"):
            self._last_appends[operation.rpartition("-")[0]] = operation
        added, dropped = set(), set()
        for _, operation, day, path in list_partitions(
            f"{version_glob}/write=*/record_date=*"
        ):
            if operation == REPLACE:
                dropped.update(self._live.pop(day, ()))
            self._live.setdefault(day, []).append(path)
            added.add(path)
        if self.name:
            self._update_catalog(added, dropped)

    def _live_partitions(self, days: Collection[date] | None = None) -> list[str]:
        self._catch_up()
        selected_days = (
            self._live if days is None else {day.isoformat() for day in days}
        )
        return [
            path for day in sorted(selected_days) for path in self._live.get(day, ())
        ]

    def _register(self, name: str) -> None:
        """Register `name` as a merge-on-read view over a `NAME_files` table of live partitions."""
        namespace, _, table = name.partition(".")
        if not (namespace.isidentifier() and table.isidentifier()):
            raise ValueError(f"a table name is namespace.table, not {name!r}")
        location = self.folder.qualified()
        files_table = f"{name}_files"
        for existing_table in filter(
            self.spark.catalog.tableExists, (name, files_table)
        ):
            folder_property = self.spark.sql(
                f"SHOW TBLPROPERTIES {existing_table} ('floorwatch.folder')"
            ).first()
            if folder_property["value"] != location:
                raise ValueError(f"{existing_table} already names another table")
        properties_sql = "TBLPROPERTIES ('floorwatch.folder' = {folder})"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {files_table} ({self.schema}) USING parquet "
            f"PARTITIONED BY ({PARTITION_SCHEMA}) LOCATION {{folder}} {properties_sql}",
            folder=location,
        )
        view_sql = MERGED_READINGS_SQL.format(files=files_table)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} {properties_sql} AS {view_sql}",
            folder=location,
        )
        catalog_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {files_table}").collect()
        }
        live_partitions = set(self._live_partitions())
        self.name = name
        self._update_catalog(
            live_partitions - catalog_partitions, catalog_partitions - live_partitions
        )

    def _update_catalog(self, added: set[str], dropped: set[str]) -> None:
        """Add and drop catalog partitions. The table is external, so no files are deleted."""
        if added:
            specs = " ".join(map(_partition_spec, added))
            self.spark.sql(f"ALTER TABLE {self.name}_files ADD IF NOT EXISTS {specs}")
        if dropped:
            specs = ", ".join(map(_partition_spec, dropped))
            self.spark.sql(f"ALTER TABLE {self.name}_files DROP IF EXISTS {specs}")


def _partition_values(path: str) -> tuple:
    version, *other_values = (part.partition("=")[2] for part in path.split("/"))
    return int(version), *other_values


def _null_column(field: StructField) -> Column:
    return F.lit(None).cast(field.dataType).alias(field.name)


def _partition_spec(path: str) -> str:
    values = ("{}='{}'".format(*part.split("=")) for part in path.split("/"))
    return f"PARTITION ({', '.join(values)})"


def scan_readings(spark: SparkSession, location: str) -> DataFrame:
    """Read all readings from a `DailyTable` or from plain Parquet files."""
    table = DailyTable(spark, location)
    if table.folder.numbers("version"):
        return table.read()
    return read_parquet(spark, READINGS_SCHEMA, [location])
