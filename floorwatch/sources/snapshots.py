"""CSV exports of the readings table, used as training snapshots and as backups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.schemas import READING_COLUMNS, READINGS_SCHEMA
from floorwatch.sources.folders import Folder
from floorwatch.sources.tables import scan_readings

# Spark's defaults trim whitespace, truncate timestamps to milliseconds and backslash-escape quotes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# IDs and timestamps repeat across rows, so even gzip's fastest level compresses well.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Gzip files are not splittable, so limit the rows per file to keep reads parallel.
ROWS_PER_FILE = 100_000


def export_snapshot(readings: DataFrame, location: str) -> str:
    """Write the readings as gzipped CSV files with headers and return the output path.

    Each export is a new version under `location`. Once committed, it supersedes the previous
    version for readers of `location`. The returned folder is immutable.
    """
    writer = readings.select(*READING_COLUMNS).write.format("csv")
    writer = writer.options(
        **CSV_OPTIONS,
        **COMPRESSION,
        timestampFormat=TIME_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    return Folder(readings.sparkSession, location).publish_version(writer).location


def read_snapshot(
    spark: SparkSession, location: str, file_format: str = "csv"
) -> DataFrame:
    """Read the latest export at `location`, other CSV files with headers, or a Parquet table.

    A record that does not match the schema fails the read; use `restore_backup` for corrupt files.
    Large uncompressed files are split across tasks, unless a quoted field contains a line break.
    """
    if file_format == "parquet":
        return scan_readings(spark, location).select(*READING_COLUMNS)
    if file_format != "csv":
        raise ValueError(f"a snapshot is csv or parquet, not {file_format!r}")
    snapshot_path = Folder(spark, location).newest_version().location
    has_unclosed_quote = F.col("value").contains('"') & (
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    is_multiline = (
        not spark.read.text(snapshot_path).filter(has_unclosed_quote).isEmpty()
    )
    reader = spark.read.schema(READINGS_SCHEMA).options(
        **CSV_OPTIONS, multiLine=is_multiline, mode="FAILFAST", enforceSchema="false"
    )
    return reader.csv(snapshot_path)
