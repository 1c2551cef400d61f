"""Strict parsing of potentially corrupt CSV backup lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.values import is_finite
from floorwatch.schemas import FEATURES, READING_COLUMNS, READING_KEY

# Spark's CSV reader and casts accept values that are invalid in a backup (padding, "yes", "1.5f",
# stray quotes), so each field is validated against a regex before casting.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"


def parse_backup_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into reading columns and add `reject_reason` (null for valid lines)."""
    terminated_line = F.concat("line", F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{FIELD_PATTERN}),){{{len(READING_COLUMNS)}}}\z"
    )
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({FIELD_PATTERN}),")), _unquote
    )
    # Explode a single-element array so downstream filters reuse the split without recomputing it.
    split_df = lines.withColumn(
        "_fields", F.explode(F.array(F.when(is_well_formed, fields)))
    )

    raw_columns = {
        name: F.col("_fields")[index] for index, name in enumerate(READING_COLUMNS)
    }
    utc_string = F.concat(
        _null_unless_matches(raw_columns["record_time"], TIMESTAMP_PATTERN), F.lit("Z")
    )
    typed_columns = raw_columns | {
        "record_time": utc_string.try_cast("timestamp"),
        "is_outlier": _null_unless_matches(
            raw_columns["is_outlier"], BOOLEAN_PATTERN
        ).cast("boolean"),
    }
    for feature in FEATURES:
        number = _null_unless_matches(raw_columns[feature], NUMBER_PATTERN).cast(
            "double"
        )
        typed_columns[feature] = F.when(is_finite(number), number)

    reason = F.when(F.col("_fields").isNull(), "malformed")
    for name in READING_COLUMNS:
        expects_value = (
            F.lit(True) if name in READING_KEY else raw_columns[name].isNotNull()
        )
        reason = reason.when(expects_value & F.col(name).isNull(), f"invalid_{name}")
    return (
        split_df.withColumns(typed_columns)
        .withColumn("reject_reason", reason)
        .drop("_fields")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text)
