"""Expressions on metric samples' `labels` map. Null, empty and missing labels are equivalent."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(name: Column | str) -> Column:
    """Return the label's value, or '' if it is missing."""
    return F.coalesce(F.try_element_at("labels", F.lit(name)), F.lit(""))


def label_columns(*names: str) -> list[Column]:
    """Extract each label into a column of the same name."""
    return [label(name).alias(name) for name in names]


def label_matches(name: str, pattern: str) -> Column:
    """Check whether the regex matches the label's entire value."""
    return label(name).rlike(rf"\A(?:{pattern})\z")


def label_set(exclude: Sequence[str] = ()) -> Column:
    """Return the non-empty labels as entries sorted by name, for use as a series grouping key."""

    def is_included(entry: Column) -> Column:
        has_value = entry["value"] != ""
        return has_value & ~entry["key"].isin(*exclude) if exclude else has_value

    return F.sort_array(F.filter(F.map_entries("labels"), is_included))


def format_labels(entries: Column | str) -> Column:
    """Format a label set as comma-separated name=value pairs for display."""
    pairs = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return F.array_join(pairs, ",")
