"""Compare each reading with the weighted moving average of its station's previous readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.values import has_finite_features
from floorwatch.operators.ordering import with_row_number

# Expected value of each feature when a station has no history yet.
PRIORS = {"humidity": 60.0, "noise_level": 50.0, "temperature": 25.0}
HISTORY_SIZE = 300
# Weights increase linearly from 1 for the oldest reading to 1 + WEIGHT_INCREASE for the newest.
WEIGHT_INCREASE = 0.5
EPSILON = 1e-9
BLOCKS_PER_CHUNK = 12


def weighted_trailing_mean(
    readings: DataFrame,
    order: str = "record_time",
    priors: Mapping[str, float] = PRIORS,
    keep: int = HISTORY_SIZE,
) -> DataFrame:
    """Return readings with finite features, adding `X_mean` and `X_residual` for each feature X.

    A station's rows are split into blocks of `keep`, so a row's history is a suffix of the previous
    block plus a prefix of its own. Both are running sums, which cost O(1) per row versus O(keep)
    for a sliding frame, and an extreme value cannot affect rows once it has left their window.
    Each task processes a few blocks plus a copy of the preceding one, regardless of station skew.
    """
    if keep < 1:
        raise ValueError(f"the history must hold at least one reading, got {keep}")
    chunked = _assign_overlapping_chunks(
        readings.filter(has_finite_features(list(priors))), order, keep
    )
    block_window = Window.partitionBy("station_id", "_chunk", "_block")
    suffix_window = block_window.orderBy(F.desc("_slot")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_window = Window.partitionBy("station_id", "_chunk").orderBy("_block", "_slot")

    offset = F.col("_slot")
    history_len = F.least(F.col("position") - 1, F.lit(keep))
    terms = {f"{feature}_sum": F.col(feature) for feature in priors}
    terms |= {f"{feature}_moment": F.col(feature) * offset for feature in priors}
    running_sums = (
        chunked.withColumns(
            {f"{name}_tail": F.sum(x).over(suffix_window) for name, x in terms.items()}
        )
        .withColumns(
            {f"{name}_head": F.sum(x).over(prefix_window) for name, x in terms.items()}
        )
        .withColumns(
            {
                f"{name}_tail": F.lag(f"{name}_tail", keep, 0).over(chunk_window)
                for name in terms
            }
        )
    )

    output_cols = []
    for feature, prior in priors.items():
        prefix = F.zeroifnull(f"{feature}_sum_head")
        suffix = F.col(f"{feature}_sum_tail")
        moment = F.zeroifnull(f"{feature}_moment_head") + F.col(
            f"{feature}_moment_tail"
        )
        # Moments use offsets within a block; rebase them to the oldest reading in the window.
        moment += (history_len - offset) * prefix - offset * suffix
        weighted = (
            (prefix + suffix + WEIGHT_INCREASE * moment / (history_len - 1))
            / (1 + WEIGHT_INCREASE / 2)
            / history_len
        )
        mean = (
            F.when(history_len == 0, prior)
            .when(history_len == 1, prefix + suffix)
            .otherwise(weighted)
        )
        residual = F.col(feature) - mean
        residual = F.when(F.abs(residual) < EPSILON, 0.0).otherwise(residual)
        output_cols += [
            mean.alias(f"{feature}_mean"),
            residual.alias(f"{feature}_residual"),
        ]
    return running_sums.filter("NOT _copy").select(*readings.columns, *output_cols)


def _assign_overlapping_chunks(readings: DataFrame, order: str, keep: int) -> DataFrame:
    """Assign each row a block, offset and chunk, and copy each chunk's last block into the next."""
    chunk_expr = f"_block DIV {BLOCKS_PER_CHUNK}"
    next_block_chunk_expr = f"(_block + 1) DIV {BLOCKS_PER_CHUNK}"
    return (
        with_row_number(readings, [order], by=["station_id"])
        .selectExpr("*", f"(position - 1) DIV {keep} AS _block")
        .selectExpr("*", f"(position - 1) % {keep} AS _slot")
        .selectExpr(
            "*", f"explode(sequence({chunk_expr}, {next_block_chunk_expr})) AS _chunk"
        )
        .selectExpr("*", f"_chunk != {chunk_expr} AS _copy")
        .repartition("station_id", "_chunk")
    )
