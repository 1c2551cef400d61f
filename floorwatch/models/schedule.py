"""Point-in-time lookup of the active model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.operators.ordering import with_bucket_index


@dataclass(frozen=True)
class ServiceSchedule:
    """Model timeline: `model_ids[i]` is active until `changes[i]`, in epoch microseconds."""

    model_ids: tuple[str, ...]
    changes: tuple[int, ...]

    @classmethod
    def from_promotions(
        cls, default_model_id: str, promotions: Sequence[tuple[str, int]]
    ) -> "ServiceSchedule":
        """Build a schedule from (model ID, timestamp) pairs in promotion order.

        A backdated promotion overrides previous entries with the same or a later timestamp.
        """
        model_ids, changes = [default_model_id], []
        for model_id, promoted_at in promotions:
            while changes and changes[-1] >= promoted_at:
                del model_ids[-1], changes[-1]
            model_ids.append(model_id)
            changes.append(promoted_at)
        return cls(tuple(model_ids), tuple(changes))

    def assign(
        self, df: DataFrame, time_col: str, output_col: str = "model_id"
    ) -> DataFrame:
        """Set `output_col` to the ID of the model active at each row's time, without a join."""
        with_micros = df.withColumn("_micros", F.unix_micros(time_col))
        bounds = [{"_micros": change} for change in self.changes]
        return (
            with_bucket_index(with_micros, ["_micros"], bounds, "_period")
            .withColumn(output_col, F.lit(list(self.model_ids))[F.col("_period")])
            .drop("_micros", "_period")
        )
