"""Principal components of the standardised features (Hotelling 1933)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.functions.values import has_finite_features
from floorwatch.models.scaler import Scaler, scaler_aggregates
from floorwatch.operators.outliers import verdict_counts
from floorwatch.schemas import FEATURES
from floorwatch.sources.local import create_local_dataframe


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit axes by descending variance, each signed so that its largest loading is positive."""

    scaler: Scaler
    training_rows: int
    axes: list[list[float]]
    variance_ratios: list[float]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per `component` (1-based) with its loadings and `variance_ratio`."""
        names = [f"{feature}_loading" for feature in self.scaler.features] + [
            "variance_ratio"
        ]
        rows = [
            dict(zip(names, [*axis, ratio]), component=index)
            for index, (axis, ratio) in enumerate(
                zip(self.axes, self.variance_ratios), start=1
            )
        ]
        fields = ", ".join(f"{name} double" for name in names)
        return create_local_dataframe(spark, rows, f"component int, {fields}")


def fit_pca(readings: DataFrame, features: Sequence[str] = FEATURES) -> PrincipalAxes:
    """Fit the scaler and principal axes on rows with finite features, in a single aggregation."""
    num_features = len(features)
    lower_indices = np.tril_indices(num_features)
    covariance_exprs = F.array(
        *(F.covar_pop(features[i], features[j]) for i, j in zip(*lower_indices))
    )
    valid_df = readings.filter(has_finite_features(features))
    row_count, means, scales, moments = valid_df.agg(
        *scaler_aggregates(features), covariance_exprs
    ).first()

    scaler = Scaler(tuple(features), tuple(means), tuple(scales))
    covariance = np.zeros((num_features, num_features))
    if row_count:
        covariance[lower_indices] = [
            cov / scales[i] / scales[j] for cov, i, j in zip(moments, *lower_indices)
        ]
    if not np.isfinite(covariance).all():
        # Products of extreme values overflowed. Standardised values cannot, so recompute from them.
        scaled_features = scaler.columns()
        covariance_exprs = (
            F.covar_pop(scaled_features[i], scaled_features[j])
            for i, j in zip(*lower_indices)
        )
        covariance[lower_indices] = valid_df.agg(*covariance_exprs).first()[:]
    variances, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
    variances = variances[::-1].clip(min=0)
    axes = eigenvectors.T[::-1]
    axes = (
        axes
        * np.sign(axes[np.arange(num_features), np.abs(axes).argmax(axis=1)])[:, None]
    )
    ratios = (
        variances / variances.sum()
        if variances.any()
        else np.full(num_features, 1 / num_features)
    )
    return PrincipalAxes(scaler, row_count, axes.tolist(), ratios.tolist())


def project_pca(
    readings: DataFrame, pca: PrincipalAxes, components: int = 3, prefix: str = "pca"
) -> DataFrame:
    """Return valid rows with their leading components (not whitened) as numbered columns."""
    scaled_features = pca.scaler.columns()
    projections = {
        f"{prefix}{index}": sum(
            z * loading for z, loading in zip(scaled_features, axis)
        )
        for index, axis in enumerate(pca.axes[:components], start=1)
    }
    return readings.filter(has_finite_features(pca.scaler.features)).withColumns(
        projections
    )


def pca_density_grid(
    readings: DataFrame, pca: PrincipalAxes, cell_size: float = 0.25
) -> DataFrame:
    """Count predictions per non-empty cell of a grid over the first two components."""
    return (
        project_pca(readings, pca, components=2)
        .groupBy(
            F.floor(F.col("pca1") / cell_size).alias("cell_x"),
            F.floor(F.col("pca2") / cell_size).alias("cell_y"),
        )
        .agg(*verdict_counts())
    )
