"""The anomaly model as a `pyspark.ml` estimator, for use with parameter grids and other stages."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.sql import DataFrame

from floorwatch.models.forest import ForestSettings
from floorwatch.models.scoring import AnomalyModel, anomaly_scores
from floorwatch.models.training import train_model
from floorwatch.schemas import FEATURES, READING_KEY


class IsolationForestModel(Model):
    """Adds `model_id`, `anomaly_score` and `is_outlier`. Use a `ModelStore` to persist `model`."""

    def __init__(self, model: AnomalyModel):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return anomaly_scores(dataset, self.model)


class IsolationForest(Estimator, HasInputCols, HasSeed):
    """Fits a scaler, an isolation forest and a threshold on the numeric `inputCols`."""

    idCols = Param(
        Params._dummy(), "idCols", "columns that together tell the rows apart"
    )
    numTrees = Param(Params._dummy(), "numTrees", "number of trees")
    maxSamples = Param(Params._dummy(), "maxSamples", "rows drawn for each tree")
    contamination = Param(
        Params._dummy(),
        "contamination",
        "share of training rows to flag; None flags above 0.5",
    )

    def __init__(
        self,
        *,
        inputCols: Sequence[str] = FEATURES,
        idCols: Sequence[str] = READING_KEY,
        numTrees: int = ForestSettings.n_estimators,
        maxSamples: int = ForestSettings.max_samples,
        contamination: float | None = ForestSettings.contamination,
        seed: int = ForestSettings.random_state,
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            idCols=list(idCols),
            numTrees=numTrees,
            maxSamples=maxSamples,
            contamination=contamination,
            seed=seed,
        )

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        get_param = self.getOrDefault
        settings = ForestSettings(
            get_param("numTrees"),
            get_param("contamination"),
            self.getSeed(),
            get_param("maxSamples"),
        )
        run = train_model(dataset, settings, self.getInputCols(), get_param("idCols"))
        return IsolationForestModel(run.model)
