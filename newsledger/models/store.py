"""Trained models, published in versions like any other table."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from newsledger.sources.files import unique_name
from newsledger.sources.versioned import VersionedTable


class ModelStore(VersionedTable):
    """Later runs keep using the last model until a new one is completely written."""

    def save(
        self, model: PipelineModel, describe: Callable[[PipelineModel], dict]
    ) -> PipelineModel:
        """Write a model, read it back, and publish it with the figures that ``describe`` gives for that copy.

        Score with the copy that is returned. A freshly fitted model still holds its training summary and through
        it the session, which cannot always be sent to the executors.
        """
        base = self.latest()
        path = f"{self.path}/data/{unique_name()}"
        model.save(path)
        saved = PipelineModel.load(path)
        self.publish(base, "TRAIN", {}, {"model_path": path, **describe(saved)})
        return saved

    def model(self) -> PipelineModel:
        """The model that was published last."""
        return PipelineModel.load(self.head().info["model_path"])


def with_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the model's probability of the positive class as ``score``."""
    return model.transform(rows).select(
        *rows.columns, vector_to_array("probability")[1].alias("score")
    )
