"""Save and load MLlib pipeline stages concurrently, using a layout compatible with ``PipelineModel.load``."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLWriter
from pyspark.sql import SparkSession

from shelfcast.errors import InputError
from shelfcast.session import map_concurrently
from shelfcast.sources import files
from shelfcast.sources.tables import require_replaceable


class _PipelineWriter(MLWriter):
    def __init__(self, model: PipelineModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        stage_uids = [stage.uid for stage in self.model.stages]
        stages_by_path = dict(zip(_stage_paths(path, stage_uids), self.model.stages))
        map_concurrently(
            self.sparkSession,
            lambda stage_path: stages_by_path[stage_path].save(stage_path),
            stages_by_path,
        )
        # Write the metadata last so that an interrupted save is not mistaken for a complete model.
        params = {"stageUids": stage_uids, "language": "Python"}
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, paramMap=params
        )


def save_pipeline(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting any existing one. Fail if the path contains anything else."""
    writer = _PipelineWriter(model)
    require_replaceable(writer.sparkSession, path, "metadata|stages")
    writer.overwrite().save(path)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline."""
    if not files.exists(spark, files.join_path(path, "metadata")):
        raise InputError(f"{path} holds no saved model.")

    def load_stage(stage_path: str) -> Transformer:
        return DefaultParamsReader.loadParamsInstance(stage_path, spark)

    stage_uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
    return PipelineModel(
        map_concurrently(spark, load_stage, _stage_paths(path, stage_uids))
    )


def _stage_paths(path: str, stage_uids: list[str]) -> list[str]:
    stages_dir = files.join_path(path, "stages")
    return [
        PipelineSharedReadWrite.getStagePath(uid, i, len(stage_uids), stages_dir)
        for i, uid in enumerate(stage_uids)
    ]
