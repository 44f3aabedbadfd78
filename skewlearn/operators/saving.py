"""Fitted stages that can be saved and loaded as part of a ``pyspark.ml`` pipeline."""

from __future__ import annotations

from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame


class SavedModel(Model, MLWritable, MLReadable):
    """A model whose constructor takes the attributes named here; all of them are stored with it."""

    tables: ClassVar[tuple[str, ...]] = ()
    values: ClassVar[tuple[str, ...]] = ()
    #: Attributes that are Spark's own models, with their classes.
    models: ClassVar[dict[str, type]] = {}

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, stage: SavedModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self.stage
        DefaultParamsWriter.saveMetadata(stage, path, self.sparkSession, {"values": {name: getattr(stage, name) for name in stage.values}})
        for name in stage.tables:
            table: DataFrame = getattr(stage, name)
            table.write.parquet(f"{path}/{name}")
        for name in stage.models:
            getattr(stage, name).save(f"{path}/{name}")


class _Reader(MLReader):
    def __init__(self, kind: type[SavedModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SavedModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = {name: self.sparkSession.read.parquet(f"{path}/{name}") for name in self.kind.tables}
        models = {name: kind.load(f"{path}/{name}") for name, kind in self.kind.models.items()}
        stage = self.kind(**tables, **models, **about["values"])
        stage._resetUid(about["uid"])
        return stage
