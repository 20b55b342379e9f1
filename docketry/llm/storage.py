"""Save and load trained models and neighbour indexes, so later sessions can reuse them without retraining."""

import pickle
from io import BytesIO
from itertools import count
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from docketry.errors import JobError, MissingInput
from docketry.llm.arrays import MEGABYTE
from docketry.sources.filesystem import Location
from docketry.sources.frames import create_small_df
from docketry.sources.parquet import write_parquet

Model = TypeVar("Model")

_STATE = "state"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model to a new directory.

    DataFrames scale with the corpus, so the executors write them as separate Parquet tables. The pickled state, which
    is bounded in size, is written last so that the partial output of an interrupted job cannot be loaded.
    """
    root = Location(spark, path).require_new()
    table_ids = count()

    class ModelPickler(pickle.Pickler):
        def persistent_id(self, value: object) -> str | None:
            if not isinstance(value, DataFrame):
                return None
            name = f"table-{next(table_ids)}"
            write_parquet(value, root / name)
            return name

    buffer = BytesIO()
    ModelPickler(buffer).dump(model)
    state = buffer.getvalue()
    blocks = [
        (start, state[start : start + MEGABYTE])
        for start in range(0, len(state), MEGABYTE)
    ]
    write_parquet(
        create_small_df(spark, blocks, "start BIGINT, block BINARY"), root / _STATE
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model saved by `save_model`, reading its tables in place. This uses pickle, so only load trusted paths."""
    root = Location(spark, path)
    if not (root / _STATE / "_SUCCESS").exists():
        raise MissingInput(f"{path} holds no finished model")

    class ModelUnpickler(pickle.Unpickler):
        def persistent_load(self, name: str) -> DataFrame:
            return spark.read.parquet((root / name).pattern)

    blocks = sorted(spark.read.parquet((root / _STATE).pattern).collect())
    model = ModelUnpickler(BytesIO(b"".join(block for _, block in blocks))).load()
    if not isinstance(model, model_class):
        raise JobError(
            f"{path} holds a {type(model).__name__}, not a {model_class.__name__}"
        )
    return model
