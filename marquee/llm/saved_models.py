"""Save and load fitted whitening and quality models, so that later jobs process new rows exactly like earlier ones.

Each save creates a new version in the model directory, which becomes visible only once fully written. Arrays are stored
as Parquet and everything else as JSON, so serialization is lossless and loading executes no code. The size of both
models is independent of the corpus size.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from marquee.llm.network import MLPClassifier
from marquee.llm.quality import QualityModel
from marquee.llm.random_indexing import RandomIndex
from marquee.llm.whitening import Whitening
from marquee.sources.files import Location, glob_escape
from marquee.sources.tables import VersionStore

_PARAMETERS_FILE = "parameters.json"
_VALUES_PER_CHUNK = 1 << 15
_CHUNK_SCHEMA = pa.schema(
    {"name": pa.string(), "start": pa.int64(), "numbers": pa.list_(pa.float64())}
)


def save_whitening(spark: SparkSession, model: Whitening, model_dir: str) -> None:
    """Save the whitening model as a new version in ``model_dir``."""
    _save(spark, model_dir, "whitening", asdict(model) | {"sums": model.sums.tolist()})


def load_whitening(spark: SparkSession, model_dir: str) -> Whitening:
    """Load the latest committed whitening model from ``model_dir``."""
    params = _load_parameters(spark, model_dir, "whitening")
    return Whitening(**params | {"sums": np.array(params["sums"], object)})


def save_quality_model(
    spark: SparkSession, model: QualityModel, model_dir: str
) -> None:
    """Save the quality model as a new version in ``model_dir``."""
    embedding_params = {"index": asdict(model.index), "vectors": model.vectors.value}
    _save(spark, model_dir, "quality", embedding_params | asdict(model.network))


def load_quality_model(spark: SparkSession, model_dir: str) -> QualityModel:
    """Load the latest committed quality model from ``model_dir``."""
    params = _load_parameters(spark, model_dir, "quality")
    index = RandomIndex(**params.pop("index"))
    vectors = spark.sparkContext.broadcast(params.pop("vectors"))
    return QualityModel(index, vectors, MLPClassifier(**params))


def _save(
    spark: SparkSession, model_dir: str, model_type: str, params: dict[str, Any]
) -> None:
    arrays = {
        name: value for name, value in params.items() if isinstance(value, np.ndarray)
    }
    flat_arrays = {
        name: array.ravel().astype(np.float64) for name, array in arrays.items()
    }
    chunks = [
        {
            "name": name,
            "start": start,
            "numbers": values[start : start + _VALUES_PER_CHUNK],
        }
        for name, values in flat_arrays.items()
        for start in range(0, max(len(values), 1), _VALUES_PER_CHUNK)
    ]
    metadata = {
        "kind": model_type,
        "values": {name: value for name, value in params.items() if name not in arrays},
        "arrays": {
            name: {"shape": array.shape, "dtype": array.dtype.name}
            for name, array in arrays.items()
        },
    }
    with VersionStore(spark, model_dir).writing() as path:
        spark.createDataFrame(
            pa.Table.from_pylist(chunks, _CHUNK_SCHEMA)
        ).write.parquet(f"{path}/arrays")
        (Location(spark, path) / _PARAMETERS_FILE).create(
            json.dumps(metadata, indent=2)
        )


def _load_parameters(
    spark: SparkSession, model_dir: str, model_type: str
) -> dict[str, Any]:
    if not (latest := VersionStore(spark, model_dir).latest()):
        raise FileNotFoundError(
            f"No model has been saved to {model_dir}; fit one first."
        )
    metadata = json.loads((Location(spark, latest.path) / _PARAMETERS_FILE).read_text())
    if metadata.get("kind") != model_type:
        raise ValueError(f"The newest model in {model_dir} is no {model_type} model.")
    chunks = (
        spark.read.parquet(glob_escape(f"{latest.path}/arrays"))
        .toArrow()
        .sort_by("start")
    )

    def restore_array(name: str, shape: list[int], dtype: str) -> np.ndarray:
        values = pc.list_flatten(chunks.filter(pc.field("name") == name)["numbers"])
        return values.to_numpy().astype(dtype).reshape(shape)

    return metadata["values"] | {
        name: restore_array(name, **spec) for name, spec in metadata["arrays"].items()
    }
