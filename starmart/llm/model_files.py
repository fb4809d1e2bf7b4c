"""Save and load trained models so that later corpora are scored consistently without retraining.

Each model is stored as one NumPy archive containing its arrays and a JSON manifest of its object
structure. Pickle is not used, so loading a file cannot execute code from it.
"""

import io
import json
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from starmart.llm.context_mixing import ContextMixer
from starmart.llm.language_id import CharacterModel, HashArray, LanguageModels
from starmart.llm.quality_classifier import QualityModel
from starmart.sources.filesystem import Folder

Model = QualityModel | LanguageModels | ContextMixer

# Bump this version when features, hashes or fields change, or older files will score incorrectly.
FORMAT = 1

_FILE = "model.npz"
_ARRAY = "array"
_CLASSES = {
    cls.__name__: cls
    for cls in (QualityModel, LanguageModels, CharacterModel, HashArray, ContextMixer)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a directory. Raises ``FileExistsError`` if it already contains a model."""
    arrays = {}

    def serialize(value) -> list:
        if isinstance(value, np.ndarray):
            name = f"{_ARRAY}{len(arrays)}"
            arrays[name] = value
            return [_ARRAY, name]
        return [
            type(value).__name__,
            {f.name: getattr(value, f.name) for f in fields(value)},
        ]

    manifest = json.dumps(model, default=serialize)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, format=FORMAT, outline=manifest, **arrays)
    Folder(spark, path).create_bytes(_FILE, buffer.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model from a directory. Its scores are identical to those of the original model."""
    with np.load(io.BytesIO(Folder(spark, path).read_bytes(_FILE))) as archive:
        if archive["format"] != FORMAT:
            raise ValueError(
                f"{path} has format {archive['format']}, not {FORMAT}: train it again"
            )

        def deserialize(value):
            if isinstance(value, dict):
                return {name: deserialize(member) for name, member in value.items()}
            if not isinstance(value, list):
                return value
            tag, payload = value
            return (
                archive[payload]
                if tag == _ARRAY
                else _CLASSES[tag](**deserialize(payload))
            )

        return deserialize(json.loads(archive["outline"].item()))
