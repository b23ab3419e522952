"""Save and load fitted classifiers, so that a model is trained once and scores every later batch consistently.

A model file is a NumPy archive of the model's arrays plus JSON metadata for the remaining fields. It contains
no pickles, so loading it cannot execute code.
"""

import io
import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from playledger.llm.files import exists, new_file
from playledger.llm.language import LanguageModel, LanguageSettings
from playledger.llm.toxicity import ToxicityModel, ToxicitySettings
from playledger.llm.training import Ftrl
from playledger.sources.direct import open_file
from playledger.sources.folders import to_absolute_uri


def save_model(
    spark: SparkSession, model: LanguageModel | ToxicityModel, path: str
) -> None:
    """Write ``model`` and its settings to ``path``, which must not already exist."""
    uri = to_absolute_uri(spark, path)
    if exists(uri):
        raise FileExistsError(f"{path} exists already")
    fields = asdict(model)
    arrays = {
        name: fields.pop(name)
        for name, value in list(fields.items())
        if isinstance(value, np.ndarray)
    }
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer,
        kind=type(model).__name__,
        description=json.dumps(fields, default=float),
        **arrays,
    )
    with new_file(uri) as stream:
        stream.write(buffer.getbuffer())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    fields = _read_model_fields(spark, path, LanguageModel, LanguageSettings)
    return LanguageModel(**fields | {"languages": tuple(fields["languages"])})


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    return ToxicityModel(
        **_read_model_fields(spark, path, ToxicityModel, ToxicitySettings)
    )


def _read_model_fields(
    spark: SparkSession, path: str, model_type: type, settings_type: type
) -> dict:
    with open_file(to_absolute_uri(spark, path)) as stream, np.load(
        io.BytesIO(stream.read())
    ) as archive:
        arrays = dict(archive)
    if str(arrays.pop("kind", None)) != model_type.__name__:
        raise ValueError(f"{path} holds no {model_type.__name__}")
    fields = json.loads(arrays.pop("description").item())
    settings = fields["settings"] | {
        "optimizer": Ftrl(*fields["settings"]["optimizer"])
    }
    return fields | arrays | {"settings": settings_type(**settings)}
