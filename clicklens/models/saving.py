"""Save and load model parameters as a single JSON file in the model directory."""

import json

from pyspark.sql import SparkSession

from clicklens.storage import SharedPath

PARAMETER_FILE = "parameters.json"


def save_parameters(spark: SparkSession, model_dir: str, parameters: dict) -> None:
    (SharedPath(spark, model_dir) / PARAMETER_FILE).write_text(json.dumps(parameters))


def load_parameters(spark: SparkSession, model_dir: str) -> dict:
    path = SharedPath(spark, model_dir) / PARAMETER_FILE
    if not path.exists():
        raise FileNotFoundError(f"No saved model in {model_dir}")
    return json.loads(path.read_text())
