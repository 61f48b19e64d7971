"""Saving and loading models.

A model path is a model home: each save adds a complete version folder
(``v-<time>-<id>``) and loading takes the newest one, so a new save
supersedes an earlier one without deleting anything.  A save is refused when
the path holds anything other than versions of one model -- in particular a
parent folder of other models.  Plain MLlib saves (a folder with
``metadata/``) load as they are.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from scorelane import storage

VERSION_PREFIX = "v-"
#: What a plain MLlib save consists of.
PLAIN_SAVE = ("metadata", "stages", "data", "treesMetadata")


class ModelPathError(RuntimeError):
    """The target directory holds other models or files."""


def _is_model_dir(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path.rstrip('/')}/metadata")


def versions(spark: SparkSession, path: str) -> list[str]:
    """Version folder names of a model home, oldest first."""
    return sorted(n for n, is_dir in storage.list_dir(spark, path) if is_dir and n.startswith(VERSION_PREFIX))


def can_save(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is missing, empty, or holds only versions or a plain save of one model."""
    if not storage.exists(spark, path):
        return True
    entries = [(n, d) for n, d in storage.list_dir(spark, path) if not n.startswith((".", "_"))]
    if not entries:
        return True
    plain = PLAIN_SAVE if _is_model_dir(spark, path) else ()
    return all(n in plain or (d and n.startswith(VERSION_PREFIX) and _is_model_dir(spark, f"{path}/{n}")) for n, d in entries)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save ``model`` (with its feature list) as the newest version at ``path``; returns the version folder.

    Raises ``ModelPathError``, writing nothing, when ``path`` holds other
    models or files.
    """
    path = path.rstrip("/")
    if not can_save(spark, path):
        raise ModelPathError(f"refusing to save into {path}: it holds other models or files")
    now = time.time()
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}"
    version = f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    staging = f"{path}/_staging/{version}"
    model.write().save(staging)
    if not storage.rename(spark, staging, f"{path}/{version}"):
        raise ModelPathError(f"could not move the model into {path}/{version}")
    return f"{path}/{version}"


def try_save_model(spark: SparkSession, model: PipelineModel, path: str) -> bool:
    """``save_model`` that reports refusal as False."""
    try:
        save_model(spark, model, path)
        return True
    except ModelPathError:
        return False


def has_model(spark: SparkSession, path: str) -> bool:
    return _is_model_dir(spark, path) or bool(versions(spark, path))


def _load_dir(spark: SparkSession, path: str):
    folder = f"{path.rstrip('/')}/metadata"
    part = next(name for name, _ in storage.list_dir(spark, folder) if name.startswith("part-"))
    meta = storage.read_text(spark, f"{folder}/{part}")
    cls = json.loads(meta.splitlines()[0])["class"] if meta else "org.apache.spark.ml.PipelineModel"
    if cls.endswith("PipelineModel"):
        return PipelineModel.load(path)
    from pyspark.ml import classification, clustering, regression

    short = cls.rsplit(".", 1)[-1]
    for module in (classification, clustering, regression):
        if hasattr(module, short):
            return getattr(module, short).load(path)
    raise ValueError(f"unknown model class {cls} at {path}")


def load_model(spark: SparkSession, path: str):
    """Load a model of any kind: the newest version of a model home, or a plain MLlib save."""
    path = path.rstrip("/")
    found = versions(spark, path)
    if found:
        return _load_dir(spark, f"{path}/{found[-1]}")
    if _is_model_dir(spark, path):
        return _load_dir(spark, path)
    raise FileNotFoundError(f"no saved model at {path}")


def ensure_model(spark: SparkSession, path: str, train):
    """Load the model at ``path``; when there is none, train it, save it, and load it back."""
    if has_model(spark, path):
        return load_model(spark, path)
    save_model(spark, train(), path)
    return load_model(spark, path)
