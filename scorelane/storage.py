"""Working locations and small file-system helpers.

Jobs that write intermediate tables, stream checkpoints or models need a
folder every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session and never invented here.
All file-system calls go through Hadoop's FileSystem API so that the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints, "
            "models and intermediate tables"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared folder, e.g. for models of one dataset."""
    return "/".join([shared_root(spark), "scorelane", *parts])


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused location for one run (sinks, checkpoints, scratch tables)."""
    return workspace(spark, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``path``."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a location that the calling job created itself in this run."""
    p, fs = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    p, fs = _jvm_path(spark, src)
    q, _ = _jvm_path(spark, dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(p, q))


def write_once(spark: SparkSession, df, target: str, fmt: str = "parquet") -> bool:
    """Write ``df`` as the folder ``target`` unless a complete one is already there.

    The data goes to a hidden staging folder first and is renamed into place,
    so readers never see a partial folder and nothing already written is
    replaced or removed.  Returns False when ``target`` already existed: a
    redone batch keeps its first complete write.  Raises ``OSError`` when the
    data could not be moved into place, so that a caller never takes lost rows
    for written ones.
    """
    target = target.rstrip("/")
    if exists(spark, target):
        return False
    parent, name = target.rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).save(staging)
    if not exists(spark, target) and rename(spark, staging, target):
        return True
    there = exists(spark, target)
    delete_own(spark, staging)
    if not there:
        raise OSError(f"could not move the written data to {target}")
    return False


def write_new(spark: SparkSession, df, target: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the new folder ``target``; an existing folder is never replaced."""
    if not write_once(spark, df, target, fmt):
        raise FileExistsError(f"{target} already exists; write results to a new location")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists."""
    p, fs = _jvm_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


# Fingerprints are reused for this many seconds: on object stores a content
# summary lists every file, and one job resolves several model paths.
FINGERPRINT_TTL_SECONDS = 60.0
_fingerprints: dict[str, tuple[float, str]] = {}


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short identity of input files: their paths, sizes and modification times.

    Used to key saved models by the data they were trained on, so that a model
    is reused only while its input is unchanged.
    """
    h = hashlib.sha1()
    for path in paths:
        p, fs = _jvm_path(spark, path)
        q = str(fs.makeQualified(p).toString())
        cached = _fingerprints.get(q)
        if cached is not None and time.monotonic() - cached[0] < FINGERPRINT_TTL_SECONDS:
            h.update(cached[1].encode())
            continue
        part = q
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            part += f":{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"
        _fingerprints[q] = (time.monotonic(), part)
        h.update(part.encode())
    return h.hexdigest()[:16]
