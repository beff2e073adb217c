"""A versioned model registry on a shared file system.

Layout under the registry root::

    models/<uuid>/        a saved PipelineModel
    versions/v<N>.json    the record of version N: model path and metrics

A model is saved first and its version record written last, so a reader
never sees a version whose model is incomplete. The record is created with
``createNewFile``, which is atomic on HDFS-like stores: two concurrent
publishers cannot claim the same number.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from epiflow.session import list_dir, read_text_file


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: tuple[str, PipelineModel] | None = None

    def versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, f"{self.root}/versions"):
            if name.startswith("v") and name.endswith(".json"):
                try:
                    out.append(int(name[1:-5]))
                except ValueError:
                    pass
        return sorted(out)

    def latest_version(self) -> str | None:
        """The newest version whose record is complete."""
        for n in reversed(self.versions()):
            if self.record(f"v{n}") is not None:
                return f"v{n}"
        return None

    def record(self, version: str) -> dict | None:
        text = read_text_file(self.spark, f"{self.root}/versions/{version}.json")
        try:
            return json.loads(text) if text else None
        except ValueError:
            return None

    def publish(self, model: PipelineModel, metrics: dict | None = None) -> str:
        """Save the model, then claim the next version number for it."""
        path = f"{self.root}/models/{uuid.uuid4().hex}"
        model.save(path)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while True:
            n = (self.versions() or [0])[-1] + 1
            rec = jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/v{n}.json")
            fs = rec.getFileSystem(conf)
            fs.mkdirs(rec.getParent())
            if fs.createNewFile(rec):
                out = fs.create(rec, True)
                try:
                    body = json.dumps({"version": f"v{n}", "path": path,
                                       "metrics": metrics or {}})
                    out.write(bytearray(body.encode("utf-8")))
                finally:
                    out.close()
                return f"v{n}"

    def load(self, version: str) -> PipelineModel:
        if self._cache and self._cache[0] == version:
            return self._cache[1]
        rec = self.record(version)
        if rec is None:
            raise KeyError(version)
        model = PipelineModel.load(rec["path"])
        self._cache = (version, model)
        return model

    def load_latest(self) -> tuple[str, PipelineModel] | tuple[None, None]:
        """The current version and its model, or ``(None, None)``.

        The loaded model is kept until a newer version appears, so callers
        that ask once per micro-batch reload only on a version change.
        """
        v = self.latest_version()
        if v is None:
            return None, None
        return v, self.load(v)
