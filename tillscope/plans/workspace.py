"""Materialised layers of one set of source tables.

The jobs form a chain: raw extracts -> combined lines -> cleaned lines -> star
schema -> reporting tables -> models. Each layer is written once as parquet in
a shared folder and read back by every later job, which cuts long lineages
(a lost executor recomputes from the last written layer, not from the raw
files) and lets many reports share one cleaning run.

Layers live under `<spark.checkpoint.dir>/tillscope/<application id>/<source
digest>/`, so concurrent applications never share files. The digest covers the
names, sizes and times of the source files: when an extract is replaced, its
layers are built anew. Each build goes to a new folder, so tables that were
returned earlier stay readable.

Results for readers outside are published under `<spark.checkpoint.dir>/tillscope/published/`,
in a folder for each source folder, where later applications replace them.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.plans.published import Published
from tillscope.session import checkpoint_root, prepare_local, shared_root
from tillscope.sources.extracts import SourcePaths

_BUILT: dict[tuple[str, str], dict[str, str]] = {}  # the folder of each layer
_VALUES: dict[tuple[str, str], dict[str, Any]] = {}
_BUCKETED: dict[str, str] = {}  # the catalog table over a folder written in buckets


def source_state(spark: SparkSession, paths: SourcePaths) -> str:
    """A digest of the names, sizes and modification times of all source files; contents are not read."""
    files = spark.read.format("binaryFile").load(list(vars(paths).values())).select("path", "length", "modificationTime")
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr(tuple(state)).encode()).hexdigest()[:12]


class Workspace:
    """Where one application keeps the layers it derives from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str | None = None):
        prepare_local(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.paths = SourcePaths.in_folder(source_dir)
        app = re.sub(r"[^A-Za-z0-9_.-]", "_", spark.sparkContext.applicationId)
        if out_dir is None:
            out_dir = f"{checkpoint_root(spark)}/tillscope/{app}/{source_state(spark, self.paths)}"
        self.root = out_dir.rstrip("/")
        self._key = (app, self.root)

    def path(self, name: str) -> str:
        """The folder of a built layer, or of other output called `name`."""
        return _BUILT.get(self._key, {}).get(name, f"{self.root}/{name}")

    def table(self, name: str, build: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
        """The layer `name`, written by `build()` the first time (or when `refresh`)."""
        done = _BUILT.setdefault(self._key, {})
        if refresh or name not in done:
            path = f"{self.root}/{name}/{uuid.uuid4().hex}"
            build().write.parquet(path)
            done[name] = path
        path = done[name]
        return self.spark.table(_BUCKETED[path]) if path in _BUCKETED else self.spark.read.parquet(path)

    def bucketed(self, name: str, build: Callable[[], DataFrame], column: str, buckets: int) -> DataFrame:
        """Like `table`, written in buckets of `column`: grouping by it later moves no rows between tasks.

        `build()` should return rows already dealt out by `column` to as many tasks.
        """
        done = _BUILT.setdefault(self._key, {})
        if name not in done:
            path, table = f"{self.root}/{name}/{uuid.uuid4().hex}", f"tillscope_{uuid.uuid4().hex}"
            build().write.bucketBy(buckets, column).sortBy(column).option("path", path).saveAsTable(table, format="parquet")
            done[name], _BUCKETED[path] = path, table
        return self.table(name, build)

    def view(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The layer `name` if it has been written, otherwise `build()` as it is, without writing it."""
        return self.table(name, build) if name in _BUILT.get(self._key, {}) else build()

    def value(self, name: str, compute: Callable[[], Any]) -> Any:
        """A small driver-side value (a date, a threshold) computed once per layer build."""
        values = _VALUES.setdefault(self._key, {})
        if name not in values:
            values[name] = compute()
        return values[name]

    def _outside(self, kind: str) -> Published:
        source = hashlib.sha1(self.source_dir.rstrip("/").encode()).hexdigest()[:12]
        return Published(self.spark, f"{shared_root(self.spark)}/tillscope/{kind}/{source}")

    @property
    def published(self) -> Published:
        """The tables that readers outside see."""
        return self._outside("published")

    @property
    def exports(self) -> Published:
        """Results as text files."""
        return self._outside("exports")

    def publish(self, *layers: str, **renamed: str) -> None:
        """Make built layers the tables that readers see, under their own or other names, without copying them."""
        self.published.switch({name: self.path(layer) for name, layer in {**dict(zip(layers, layers)), **renamed}.items()})

    def forget(self, *names: str) -> None:
        """Mark layers and values stale so the next request rebuilds them."""
        done = _BUILT.setdefault(self._key, {})
        values = _VALUES.setdefault(self._key, {})
        for n in names:
            done.pop(n, None)
            values.pop(n, None)
