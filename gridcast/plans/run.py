"""Per-run context: the feeds of a folder and a fresh output folder for staged tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from multiprocessing.pool import ThreadPool
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridcast.plans.feeds import Feeds
from gridcast.session import materialize, run_dir


log = logging.getLogger("gridcast")


class MissingColumnsError(ValueError):
    pass


class Run:
    def __init__(self, spark: SparkSession, folder: str, job: str):
        self.spark = spark
        self.folder = folder
        self.feeds = Feeds(spark, folder)
        self.job = job
        self._dir: str | None = None
        self._staged: dict[str, DataFrame] = {}
        self._results: dict[str, Any] = {}
        self._locks: dict[str, RLock] = {}

    @property
    def dir(self) -> str:
        with self._lock("dir"):
            if self._dir is None:
                self._dir = run_dir(self.spark, self.job)
        return self._dir

    def _lock(self, name: str) -> RLock:
        """Held while a table or result is made, so that another thread waits for it."""
        return self._locks.setdefault(name, RLock())

    def stage(self, df: DataFrame | Callable[[], DataFrame], name: str,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a table of this run and continue from the written files.

        A name is written once per run; later requests reuse the written table.  Pass a
        function when building the frame itself starts jobs: it is called only when needed.
        """
        with self._lock(f"table {name}"):
            if name not in self._staged:
                start = time.time()
                self._staged[name] = materialize(df() if callable(df) else df, f"{self.dir}/{name}", partition_by)
                log.info("staged %s/%s in %.1fs", self.job, name, time.time() - start)
            return self._staged[name]

    def once(self, name: str, build: Callable[[], Any]) -> Any:
        """The result of ``build``, computed once per run (a fitted model, for instance)."""
        with self._lock(f"result {name}"):
            if name not in self._results:
                self._results[name] = build()
            return self._results[name]

    def together(self, *builds: Callable[[], Any]) -> list[Any]:
        """The results of functions that start jobs, called at the same time.

        Most jobs are too small to fill a cluster; side by side they leave fewer cores idle.
        """
        with ThreadPool(len(builds)) as pool:
            return pool.map(inheritable_thread_target(self.spark)(lambda build: build()), builds, chunksize=1)


def require_columns(spark: SparkSession, path: str, required: list[str]) -> None:
    """Fail when the stored table lacks a required column (reads metadata only)."""
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns {missing}")
