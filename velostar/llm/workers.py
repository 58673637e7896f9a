"""Makes this package importable in a cluster's Python workers, and keeps their memory small."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

_shipped: set[str] = set()
_kept: dict = {}
_for_one_task: list[dict] = []


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to every executor, once for each Spark application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='velostar-source-')}/{package.name}", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def release_memory() -> None:
    """Give memory that is no longer used, and tables made for one task, back to the system.

    Spark keeps idle workers for later stages. Without this each one holds on to the most
    memory it ever had, and an executor runs several.
    """
    for tables in _for_one_task:
        tables.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # only the GNU C library has it
    if trim:
        trim(0)


def kept_for_one_task() -> dict:
    """An empty dictionary that is emptied again whenever a task ends."""
    _for_one_task.append({})
    return _for_one_task[-1]


def kept_between_tasks(owner: str) -> dict:
    """What ``owner`` built for its next tasks in this worker; another owner's things are dropped."""
    if _kept.get("owner") != owner:
        _kept.clear()
        release_memory()
        _kept.update(owner=owner, things={})
    return _kept["things"]


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task's function that also releases its worker's memory when the task ends.

    Before it starts, the worker drops what operators of other modules have kept.
    """
    owner = run.__module__

    def wrapped(batches: Iterator) -> Iterator:
        kept_between_tasks(owner)
        try:
            yield from run(batches)
        finally:
            release_memory()
    return wrapped


def releasing_group(run: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """The same for a function of one group of rows."""
    owner = run.__module__

    def wrapped(rows: pa.Table) -> pa.Table:
        kept_between_tasks(owner)
        try:
            return run(rows)
        finally:
            release_memory()
    return wrapped
