"""Session settings and the shared working folder.

Jobs that must cut lineage or store intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC field extraction and adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
# Without it shuffle files stay until the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # Local mode only: driver and executors share this machine's disk.
        path = tempfile.mkdtemp(prefix="velostar-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared directory for one run of one job."""
    return f"{shared_dir(spark)}/velostar/{label}-{uuid.uuid4().hex[:12]}"


def published_folder(spark: SparkSession, source: str) -> str:
    """The folder that holds the published tables of one source folder, the same in every run."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/velostar/published-{name}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def small_batches(spark: SparkSession, size: str) -> AbstractContextManager[None]:
    """Jobs that run meanwhile pass rows to Python workers in batches of about ``size`` at most."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", size)


class StoredTable:
    """``df``, computed once into a new folder of the shared one, which can be emptied after use.

    With ``by``, rows of each value of this column have a folder of their own. The job's
    shuffle files are removed once the table is stored.
    """

    def __init__(self, df: DataFrame, label: str, by: str | None = None):
        self._spark, self._by, self._path = df.sparkSession, by, run_folder(df.sparkSession, f"stored-{label}")
        with _setting(self._spark, SHUFFLE_CLEANUP, "true"):
            df.write.mode("overwrite").partitionBy(*[by] if by else []).parquet(self._path)
        # The schema is given because a table without rows has no files to read it from.
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def part(self, value: str) -> DataFrame:
        return self.rows.where(F.col(self._by) == value).drop(self._by)

    def empty(self, value: str | None = None) -> None:
        """Free the disk space of all rows, or of one part; nothing may read them afterwards."""
        folder = self._path if value is None else f"{self._path}/{self._by}={value}"
        self._spark.createDataFrame([], "nothing int").write.mode("overwrite").parquet(folder)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    This cuts the lineage in one job (a reliable RDD checkpoint would compute the
    plan twice), survives lost executors, and gives the optimizer the table's real
    size for its join choices. The job's shuffle files are removed once the table is stored.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"stored-{label}")
    with _setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
