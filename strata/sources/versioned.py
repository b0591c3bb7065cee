"""A table kept as numbered versions with a commit log, for batch merges.

Each merge writes a complete new version ``<path>/v=<n>`` and then appends
``(version, batch_id)`` to ``<path>/_log``.  Readers take the highest
logged version, so a merge that stops before its log row is invisible and
is simply redone.  The log also tells which batches were already applied.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Nothing committed yet.
            return None

    def version(self) -> int:
        """The latest committed version, 0 when empty."""
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def applied(self, batch_id: str) -> bool:
        log = self._log()
        return log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def current(self) -> DataFrame | None:
        v = self.version()
        return None if v == 0 else self.spark.read.parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame, batch_id: str) -> int:
        """Write ``df`` as the next version, then log it; returns the new version."""
        v = self.version() + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={v}")
        entry = self.spark.createDataFrame([(v, batch_id)], "version int, batch_id string")
        entry.write.mode("append").parquet(f"{self.path}/_log")
        return v
