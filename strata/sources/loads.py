"""Tables that grow load by load, each load written whole or not at all.

A load is one partition, ``<path>/load=<name>``.  Its name is logged in
``<path>/_finished`` once all its files are written, and readers see logged loads
only.  A load that stopped half-way is thus invisible, and repeating it replaces
what it left behind.  Nothing written by a finished load is ever changed.  One
writer at a time may add loads.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LoadedTable:
    """A table below ``path`` with the columns of ``schema``; ``split_by`` names columns to partition each load by."""

    def __init__(self, spark: SparkSession, path: str, schema: str, *, split_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T._parse_datatype_string(schema)
        self.split_by = split_by
        self.finished = self._logged()

    def _logged(self) -> list[str]:
        """Names of the finished loads, in the order in which they were finished."""
        try:
            log = self.spark.read.schema("n int, load string").parquet(f"{self.path}/_finished")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [load for _, load in sorted(map(tuple, log.collect()))]

    def add(self, load: str, rows: DataFrame) -> None:
        """Write ``rows`` as the load of this name; does nothing when it is finished already."""
        if not re.fullmatch(r"[\w.-]+", load):
            raise ValueError(f"{load!r} cannot name a load")
        if load in self.finished:
            return
        rows = rows.select(*[field.name for field in self.schema])
        rows.write.mode("overwrite").partitionBy(*self.split_by).parquet(f"{self.path}/load={load}")
        entry = self.spark.range(1, numPartitions=1).select(F.lit(len(self.finished)).alias("n"), F.lit(load).alias("load"))
        entry.write.mode("append").parquet(f"{self.path}/_finished")
        self.finished.append(load)

    def read(self, *, but: str | None = None) -> DataFrame:
        """Rows of all finished loads, with ``load``; ``but`` leaves one load out."""
        schema = T.StructType([*self.schema, T.StructField("load", T.StringType())])
        paths = [f"{self.path}/load={load}" for load in self.finished if load != but]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
