"""Tables for readers outside the jobs, replaced together.

A table is written to a new folder each time. What readers see is decided by a list of
versions beside the tables: one file for each publication, naming the folder of every table
in it. That file appears in one step, so readers get all tables of a run or none, a run that
stops midway leaves the earlier tables in place, and any application finds the latest ones.
Folders of earlier versions stay until someone deletes them; readers that opened them go on.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = "version long, publication string, table_name string, folder string, file_format string"


class Published:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def _latest(self) -> dict[str, tuple[int, str, str]]:
        """Version, folder and format of each table."""
        try:
            versions = self._spark.read.schema(_VERSION).parquet(f"{self._folder}/versions")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing is published yet
                return {}
            raise
        last = F.max(F.struct("version", "publication", "folder", "file_format")).alias("last")
        rows = versions.groupBy("table_name").agg(last).select("table_name", "last.*").collect()
        return {r.table_name: (r.version, r.folder, r.file_format) for r in rows}

    def _read(self, folder: str, file_format: str) -> DataFrame:
        return self._spark.read.format(file_format).option("header", True).load(folder)

    def folders(self) -> dict[str, str]:
        """The folder that holds the current version of each table."""
        return {name: folder for name, (_, folder, _) in self._latest().items()}

    def tables(self) -> dict[str, DataFrame]:
        """The current version of all tables; together they are as one run left them."""
        return {name: self._read(folder, kind) for name, (_, folder, kind) in self._latest().items()}

    def switch(self, folders: Mapping[str, str], file_format: str = "parquet") -> None:
        """Make written folders the current versions of these tables, all at once. Other tables stay as they are."""
        version = 1 + max((v for v, _, _ in self._latest().values()), default=0)
        publication = uuid.uuid4().hex
        rows = [(version, publication, name, folder, file_format) for name, folder in folders.items()]
        self._spark.createDataFrame(rows, _VERSION).coalesce(1).write.mode("append").parquet(f"{self._folder}/versions")

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        check: Callable[[dict[str, DataFrame]], None] | None = None,
        file_format: str = "parquet",
    ) -> dict[str, int]:
        """Write the tables, then make them current. Returns the rows of each.

        `check` gets the written tables before readers see them; if it raises, nothing is replaced.
        """
        folders = {name: f"{self._folder}/tables/{name}/{uuid.uuid4().hex}" for name in tables}
        for name, table in tables.items():
            table.write.format(file_format).option("header", True).save(folders[name])
        written = {name: self._read(folder, file_format) for name, folder in folders.items()}
        if check:
            check(written)
        self.switch(folders, file_format)
        return {name: table.count() for name, table in written.items()}
