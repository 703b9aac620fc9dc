"""Tables in a fixed folder whose content changes in one step.

Every change writes new data folders and then adds one numbered commit that
says which data folders count.  Nothing that exists is overwritten or
removed, so a reader that has looked up the latest commit keeps a whole
table while others write, and a run that fails half-way changes nothing.
Two writers cannot add the same number: the slower one gets an error and
can start again from the new state.

::

    table/_commits/00000001.json    what counts, as JSON
    table/_data/...                 data folders, hidden from plain reads

Commits are moved into place, which is one step on HDFS and local disks.
``superseded`` lists the data folders that the latest commit does without.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


class _Folder:
    """A folder of any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.jvm, self.conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self.uri = uri.rstrip("/")
        self.gateway = spark.sparkContext._gateway
        self.fs = self.path("").getFileSystem(self.conf)

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.uri}/{name}" if name else self.uri)

    def names(self) -> list[str]:
        if not self.fs.exists(self.path("")):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self.path("")))

    def read(self, name: str) -> str:
        stream = self.fs.open(self.path(name))
        try:
            return bytes(self.jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
        finally:
            stream.close()

    def add(self, name: str, text: str) -> None:
        """Write a new file that shows up whole or not at all; fails if there is one of that name."""
        draft = self.path(f".{uuid.uuid4().hex}")
        stream = self.fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        rename = self.jvm.org.apache.hadoop.fs.Options.Rename
        options = self.gateway.new_array(rename, 1)
        options[0] = rename.NONE
        files = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self.conf)
        try:
            files.rename(draft, self.fs.makeQualified(self.path(name)), options)
        except Exception:
            self.fs.delete(draft, False)
            raise


def _commits(spark: SparkSession, table: str) -> _Folder:
    return _Folder(spark, f"{table.rstrip('/')}/_commits")


def latest(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number and content of the latest commit; (0, {}) if there is none."""
    folder = _commits(spark, table)
    names = [n for n in folder.names() if n.endswith(".json") and not n.startswith(".")]
    return (int(names[-1][:-5]), json.loads(folder.read(names[-1]))) if names else (0, {})


def new_data_folder(table: str, prefix: str = "") -> str:
    """An unused data folder, relative to ``table``."""
    return f"_data/{prefix}{uuid.uuid4().hex}"


def commit(spark: SparkSession, table: str, after: int, content: dict) -> int:
    """Make ``content`` the state that follows commit ``after``; returns its number."""
    try:
        _commits(spark, table).add(f"{after + 1:08d}.json", json.dumps(content))
    except Exception as e:
        if latest(spark, table)[0] > after:
            raise PySparkException(f"{table} was changed by another run since commit {after}") from e
        raise
    return after + 1


def replace(spark: SparkSession, table: str, write: Callable[[str], T]) -> tuple[str, T]:
    """Replace all that ``table`` holds by what ``write`` puts into the folder it is given.

    Returns that folder and the result of ``write``.
    """
    number, _ = latest(spark, table)
    name = new_data_folder(table)
    folder = f"{table.rstrip('/')}/{name}"
    result = write(folder)
    commit(spark, table, number, {"folder": name})
    return folder, result


def data_folder(spark: SparkSession, path: str) -> str:
    """Where the files of a published dataset are: its latest version, or ``path`` itself if it has none."""
    _, content = latest(spark, path)
    return f"{path.rstrip('/')}/{content['folder']}" if "folder" in content else path


def compute_once(spark: SparkSession, table: str, rows: DataFrame, key: list[str], compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``compute`` makes of ``rows``, kept in ``table`` so that no row is computed twice.

    ``key`` tells rows apart and must come back from ``compute``, once per
    row.  Only rows whose key the table lacks are computed and added.
    Returns the results of exactly the given rows.  Keys that are null never match.
    """
    number, content = latest(spark, table)
    folders = content.get("folders", [])
    read = lambda names: spark.read.parquet(*[f"{table.rstrip('/')}/{n}" for n in names])
    new = rows.join(read(folders).select(key), key, "left_anti") if folders else rows
    if not folders or not new.isEmpty():
        folder = new_data_folder(table)
        compute(new).write.parquet(f"{table.rstrip('/')}/{folder}")
        folders = [*folders, folder]
        commit(spark, table, number, {"folders": folders})
    return read(folders).join(rows.select(key), key, "left_semi")


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Data folders that the latest commit does without, for whoever looks after the storage."""
    used = json.dumps(latest(spark, table)[1])
    return [f"{table.rstrip('/')}/_data/{n}" for n in _Folder(spark, f"{table.rstrip('/')}/_data").names() if n not in used]
