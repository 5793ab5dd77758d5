"""Several tables in one folder that readers see change together.

Data folders are written once and never changed. A version of the set is a small
manifest that names the folders of every table, by month where a table has
months. A writer first writes its data and then one new manifest, so readers see
the old or the new state of all tables, never a mix, and what a change does not
touch stays in the files that it was in. A job that stops half-way leaves data
that no manifest names. Two writers cannot publish the same version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlake.sinks.versioned import _fs, list_children

# The part of rows without a month, and of tables without months.
NO_MONTH = "none"
Folders = dict[str, dict[str, list[str]]]  # table -> month -> data folders


class TableSet:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _manifests(self) -> list[str]:
        fs, path, _ = _fs(self.spark, f"{self.folder}/manifests")
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def folders(self) -> Folders:
        """What the newest complete manifest names; nothing before the first one."""
        for name in reversed(self._manifests()):
            fs, path, jvm = _fs(self.spark, f"{self.folder}/manifests/{name}")
            stream = fs.open(path)
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            try:
                return json.loads(text)
            except ValueError:  # its writer stopped half-way
                continue
        return {}

    def read(self, name: str, schema: StructType, months: Iterable[str] | None = None) -> DataFrame:
        """A table, or only some of its months; without rows if it has none."""
        parts = self.folders().get(name, {})
        paths = [p for month in (parts if months is None else set(months) & set(parts)) for p in parts[month]]
        return self.spark.read.schema(schema).parquet(*sorted(paths)) if paths else self.spark.createDataFrame([], schema)

    def write(self, name: str, rows: DataFrame, by_month: bool = False) -> dict[str, list[str]]:
        """Writes rows, by their column ``month_id`` if asked, into a new folder that readers don't see yet."""
        path = f"{self.folder}/data/{name}/{uuid.uuid4().hex}"
        if not by_month:
            rows.write.parquet(path)
            return {NO_MONTH: [path]}
        rows.write.partitionBy("month_id").parquet(path)
        found = [child for child in list_children(self.spark, path) if child.startswith("month_id=")]
        return {month_key(child.removeprefix("month_id=")): [f"{path}/{child}"] for child in found}

    def version(self) -> int:
        """The number of the newest manifest, complete or not; 0 before the first one."""
        names = self._manifests()
        return int(names[-1].removesuffix(".json")) if names else 0

    def publish(self, replaced: Folders | None = None, added: Folders | None = None, base: int | None = None) -> None:
        """Makes written folders visible, all at once: in place of the months that they replace, or beside what is there.

        Fails if anyone has published since version ``base``, by default the one that is newest now.
        """
        base, now = self.version() if base is None else base, self.folders()
        for name, parts in (replaced or {}).items():
            now.setdefault(name, {}).update(parts)
        for name, parts in (added or {}).items():
            for month, paths in parts.items():
                now.setdefault(name, {}).setdefault(month, []).extend(paths)
        fs, path, _ = _fs(self.spark, f"{self.folder}/manifests/{base + 1:08d}.json")
        stream = fs.create(path, False)  # fails if another writer was first
        stream.write(bytearray(json.dumps(now, indent=1).encode()))
        stream.close()


def month_key(month: object) -> str:
    """The name of a month's part: 202503 for March 2025; rows without a date have one of their own."""
    return NO_MONTH if month in (None, "__HIVE_DEFAULT_PARTITION__") else str(month)
