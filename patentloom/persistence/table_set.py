"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new ``batch-*`` folder. It is committed by moving a small manifest into
``_versions`` that lists the folders making up each table. A job that fails before committing leaves nothing
visible to readers. Files are never modified or deleted, so concurrent readers are safe too.

Assumes a single writer at a time. A writer that hits a version conflict fails and can safely be rerun.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from patentloom.persistence.location import Location
from patentloom.persistence.scratch import observe_metrics
from patentloom.session import run_concurrently, create_small_df


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed a new version since this job read the tables."""


@dataclass(frozen=True)
class Version:
    number: int = 0
    #: Data folders per table: paths relative to the root, or full URIs for tables registered in place.
    folders: dict[str, list[str]] = field(default_factory=dict)
    #: Progress markers that must be committed atomically with the tables, such as a stream's last applied micro-batch.
    marks: dict[str, int] = field(default_factory=dict)


class TableSet:
    """A snapshot of the tables under ``root``, taken when opened and advanced only by this instance's writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.versions = self.root / "_versions"
        self.version = self.version_at(self._latest_number())

    def version_at(self, number: int) -> Version:
        """Load a version by number. Version 0 has no tables."""
        return (
            Version(**json.loads(self._version_file(number).read_text()))
            if number
            else Version()
        )

    def folders(self, table: str, since: Version | None = None) -> list[str]:
        """Return the URIs of a table's folders, oldest first, excluding those already present in ``since``."""
        excluded_folders = set(since.folders.get(table, ())) if since else set()
        root = str(self.root)
        current_folders = self.version.folders.get(table, ())
        return [
            folder if ":/" in folder else f"{root}/{folder}"
            for folder in current_folders
            if folder not in excluded_folders
        ]

    def read(
        self, table: str, schema: StructType | str, since: Version | None = None
    ) -> DataFrame:
        """Read a table, or only the rows written after ``since``. A table that was never written reads as empty."""
        folders = self.folders(table, since)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_df(self.spark, [], schema)
        )

    def write(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> dict[str, int]:
        """Append to some tables and overwrite others in one commit, and return the row count written to each."""
        append, replace = append or {}, replace or {}
        dfs_by_table = {**append, **replace}
        batch_path = self.new_batch()
        write_tasks = [
            partial(_write_and_count, rows, f"{batch_path}/{table}")
            for table, rows in dfs_by_table.items()
        ]
        counts = dict(
            zip(dfs_by_table, run_concurrently(self.spark, *write_tasks), strict=True)
        )
        self.publish(
            append={
                table: [f"{batch_path}/{table}"] if counts[table] else []
                for table in append
            },
            replace={table: [f"{batch_path}/{table}"] for table in replace},
            marks=marks,
        )
        return counts

    def new_batch(self) -> str:
        """Return a unique folder URI for staging a batch before it is published."""
        return f"{self.root}/batch-{self.version.number + 1:06d}-{uuid.uuid4().hex[:8]}"

    def publish(
        self,
        append: Mapping[str, list[str]] | None = None,
        replace: Mapping[str, list[str]] | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Commit fully written folders to their tables. No version is created if nothing changed."""
        prefix = f"{self.root}/"
        folders = {**self.version.folders, **{table: [] for table in replace or {}}}
        for table, new_folders in {**(append or {}), **(replace or {})}.items():
            folders[table] = [
                *folders.get(table, ()),
                *(folder.removeprefix(prefix) for folder in new_folders),
            ]
        version = Version(
            self.version.number + 1, folders, {**self.version.marks, **(marks or {})}
        )
        if (version.folders, version.marks) == (
            self.version.folders,
            self.version.marks,
        ):
            return
        staged_manifest = self.root / f"_drafts/{uuid.uuid4().hex}.json"
        staged_manifest.create(json.dumps(asdict(version), indent=1))
        if not staged_manifest.move_if_free(self._version_file(version.number)):
            raise ConcurrentWriteError(
                f"another job wrote version {version.number} of {self.root}; run this one again"
            )
        self.version = version

    def unused_batches(self) -> list[str]:
        """List the batch folders not referenced by the current version, for cleanup by a retention policy."""
        referenced_batches = {
            folder.split("/")[0]
            for folders in self.version.folders.values()
            for folder in folders
        }
        return [
            f"{self.root}/{name}"
            for name in self.root.names()
            if name.startswith("batch-") and name not in referenced_batches
        ]

    def _version_file(self, number: int) -> Location:
        return self.versions / f"{number:09d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, since versions are contiguous and a stream can write many."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._version_file(number).exists(),
        )


def _write_and_count(rows: DataFrame, path: str) -> int:
    rows, observation = observe_metrics(rows, n_rows=count("*"))
    rows.write.parquet(path)
    return observation.get["n_rows"]
