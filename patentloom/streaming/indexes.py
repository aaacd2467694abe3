"""Look up a micro-batch's patents in a large worklist or store without a full scan per batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from patentloom.operators.stored import filter_by_patents
from patentloom.persistence.location import TemporaryFolder
from patentloom.persistence.scratch import save, scratch_path
from patentloom.schemas import PATENTS_TABLE
from patentloom.sources.store import PatentStore

#: Maximum number of keys to push down to the Parquet reader. Larger sets allow little data skipping and use a join.
_SMALL_KEY_SET_THRESHOLD = 1_000


class PatentIndex:
    """A temporary copy of a table, sorted by publication number to enable Parquet file and page skipping."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_path(spark, "index")
        self._edition = self._folder = self._rows = None

    def rows(self, version: object, load: Callable[[], DataFrame]) -> DataFrame:
        """Return the sorted copy, rebuilding it only if the table's ``version`` has changed."""
        if self._folder is None or version != self._edition:
            stale_folder, self._folder = self._folder, TemporaryFolder(
                self._spark, self._parent
            )
            self._rows, self._edition = (
                save(load().orderBy("publication_number"), f"{self._folder}/rows"),
                version,
            )
            if stale_folder:
                stale_folder.discard()
        return self._rows


class StoredStatusIndex:
    """The key and status of a store's patent rows: an indexed snapshot plus the rows appended since."""

    def __init__(self, spark: SparkSession):
        self._index = PatentIndex(spark)
        self._indexed = None

    def rows(self, store: PatentStore) -> DataFrame:
        current_folders = set(store.version.folders.get(PATENTS_TABLE, ()))
        if self._indexed is None or not current_folders.issuperset(
            self._indexed.folders.get(PATENTS_TABLE, ())
        ):
            self._indexed = store.version
        columns = ["publication_number", "status"]
        indexed_rows = self._index.rows(
            self._indexed.number, lambda: store.table(PATENTS_TABLE).select(*columns)
        )
        return indexed_rows.union(
            store.table(PATENTS_TABLE, since=self._indexed).select(*columns)
        )


def get_path_fingerprint(spark: SparkSession, path: str) -> int | None:
    """Return a hash that changes when a file at ``path`` is added, removed or rewritten. Only metadata is read."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def make_patent_filter(patents: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the given patents."""
    keys = [
        row.publication_number
        for row in patents.select("publication_number").take(
            _SMALL_KEY_SET_THRESHOLD + 1
        )
    ]
    if len(keys) > _SMALL_KEY_SET_THRESHOLD:
        return lambda df: filter_by_patents(df, patents)
    key_filter = col("publication_number").isin(keys)
    return lambda df: df.where(key_filter)
