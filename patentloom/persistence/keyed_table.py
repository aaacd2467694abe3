"""Upserts on plain Parquet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank

from patentloom.persistence.location import Location
from patentloom.persistence.table_set import TableSet, Version


class KeyedTable:
    """A merge-on-read table in which writing a key replaces all existing rows for that key.

    An upsert appends a layer with only the changed keys, and reads return each key's latest rows. At ``max_layers``
    the newest layers are compacted into one. An older layer is rewritten only when newer ones total at least its size.
    """

    def __init__(
        self,
        tables: TableSet,
        name: str,
        schema: str,
        keys: Sequence[str],
        max_layers: int = 32,
    ):
        self.tables = tables
        self.name = name
        self.schema = f"{schema}, _layer bigint"
        self.keys = list(keys)
        self.max_layers = max_layers

    def exists(self) -> bool:
        return self.name in self.tables.version.folders

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        layers = self.tables.read(self.name, self.schema)
        return (
            self._newest(layers) if len(self.tables.folders(self.name)) > 1 else layers
        ).drop("_layer")

    def upsert(
        self,
        updates: DataFrame,
        also_append: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert ``updates`` by key, in the same atomic commit as any appends to other tables in the set."""
        if len(self.tables.folders(self.name)) >= self.max_layers:
            self._fold_newest()
        layer = updates.withColumn(
            "_layer", lit(self.tables.version.number + 1).cast("long")
        )
        self.tables.write(append={self.name: layer, **(also_append or {})}, marks=marks)

    def _fold_newest(self) -> None:
        sizes = [
            Location(self.tables.spark, folder).size()
            for folder in self.tables.folders(self.name)
        ]
        n_retained = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            max(len(sizes) - 2, 0),
        )
        retained_folders = self.tables.version.folders[self.name][:n_retained]
        compacted_folder = f"{self.tables.new_batch()}/{self.name}"
        self._newest(
            self.tables.read(
                self.name, self.schema, Version(folders={self.name: retained_folders})
            )
        ).write.parquet(compacted_folder)
        self.tables.publish(replace={self.name: [*retained_folders, compacted_folder]})

    def _newest(self, layers: DataFrame) -> DataFrame:
        layer_rank = rank().over(Window.partitionBy(*self.keys).orderBy(desc("_layer")))
        return (
            layers.withColumn("_age", layer_rank).where(col("_age") == 1).drop("_age")
        )
