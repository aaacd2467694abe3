"""Write CSV exports of the stored tables and read them back losslessly."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count_if, lit, when
from pyspark.sql.types import StructType

from patentloom.operators.joins import union_with_label
from patentloom.operators.ordering import last_per_key
from patentloom.operators.reconcile import count_shard_rows
from patentloom.persistence.scratch import observe_metrics, save
from patentloom.persistence.table_set import TableSet
from patentloom.schemas import (
    STORED_TABLES,
    export_schema,
    stored_schema,
    string_fields,
)
from patentloom.session import create_small_df

log = logging.getLogger(__name__)

#: The CSV dialect that spreadsheets and pandas expect. By default Spark would escape quotes with a backslash,
#: trim leading and trailing whitespace and write an empty string as ``""``.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n"}

_MANIFEST_SCHEMA = "shard string, table_name string, n_rows bigint, batch string"


class DeliveryError(RuntimeError):
    """Raised when the delivered data does not match the store."""


@dataclass(frozen=True)
class ExportReport:
    #: The number of records written for each exported table.
    records: dict[str, int]
    #: The error message for each table that failed to export.
    failures: dict[str, str]
    #: The parent folder of the shard partitions, or None if no table was exported.
    folder: str | None = None

    def require_complete(self) -> None:
        if self.failures:
            raise DeliveryError(f"these tables were not exported: {self.failures}")


class ExportFolder:
    """Exports laid out as ``<batch>/csv/shard=<shard>/table_name=<table>/part-*.csv.gz``.

    Each export is a new batch that becomes visible only once its manifest is published. It then supersedes all
    earlier batches for the shards and tables it covers, so a failed rerun never corrupts a published export.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = TableSet(spark, path)

    def exists(self) -> bool:
        return self.tables.version.number > 0

    def write(
        self,
        stored: Mapping[str, DataFrame],
        shards: DataFrame | None = None,
        compress: bool = True,
        in_id_order: bool = False,
    ) -> ExportReport:
        """Export the given tables, which cover ``shards`` (all shards by default), and report any that fail.

        Their previous exports are replaced, even where no rows remain. Each task writes the rows it reads, unless
        ``in_id_order`` is set, which adds a range-partitioning shuffle so that a shard's files are ordered by id.
        """
        batch_path = self.tables.new_batch()
        write_csv = partial(
            _write_csv,
            path=f"{batch_path}/csv",
            compression="gzip" if compress else "none",
        )
        exported, failures = {}, {}
        # Write sequentially, because Spark jobs that append to the same folder share a staging directory.
        for table, rows in stored.items():
            partitioned = (
                rows.repartitionByRange("shard", "id") if in_id_order else rows
            )
            labelled = partitioned.select(
                *stored_schema(table).names, lit(table).alias("table_name")
            )
            try:
                write_csv(labelled.sortWithinPartitions("shard", "table_name", "id"))
            except (PySparkException, Py4JJavaError) as error:
                log.error("could not export %s: %s", table, error)
                failures[table] = str(error)
            else:
                exported[table] = rows
        if not exported:
            return ExportReport({}, failures)
        return ExportReport(
            self._finish(batch_path, exported, shards, write_csv),
            failures,
            f"{batch_path}/csv",
        )

    def _finish(
        self,
        batch_path: str,
        exported: Mapping[str, DataFrame],
        shards: DataFrame | None,
        write_csv: Callable[..., None],
    ) -> dict[str, int]:
        """Update the manifest, write header-only files for empty tables, and publish the batch."""
        batch_name = batch_path.rsplit("/", 1)[1]
        entries = count_shard_rows(exported, also_in=shards).withColumn(
            "batch", lit(batch_name)
        )
        if self.exists():
            previous_entries = self.manifest().where(
                lit(shards is not None) | ~col("table_name").isin(*exported)
            )
            entries = last_per_key(
                entries.unionByName(previous_entries),
                ["shard", "table_name"],
                ["batch"],
            )
        table_name = col("table_name")
        is_new = col("batch") == batch_name
        needs_header = is_new & (col("n_rows") == 0)
        entries, observation = observe_metrics(
            entries,
            n_headers=count_if(needs_header),
            **{
                f"rows_{table}": F.sum(
                    when(is_new & (table_name == table), col("n_rows"))
                )
                for table in exported
            },
            **{
                f"batches_{table}": collect_set(when(table_name == table, col("batch")))
                for table in exported
            },
        )
        manifest = save(entries, f"{batch_path}/manifest")
        metrics = observation.get
        if metrics["n_headers"]:
            header = coalesce(
                *[
                    when(table_name == table, ",".join(export_schema(table).names))
                    for table in exported
                ]
            )
            write_csv(
                manifest.where(needs_header).select(header, "shard", "table_name"),
                header=False,
                sep="\t",
            )
        active_folders = {
            table: [
                f"{active_batch}/csv"
                for active_batch in sorted(metrics[f"batches_{table}"])
            ]
            for table in exported
        }
        self.tables.publish(
            replace={**active_folders, "manifest": [f"{batch_path}/manifest"]}
        )
        return {table: metrics[f"rows_{table}"] or 0 for table in exported}

    def manifest(self) -> DataFrame:
        """Return the row count and batch folder of the current export of each shard and table."""
        return self.tables.read("manifest", _MANIFEST_SCHEMA)

    def finished_shards(
        self, up_to_date_with: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return the shards with all four tables exported, optionally only those whose row counts are still current."""
        entries = self.manifest()
        if up_to_date_with:
            entries = entries.join(
                count_shard_rows(up_to_date_with),
                ["shard", "table_name", "n_rows"],
                "left_semi",
            )
        return (
            entries.groupBy("shard")
            .count()
            .where(col("count") == len(STORED_TABLES))
            .select("shard")
        )

    def read(self, table: str) -> DataFrame:
        """Read a table's current exports, including the ``shard`` column. Empty fields are read as null."""
        schema = stored_schema(table)
        folders = self.tables.folders(table)
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            StructType([*schema, *string_fields("table_name")])
        ).options(**CSV_READ_OPTIONS)
        batches = union_with_label(
            {folder.split("/")[-2]: reader.csv(folder) for folder in folders}, "batch"
        )
        records = batches.where(col("table_name") == table).fillna("", ["shard"])
        if len(folders) > 1:
            records = records.join(
                self.manifest(), ["shard", "table_name", "batch"], "left_semi"
            )
        return records.select(*schema.names)


def _write_csv(rows: DataFrame, path: str, **options) -> None:
    rows.write.mode("append").partitionBy("shard", "table_name").options(
        **CSV_WRITE_OPTIONS | options
    ).csv(path)
