"""Incrementally update forward-citation metrics as citation rows are appended."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from patentloom.functions.cells import valid_date
from patentloom.operators.links import extract_links
from patentloom.persistence.keyed_table import KeyedTable
from patentloom.persistence.table_set import TableSet
from patentloom.schemas import FORWARD_CITATIONS_TABLE, stored_schema
from patentloom.sources.store import PatentStore
from patentloom.streaming.runner import (
    TriggerConfig,
    read_parquet_stream,
    read_file_path_stream,
    run,
    run_once_per_batch,
)


def citation_counts_table(tables: TableSet) -> KeyedTable:
    schema = "publication_number string, n_citers bigint, n_examiner_citers bigint, latest_date date"
    return KeyedTable(tables, "citation_counts", schema, ["publication_number"])


def count_arriving_citations(
    spark: SparkSession,
    citations: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each patent's distinct citer count, examiner citer count and latest citation date.

    ``citations`` is either a patent store, whose published versions are consumed incrementally, or a landing folder for
    Parquet files of forward citations. If a store is rewritten, for example by compaction, the counts are recomputed.
    """

    def process_new_versions(*_) -> None:
        if folders := PatentStore(spark, citations).tables.folders(
            FORWARD_CITATIONS_TABLE
        ):
            # Appends leave the first folder unchanged, so hashing its path gives each rewrite its own checkpoint.
            checkpoint = (
                f"_checkpoint-{hashlib.sha256(folders[0].encode()).hexdigest()[:16]}"
            )
            tables = TableSet(spark, output)
            if checkpoint not in tables.version.marks:
                tables.publish(
                    replace={citation_counts_table(tables).name: []},
                    marks={checkpoint: 0},
                )
            run_once = TriggerConfig(pace.max_files)
            _update_citation_counts(
                read_parquet_stream(
                    spark, folders, stored_schema(FORWARD_CITATIONS_TABLE), run_once
                ),
                output,
                run_once,
                checkpoint,
            )

    store = PatentStore(spark, citations)
    if not store.exists():
        _update_citation_counts(
            read_parquet_stream(
                spark, citations, stored_schema(FORWARD_CITATIONS_TABLE), pace
            ),
            output,
            pace,
            "_checkpoint",
        )
    elif pace.every:
        versions = read_file_path_stream(
            spark, str(store.tables.versions), "*.json", TriggerConfig()
        )
        run(versions, f"{output}/_checkpoint", pace, process_new_versions)
    else:
        process_new_versions()
    return citation_counts_table(TableSet(spark, output)).read()


def _update_citation_counts(
    citations: DataFrame, output: str, pace: TriggerConfig, checkpoint: str
) -> None:
    """Aggregate a stream of forward citations and upsert the results into the citation counts table.

    Stateful deduplication, with no expiry, emits each citer once per patent, and once more for an examiner citation.
    The state is keyed by patent and citer, which spreads a highly cited patent across all partitions. Dates bypass
    deduplication, since duplicates cannot change a maximum. Only the patents affected by a micro-batch are written.
    """
    links = extract_links(citations)
    examiner_flags = when(col("cited_by") == "examiner", lit([False, True])).otherwise(
        lit([False])
    )
    new_citers = links.select(
        "publication_number", "document", explode(examiner_flags).alias("as_examiner")
    ).dropDuplicates()
    dates = links.select(
        "publication_number", valid_date(col("publication_date")).alias("published")
    )
    metrics = (
        new_citers.unionByName(dates, allowMissingColumns=True)
        .groupBy("publication_number")
        .agg(
            count_if(~col("as_examiner")).alias("n_citers"),
            count_if("as_examiner").alias("n_examiner_citers"),
            F.max("published").alias("latest_date"),
        )
    )

    def upsert_batch(
        batch_df: DataFrame, tables: TableSet, marks: dict[str, int]
    ) -> None:
        citation_counts_table(tables).upsert(batch_df, marks=marks)

    run_once_per_batch(
        metrics, output, pace, upsert_batch, mode="update", checkpoint=checkpoint
    )
