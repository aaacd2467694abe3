"""Streaming jobs that update the patent store and fetch queue from incoming captures and worklist rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patentloom.functions.cells import present
from patentloom.functions.patents import DEFAULT_SITE, page_url
from patentloom.jobs.ingest import IngestPolicy, ingest, deduplicate_prepared_patents
from patentloom.operators.ordering import add_row_numbers
from patentloom.operators.stored import (
    filter_by_patents,
    get_recorded_keys,
    get_stored_keys,
)
from patentloom.operators.worklist import deduplicate_worklist
from patentloom.persistence.location import is_parquet
from patentloom.persistence.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from patentloom.persistence.table_set import TableSet
from patentloom.schemas import CRAWL_TABLE_SCHEMAS, PREPARED_WORKLIST_LAYOUT
from patentloom.sources.store import PatentStore
from patentloom.sources.worklists import (
    worklist_sort_columns,
    read_worklist_records,
    read_worklist,
)
from patentloom.streaming.indexes import (
    PatentIndex,
    StoredStatusIndex,
    get_path_fingerprint,
    make_patent_filter,
)
from patentloom.streaming.runner import (
    TriggerConfig,
    read_parquet_stream,
    read_file_path_stream,
    read_capture_stream,
    run,
    run_once_per_batch,
)

_QUEUE_SCHEMA = (
    "publication_number string, src_order bigint, patent_num string, url string"
)
#: Key in ``marks`` for the running CSV row count, used as the row number offset for later batches.
_WORKLIST_ROW_COUNT_KEY = "n_list_rows"


def ingest_arriving_captures(
    spark: SparkSession,
    worklist: str,
    captures: str,
    store: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Run the batch ingest on each micro-batch of captures, trying a patent's pages in arrival order.

    Deduplication uses the store instead of a watermark, because a 404 can recover at any later time. Replays are
    idempotent, since patents that are already ingested are skipped. The worklist and stored keys are indexed once and
    reindexed only if the worklist changes or the store is rewritten. Each batch looks up only its own patents.
    """
    worklist_index = PatentIndex(spark)
    status_index = StoredStatusIndex(spark)

    def load_worklist() -> DataFrame:
        return deduplicate_prepared_patents(
            read_worklist(spark, worklist, PREPARED_WORKLIST_LAYOUT, store)
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            patent_store = PatentStore(spark, store)
            filter_to_batch = make_patent_filter(materialize(get_stored_keys(batch_df)))
            worklist_df = filter_to_batch(
                worklist_index.rows(
                    get_path_fingerprint(spark, worklist), load_worklist
                )
            )
            ingest(
                patent_store,
                worklist_df,
                batch_df,
                IngestPolicy(order=["capture_id"]),
                filter_to_batch(status_index.rows(patent_store)),
            )

    run(
        read_capture_stream(spark, captures, pace),
        f"{store}/_checkpoint",
        pace,
        process_batch,
    )


def queue_arriving_keys(
    spark: SparkSession,
    worklist: str,
    store: str,
    output: str,
    site: str = DEFAULT_SITE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enqueue each patent from incoming prepared worklist files once, unless the store has a real record for it.

    ``worklist`` contains either Parquet files or CSV files such as those written by ``split-list``. Duplicates are
    dropped no matter how far apart they arrive. For Parquet, Spark's state store retains every key. CSV files are
    streamed by path and read in splits, so they can be any size, and each batch is deduplicated against the queue.
    CSV rows are numbered in arrival order, and invalid records are written to ``quarantine``.
    """
    status_index = StoredStatusIndex(spark)

    def build_queue_entries(
        worklist_df: DataFrame, new_keys_df: DataFrame
    ) -> DataFrame:
        recorded_keys_df = get_recorded_keys(
            make_patent_filter(new_keys_df)(
                status_index.rows(PatentStore(spark, store))
            )
        )
        new_patents_df = filter_by_patents(
            deduplicate_worklist(worklist_df, "publication_number", "patent_num"),
            new_keys_df,
        )
        return new_patents_df.join(
            recorded_keys_df, "publication_number", "left_anti"
        ).select(
            "publication_number",
            "src_order",
            present(col("patent_num")).alias("patent_num"),
            page_url(col("publication_number"), site).alias("url"),
        )

    def process_parquet_batch(
        batch_df: DataFrame, tables: TableSet, marks: dict[str, int]
    ) -> None:
        batch_df = materialize(batch_df)
        tables.write(
            {
                "queue": build_queue_entries(
                    batch_df.where("NOT is_unseen_key"), batch_df.where("is_unseen_key")
                )
            },
            marks=marks,
        )

    def process_csv_batch(
        files_df: DataFrame, tables: TableSet, marks: dict[str, int]
    ) -> None:
        columns = {
            name: lit(name) for name in (PREPARED_WORKLIST_LAYOUT.key, "patent_num")
        }
        records_df = read_worklist_records(
            materialize(files_df), PREPARED_WORKLIST_LAYOUT.separator, columns
        )
        row_offset = tables.version.marks.get(_WORKLIST_ROW_COUNT_KEY, 0)
        valid_df, n_rows = materialize_with_count(
            add_row_numbers(
                records_df.where("problem IS NULL"),
                worklist_sort_columns(),
                "src_order",
            )
        )
        keys_df = materialize(get_stored_keys(valid_df))
        new_keys_df = keys_df.join(
            make_patent_filter(keys_df)(tables.read("queue", _QUEUE_SCHEMA)),
            "publication_number",
            "left_anti",
        )
        invalid_df = records_df.where("problem IS NOT NULL")
        appends = {
            "queue": build_queue_entries(
                valid_df.withColumn("src_order", col("src_order") + row_offset),
                materialize(new_keys_df),
            ),
            "quarantine": invalid_df.select(
                "file", "record_no", "problem", "record", "open_line"
            ),
        }
        tables.write(
            appends, marks=marks | {_WORKLIST_ROW_COUNT_KEY: row_offset + n_rows}
        )

    if (
        is_parquet(worklist)
        or not spark.read.load(
            worklist, "binaryFile", pathGlobFilter="*.parquet"
        ).isEmpty()
    ):
        stream_df = read_parquet_stream(
            spark, worklist, CRAWL_TABLE_SCHEMAS[PREPARED_WORKLIST_LAYOUT.table], pace
        ).drop("sic")
        unseen_keys_df = (
            stream_df.select("publication_number")
            .dropDuplicates()
            .withColumn("is_unseen_key", lit(True))
        )
        flagged_df = stream_df.withColumn("is_unseen_key", lit(False)).unionByName(
            unseen_keys_df, allowMissingColumns=True
        )
        run_once_per_batch(flagged_df, output, pace, process_parquet_batch)
    else:
        committed_parts = TableSet(spark, worklist).folders("parts")
        run_once_per_batch(
            read_file_path_stream(spark, committed_parts or worklist, "*", pace),
            output,
            pace,
            process_csv_batch,
        )
    return TableSet(spark, output).read("queue", _QUEUE_SCHEMA)
