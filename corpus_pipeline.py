"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, pseudonymise and tokenise.

Each stage takes a session, the previous stage's output, and the corpus directory. Texts may be of any length and any
column may be null. Extra columns pass through every stage regardless of their names, except that the last stage
overwrites ``ids`` and ``n_tokens``. Empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py <corpus folder> <new output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from patentloom.llm.bpe import encode_texts
from patentloom.llm.corpus import Corpus, load_default_vocabulary, get_surrogate_key
from patentloom.llm.decontamination import drop_contaminated
from patentloom.llm.near_dedup import drop_near_duplicates
from patentloom.llm.pii import pseudonymise
from patentloom.llm.quality_classifier import drop_rejected, fit_quality_model
from patentloom.llm.tile_links import SimilarityConfig
from patentloom.persistence.location import TemporaryFolder
from patentloom.persistence.scratch import save, scratch_path, scratch_scope
from patentloom.session import build_session

SHINGLE_SETTING = "spark.patentloom.pipeline.shingleWords"


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents selected by importance resampling, dropping those with a blocklisted word or no words.

    The model is fitted on the documents and labels in the corpus directory, so ``docs`` may be any new batch.
    """
    corpus = Corpus(spark, sf_dir)
    return drop_rejected(docs, fit_quality_model(corpus.texts(), corpus.labels()))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using a similarity threshold of 0.8.

    Identical rows are also deduplicated. The shingle size is five words unless overridden by ``SHINGLE_SETTING``;
    shorter shingles match duplicates with more edits.
    """
    return drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=int(spark.conf.get(SHINGLE_SETTING, "5")))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values, keeping every document.

    Null text stays null. If an ``n_chars`` column exists, it is recomputed for rewritten texts.
    """
    # Pack extra columns into a struct so that the operator's output columns cannot overwrite them.
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("others")
    )
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(size("entities") > 0, new_length).otherwise(
            columns["n_chars"]
        )
    return pseudonymise(packed, get_surrogate_key(spark)).select(
        [value.alias(name) for name, value in columns.items()]
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and token count. Null or empty text yields no tokens."""
    return (
        encode_texts(docs, load_default_vocabulary())
        .withColumn("n_tokens", size("ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("near_dedup", keep_first_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output stays in shared scratch storage until the next is written."""
    docs = Corpus(spark, sf_dir).documents()
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, scratch_path(spark, name))
        with scratch_scope(spark):
            docs = save(stage(spark, docs, sf_dir), f"{stage_dir}/documents")
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
