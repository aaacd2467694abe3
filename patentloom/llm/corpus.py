"""Readers for a corpus folder: documents, web pages, embeddings, benchmark items and labels, each in ``<name>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession

from patentloom.llm.bpe import Vocabulary, load_vocabulary
from patentloom.llm.settings import configure_corpus_session
from patentloom.operators.parallel import repartition_if_small

SURROGATE_KEY_SETTING = "spark.patentloom.surrogate.secret"


class Corpus:
    """Read-only access to a corpus folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_corpus_session(spark)
        self.folder = str(folder).rstrip("/")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Return the documents table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return repartition_if_small(self._table("documents"), "doc_id")

    def texts(self) -> DataFrame:
        return self.documents().select("doc_id", "text")

    def urls(self) -> DataFrame:
        return self._table("pages").select("page_id", "url")

    def embeddings(self) -> DataFrame:
        return self._table("embeddings").select("vec_id", "embedding", "label")

    def benchmark(self) -> DataFrame:
        return self._table("benchmark").select("item_id", "text")

    def labels(self) -> DataFrame:
        """Return binary ``quality`` (1 is good) and ``toxic`` (1 is toxic) labels for a subset of the documents."""
        return self._table("labels").select("doc_id", "quality", "toxic")


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret key for PII surrogates. The default is public and for testing only; set your own for real PII."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "patentloom trial").encode()
