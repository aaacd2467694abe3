"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from patentloom.session import create_small_df

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ung ge ver ein keit ü ß ich au".split(),
    "fr": "eau que ment oi é è ou aux tre ç".split(),
    "ru": "про сто ва ни ко ль ый же до ска".split(),
}

#: Texts that tokenisers tend to disagree on.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two\twords ",
    "no\u00a0break\u2028and\x1cother\x85spaces\u3000here",
    "İstanbul ǅ ẞ K ÉCOLE École école",
    "😀 𝒳𝒴 e\u0301 \x00 \ufeff \U0010ffff",
    "# * $ % & | < > 12 345",
    "a\n\na\r\na\n \n \nb\na",
]


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` of the given column values as an unsigned integer."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return digest


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_small_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])
