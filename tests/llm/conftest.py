import pytest

from patentloom.llm.corpus import Corpus, load_default_vocabulary


@pytest.fixture(scope="session")
def corpus(spark, data_dir) -> Corpus:
    return Corpus(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()
