import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from patentloom.llm.bpe import decode_ids
from patentloom.session import create_small_df
from tests.llm.samples import documents, replace_random_words, generate_text
from tests.support.tables import settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ["kept", "entities", "others"]
# The email address and junk texts are synthetic.
ADDRESS = "jo.doe@mail.example"
ITEM = generate_text("item", 30)
CLEAN_TEXTS = [generate_text(seed, 300) for seed in range(40)]
TEXTS = [
    *CLEAN_TEXTS,
    f"{generate_text('private', 300)} {ADDRESS}",
    CLEAN_TEXTS[0],
    replace_random_words(CLEAN_TEXTS[1], 0, 2),
    f"{generate_text('leak', 300)} {ITEM}",
    *(generate_text(seed, 300).replace(" ", "$$$ ") for seed in range(100, 104)),
    None,
    "",
]
NEAR_DUPLICATE_TEXTS = [f"{CLEAN_TEXTS[2]} {i}" for i in range(100)]


def write_corpus(spark, corpus_dir, texts, repeated):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    docs = create_small_df(spark, rows + rows[:repeated], DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id < 44), 0)
        for doc_id, *_ in rows[: len(TEXTS)] + rows[:repeated]
    ]
    create_small_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_df(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory, vocabulary):
    encoded_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path_factory.mktemp("corpus"), TEXTS + NEAR_DUPLICATE_TEXTS, 2
        ),
    )
    return decode_ids(encoded_df, vocabulary).orderBy("doc_id").collect()


def test_drops_junk_duplicates_and_contamination_and_preserves_clean_documents(result):
    assert [row.doc_id for row in result] == list(range(41))
    assert [row.decoded for row in result[:40]] == CLEAN_TEXTS


def test_pseudonymises_pii_before_encoding(result):
    pii_row = result[40]
    assert ADDRESS not in pii_row.decoded and pii_row.decoded.endswith(".example")
    assert (pii_row.n_chars, pii_row.n_tokens) == (
        len(pii_row.decoded),
        len(pii_row.ids),
    )


def test_preserves_passthrough_columns_across_stages(result):
    assert {(row.lang, row.source) for row in result} == {(None, "web")}
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"own"}


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(
        zip(
            corpus_pipeline.STAGES,
            [[0, 0, 3, 4], [0, 1, 2, 3, 4], *[[0, 0, 1, 2, 3, 4]] * 3],
        )
    ),
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, kept):
    ids_and_texts = [
        (0, CLEAN_TEXTS[0]),
        (1, None),
        (2, ""),
        (None, CLEAN_TEXTS[1]),
        (4, generate_text("long", 50_000)),
    ]
    rows = [
        (doc_id, text, None, None, i) for i, (doc_id, text) in enumerate(ids_and_texts)
    ]
    docs, (name, run_stage) = (
        create_small_df(spark, [rows[0], *rows], DOCUMENTS_SCHEMA),
        stage,
    )
    result = run_stage(
        spark, docs, write_corpus(spark, tmp_path, CLEAN_TEXTS[:1], repeated=0)
    )
    assert sorted(row.n_chars for row in result.collect()) == kept
    assert name == "bpe" or result.dtypes == docs.dtypes


def test_new_batch_requires_no_labels_or_extra_columns(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, TEXTS, repeated=0)
    batch = documents(spark, TEXTS[40:]).withColumn("doc_id", col("doc_id") + 1_000)
    result = corpus_pipeline.replace_personal_data(
        spark, corpus_pipeline.select_quality(spark, batch, corpus_dir), corpus_dir
    )
    assert {
        doc_id: ADDRESS in text for doc_id, text in result.collect()
    } == dict.fromkeys(range(1_000, 1_004), False)


@pytest.mark.parametrize(
    ("chosen", "n_kept"), [({}, 2), ({corpus_pipeline.SHINGLE_SETTING: "2"}, 1)]
)
def test_shorter_shingles_remove_heavily_edited_near_duplicate(spark, chosen, n_kept):
    with settings(spark, chosen):
        deduplicated_df = corpus_pipeline.keep_first_copies(
            spark,
            documents(
                spark, [CLEAN_TEXTS[0], replace_random_words(CLEAN_TEXTS[0], 0, 12)]
            ),
            "",
        )
    assert deduplicated_df.count() == n_kept


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, [], repeated=0)
        ).collect()
        == []
    )
