"""Tests for loading large folders of saved pages, using synthetic valid and malformed files."""

from patentloom.jobs.maintenance import load_page_folder
from patentloom.sources.page_folder import read_page_folder
from tests.support.tables import assert_same_rows


def test_distributed_listing_matches_driver_file_index(spark, tmp_path):
    folder = tmp_path / "saved pages"
    pages = {
        "US1.html": b"a\r\n",
        "a b/c=d/US%2F2 +.htm": b"\xff",
        "_k=v/US3.html": "é".encode(),
    }
    ignored_files = [
        ".US4.html",
        "_US5.html",
        "_old/US6.html",
        ".old/US7.html",
        "new._COPYING_/US8.html",
        "notes.txt",
    ]
    for name, content in (
        pages | dict.fromkeys(ignored_files, b"x") | {"empty.html": b""}
    ).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    (folder / "US9.html").symlink_to(folder / "US1.html")
    (folder / "broken.html").symlink_to(folder / "absent")

    loaded_df = read_page_folder(spark, str(folder))
    file_index_df = read_page_folder(spark, f"{folder}*")
    assert file_index_df.inputFiles() and all(
        file.endswith(".parquet") for file in loaded_df.inputFiles()
    )
    assert loaded_df.dtypes == file_index_df.dtypes
    assert_same_rows(loaded_df, file_index_df.collect())
    expected = [("US1", "a\r\n"), ("US/2 +", "\ufffd"), ("US3", "é"), ("US9", "a\r\n")]
    assert_same_rows(loaded_df.select("publication_number", "html"), expected)


def test_task_count_scales_with_page_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("patentloom.sources.page_folder._PAGES_PER_TASK", 20)
    monkeypatch.setattr("patentloom.sources.page_folder.parallelism", lambda spark: 2)
    (tmp_path / "pages").mkdir()
    for i in range(400):
        (tmp_path / "pages" / f"US{i}.html").write_text("x")
    loaded_df = load_page_folder(spark, f"{tmp_path}/pages", f"{tmp_path}/captures")
    assert loaded_df.count() == 400 and len(loaded_df.inputFiles()) >= 20
