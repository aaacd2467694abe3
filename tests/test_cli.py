"""End-to-end CLI tests, from saved pages to a verified export. The sample page is synthetic."""

import pytest

from patentloom.cli import JOBS, build_parser, run
from patentloom.schemas import PATENTS_TABLE
from patentloom.sources.store import PatentStore
from tests.support.samples import make_page
from tests.support.tables import write_rows


@pytest.fixture
def command(spark, tmp_path):
    return lambda line: run(
        spark, build_parser().parse_args(line.replace("~", str(tmp_path)).split())
    )


def test_end_to_end_from_saved_pages_to_verified_export(spark, command, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "US1.html").write_text(make_page())
    (tmp_path / "list.csv").write_text("patent_num\n1\n2\n")
    assert command("load-pages --folder ~/pages --output ~/captures") == 0
    assert (
        command(
            "ingest-range --worklist ~/list.csv --captures ~/captures --store ~/store --country US --to-index 5"
        )
        == 0
    )
    assert (
        command(
            "export --store ~/store --output ~/out --tables patent_datas patent_citations"
        )
        == 0
    )
    assert command("verify --store ~/store --exports ~/out --result ~/checks") == 1
    assert (
        command(
            "stream-sessions --captures ~/captures --output ~/sessions --max-files 1"
        )
        == 0
    )
    passed_df = spark.read.parquet(f"{tmp_path}/checks").where("verdict = 'ok'")
    assert {row.table_name: row.csv_rows for row in passed_df.collect()} == {
        "patent_datas": 1,
        "patent_citations": 2,
    }

    assert command("query build_citation_graph --folder ~ --result ~/edges") == 0
    assert command("query export_patents_csv --folder ~ --result ~/patents") == 0
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("edges", "patents")
    ] == [2, 1]
    PatentStore(spark, f"{tmp_path}/store").register_views()
    assert spark.sql("SELECT publication_number FROM patent_datas").collect() == [
        ("US1",)
    ]


def test_verify_prints_all_failures_and_exits_nonzero(
    spark, command, tmp_path, capsys, caplog
):
    rows = [{"id": 1, "shard": f"US_{n}_{n + 1}"} for n in range(115)]
    PatentStore(spark, f"{tmp_path}/store").adopt(
        {PATENTS_TABLE: write_rows(tmp_path / "rows.parquet", PATENTS_TABLE, rows)}
    )
    assert command("verify --store ~/store --exports ~/out") == 1
    assert (
        capsys.readouterr().out.count("missing_csv\n") == 460
        and "'missing_csv': 460" in caplog.text
    )
    assert (
        command(
            "export-range --store ~/store --output ~/out --from-index 0 --to-index 1"
        )
        == 0
    )
    assert command("verify --store ~/store --exports ~/out --shard US_0_1") == 0


def test_named_query_accepts_parameters(command, messy, capsys):
    assert (
        command(f"query search_patent_text --folder {messy.folder} --query rotor") == 0
    )
    assert "score" in capsys.readouterr().out


def test_invalid_arguments_log_error_and_exit_nonzero(command, caplog):
    assert (
        command("ingest-range --worklist ~/a --captures ~/b --store ~/c --country DE")
        == 1
    )
    assert command("export --store ~/nowhere --output ~/out") == 1
    assert "unknown country 'DE'" in caplog.text and "no patent store" in caplog.text


@pytest.mark.parametrize("name", [*JOBS, "query"])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"usage: patentloom {name}" in capsys.readouterr().out
