"""Test the CLI end to end, from raw file ingestion to query results."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_rows
from trovemart import cli
from trovemart.sources.operational import Sources


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_help_lists_every_job():
    usage = cli.build_parser().format_help()
    assert len(cli.get_all_jobs()) > 90 and all(
        name in usage for name in cli.get_all_jobs()
    )


def test_option_types_match_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["stage_documents_in_box", "in", "--west", "-1.5"]).west == -1.5
    assert parse(["graph_load", "in", "--replace"]).replace is True
    with pytest.raises(SystemExit):
        parse(["stage_documents_lookup", "in", "--equals", "colour"])


def test_generates_insert_statements_from_xml_files(spark, run, tmp_path):
    xml_path = tmp_path / "a.xml"
    source_dir = tmp_path / "sources"
    output_dir = tmp_path / "output"
    xml_path.write_text(
        "\ufeff<CountryList>\r\n<country sc='XA' lc='XAA' co_name=\"L'Île\"/></CountryList>",
        "utf-8",
    )
    for _ in range(2):
        run("land_xml_files", source_dir, xml_path)
    run(
        "xml_country_inserts",
        source_dir,
        "--output",
        output_dir,
        "--output-format",
        "json",
    )
    statement = (
        "INSERT INTO country2 (code, code3, name) VALUES ('XA', 'XAA', 'L''Île');"
    )
    assert_rows(spark.read.json(str(output_dir)).select("statement"), [(statement,)])


def test_lookup_filters_ingested_csv_records(run, tmp_path):
    (tmp_path / "stages.csv").write_text('stage_id,note\nwanted,"a=b"\nother,c\n')
    run("land_stage_files", tmp_path, tmp_path / "stages.csv")
    stdout = run("stage_documents_lookup", tmp_path, "--equals", "note=a=b")
    assert "wanted" in stdout and "other" not in stdout


def test_graph_ingestion_is_idempotent_and_continues_line_numbers(spark, run, tmp_path):
    (tmp_path / "visits.csv").write_text("a\r\n\r\nb")
    for export_date in ("2021-07-01", "2021-08-01", "2021-08-01"):
        run("land_graph_delivery", tmp_path, tmp_path / "visits.csv", export_date)
    lines_df = Sources.parquet(spark, str(tmp_path)).graph_csv
    assert_rows(
        lines_df.select("line_no", "line_text"), enumerate(["a", "", "b"] * 2, 1)
    )


def test_unused_folders_requires_store_and_lists_superseded_commits(
    spark, run, empty_dir, tmp_path
):
    (tmp_path / "other" / "commit=1").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        run("unused_folders", tmp_path)
    for _ in range(2):
        run("type_dim_load", empty_dir, "--store-dir", tmp_path / "store")
    run("unused_folders", tmp_path / "store", "--output", tmp_path / "listed")
    (unused_row,) = spark.read.parquet(str(tmp_path / "listed")).collect()
    assert "/type_dim/commit=0000000001_" in unused_row.folder
