"""Test the CLI in-process, using the test suite's Spark session."""

import json
from pathlib import Path

import pytest

from graphwake.cli import main
from graphwake.jobs import discover_jobs
from tests.support import (
    BASE,
    V,
    timestamp_at,
    graph,
    link,
    removal,
    collect_rows,
    update,
)

A, B = f"{BASE}/a", f"{BASE}/a/b"


@pytest.fixture
def folders(make_tables, output) -> list[str]:
    events = [update(1, "/a"), update(2, "/unknown"), removal(3, "/c")]
    folder = make_tables(
        triples=graph(A, link(A, V.contains, B)) + graph(B), change_events=events
    )
    return ["--tables", folder, "--output", output.path]


def read_recorded_uris(spark, folder_args: list[str], save_path: Path) -> set[str]:
    main(["show", "recorder", *folder_args, "--save", str(save_path)])
    return {row.uri for row in collect_rows(spark.read.parquet(str(save_path)))}


def test_cat_status_and_failures_report_backlog_results(folders, output, capsys):
    sink_args = ["--sinks", "snapshots", "--rdf-format", "turtle"]
    main(["backlog", *folders, *sink_args])
    main(["compact", *folders, *sink_args])
    main(["cat", "repo.example/8080/rest/a.ttl", "--output", output.path])
    expected_lines = [
        f"<{A}>",
        f"    <{V.contains}> <{B}> ;",
        f"    <{V.rdf_type}> <{V.indexable}> ;",
        "    .",
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
    main(["status", *folders, *sink_args])
    assert capsys.readouterr().out == "snapshots: 0 waiting\n"
    main(["failures", *folders, *sink_args])
    assert "|snapshots|retrieval_failed|    1|" in capsys.readouterr().out


def test_rdf_folder_uses_requested_format_and_extension(folders, output):
    main(["backlog", *folders, "--sinks", "--rdf-folder", "ntriples:.txt"])
    line_counts = {
        path.name: len(path.read_text().splitlines())
        for path in Path(output.path, "files").rglob("*.txt")
    }
    assert line_counts == {"a.txt": 2, "c.txt": 0}


def test_reindex_processes_subtree_and_rejects_invalid_uri(
    spark, folders, tmp_path, capsys
):
    main(["reindex", *folders, "--sinks", "recorder", "--base-uri", A])
    with pytest.raises(SystemExit):
        main(["reindex", *folders, "--sinks", "recorder", "--base-uri", "not a uri"])
    assert (
        capsys.readouterr().out
        == "200 Reindexing started\n400 Error: the baseURI is invalid\n"
    )
    assert read_recorded_uris(spark, folders, tmp_path / "saved") == {A, B}
    with pytest.raises(ValueError, match="ordered by sequence"):
        main(["backlog", *folders, "--sinks", "recorder", "--clock", "arrival"])


def test_stream_reads_json_lines_from_landing_directory(
    spark, folders, output, tmp_path
):
    message = {
        "seq": 1,
        "message_id": "m",
        "base_url": BASE,
        "identifier": "/a/b",
        "received_ts": timestamp_at(0).isoformat(),
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The second line is deliberately truncated.
    (landing_dir / "messages.json").write_text(json.dumps(message) + '\n{"seq": 2')
    main(
        [
            "stream",
            *folders,
            "--sinks",
            "recorder",
            "--json-lines",
            str(landing_dir),
            "--with-requests",
            "--once",
        ]
    )
    assert read_recorded_uris(spark, folders, tmp_path / "saved") == {B}
    assert (output / "unreadable_lines").exists()


def test_find_search_and_match_query_live_sinks(spark, make_tables, output, capsys):
    documents = [
        (uri, [{"field": "subject", "vals": [value]}], None)
        for uri, value in ((A, "a=b"), (B, "other"))
    ]
    folder = make_tables(
        search_docs=documents,
        store_triples=[link(A, V.contains, B), link(B, V.has_parent, A)],
    )
    folder_args = ["--tables", folder, "--output", output.path]
    with pytest.raises(FileNotFoundError, match="no sink 'search'"):
        main(["find", "subject=a=b", *folder_args])
    main(["backlog", *folder_args, "--sinks", "search", "triples"])
    main(["find", "subject=a=b", *folder_args])
    assert capsys.readouterr().out.count(BASE) == 1
    spark.sql(
        "SELECT 'asked' search_name, 'subject' field, 'other' value"
    ).write.parquet(f"{folder}/searches")
    main(["search", f"{folder}/searches", "--output", output.path])
    assert capsys.readouterr().out.count(B) == 1
    main(["match", "--object", B, *folder_args])
    stdout = capsys.readouterr().out
    assert V.contains in stdout and V.has_parent not in stdout


def test_lists_and_runs_jobs(folders, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(["job", "container_children", *folders])
    assert B in capsys.readouterr().out


def test_reports_stream_outcomes_and_directories_superseded_by_compaction(
    folders, output, capsys
):
    main(["stream", *folders, "--sinks", "recorder", "--once"])
    main(["outcomes", *folders, "--sinks", "recorder"])
    assert "|    1|recorder|retrieval_failed|    1|" in capsys.readouterr().out
    main(["compact", *folders, "--sinks", "recorder"])
    main(["superseded", "--output", output.path])
    assert "sinks/recorder/000000001/000000001.seq-1" in capsys.readouterr().out
