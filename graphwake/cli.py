"""Keep search indexes, triple stores and file stores in step with linked-data repositories."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from graphwake.indexer import Indexer
from graphwake.jobs import discover_jobs
from graphwake.operators.intake import STARTED, validate_requests
from graphwake.operators.patterns import Pattern, Term
from graphwake.operators.rdf_writers import RDF_FORMATS, RdfFormat
from graphwake.operators.steps import Clock
from graphwake.plans.lookups import find_documents, match_triples
from graphwake.redelivery import Redelivery
from graphwake.session import build_session
from graphwake.sinks.archive import ExportFolder, HistoryFolder
from graphwake.sinks.rdf_files import RdfFiles
from graphwake.sinks.rdf_folder import RdfFolder
from graphwake.sinks.registry import (
    DEFAULT_SINKS,
    SINK_NAMES,
    create_builtin_sink,
    registered_sinks,
    stored_files,
)
from graphwake.sinks.searchable import SearchableIndex
from graphwake.sources.messages import read_json_line_stream, read_kafka_stream
from graphwake.sources.tables import Tables
from graphwake.storage.folders import Location
from graphwake.storage.journal import find_superseded_folders
from graphwake.storage.scratch import Scratch
from graphwake.streaming.indexing import start_indexing, start_indexing_lines
from graphwake.streaming.outcomes import OutcomeRecorder


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("graphwake").setLevel(logging.INFO)
    options.run(options)


def stream(options: argparse.Namespace) -> None:
    """Consume change messages as they come, and keep the sinks in step."""
    spark = _get_spark_session()
    indexer = _build_indexer(spark, options, is_streamed=True)
    source = Tables(spark, options.source or options.tables)
    every = None if options.once else options.every
    requests = source.stream("reindex_requests") if options.with_requests else None
    with OutcomeRecorder(indexer).reporting():
        if options.json_lines:
            lines = read_json_line_stream(spark, options.json_lines)
            query = start_indexing_lines(
                indexer, lines, requests, every, options.redeliver
            )
        else:
            messages = (
                read_kafka_stream(spark, *options.kafka)
                if options.kafka
                else source.stream("change_events")
            )
            query = start_indexing(
                indexer, messages, requests, every, redelivers=options.redeliver
            )
        query.awaitTermination()
    indexer.run()


def backlog(options: argparse.Namespace) -> None:
    """Work off the messages that no earlier run took."""
    spark = _get_spark_session()
    _build_indexer(spark, options).run(
        Tables(spark, options.source or options.tables).read("change_events")
    )


def redeliver(options: argparse.Namespace) -> None:
    """Update again the resources whose content has come or changed. The first call only notes what there is."""
    redelivery = Redelivery(_build_indexer(_get_spark_session(), options))
    if redelivery.content.exists():
        redelivery.deliver(datetime.now(UTC))
    else:
        redelivery.note()


def reindex(options: argparse.Namespace) -> None:
    """Index one resource or tree again, or carry out a table of such requests."""
    spark = _get_spark_session()
    indexer = _build_indexer(spark, options)
    if options.base_uri is None:
        indexer.run(
            requests=Tables(spark, options.source or options.tables).read(
                "reindex_requests"
            )
        )
        indexer.requests.read().groupBy("status", "message").count().show(
            truncate=False
        )
        return
    request = indexer.request_for(options.base_uri, options.recursive)
    answer = validate_requests(request).first()
    print(answer["status"], answer["message"])
    indexer.run(requests=request)
    if answer["status"] != STARTED:
        sys.exit(1)


def compact(options: argparse.Namespace) -> None:
    """Rewrite the sinks and records of an output folder so that they are quick to read."""
    _build_indexer(_get_spark_session(), options).compact()


def status(options: argparse.Namespace) -> None:
    """Tell how many batches each sink is behind, and exit with 1 if any is."""
    waiting = _build_indexer(_get_spark_session(), options).waiting_batches()
    for name, batches in waiting.items():
        print(f"{name}: {len(batches)} waiting")
    if any(waiting.values()):
        sys.exit(1)


def failures(options: argparse.Namespace) -> None:
    """Count the steps that failed or were rejected, by sink and reason."""
    logged = _build_indexer(_get_spark_session(), options).failures()
    _output_result(
        logged.groupBy("sink", "reason").count().orderBy("sink", "reason"), options
    )


def outcomes(options: argparse.Namespace) -> None:
    """Show how the steps of each streamed batch ended at each sink."""
    _output_result(
        OutcomeRecorder(_build_indexer(_get_spark_session(), options))
        .read()
        .orderBy("batch", "sink", "outcome"),
        options,
    )


def superseded(options: argparse.Namespace) -> None:
    """List the folders that no table uses any more. Remove them once no reader still has them open."""
    sys.stdout.writelines(
        f"{path}\n"
        for path in find_superseded_folders(
            Location(_get_spark_session(), options.output)
        )
    )


def show(options: argparse.Namespace) -> None:
    """Show what a sink holds, or save it as a plain Parquet table."""
    spark = _get_spark_session()
    sink = create_builtin_sink(
        options.sink, Tables(spark, options.tables), Location(spark, options.output)
    )
    _output_result(sink.read().drop("position"), options)


def find(options: argparse.Namespace) -> None:
    """Find the search documents that hold all of the given values."""
    conditions = [
        tuple(condition.partition("=")[::2]) for condition in options.conditions
    ]
    found = find_documents(
        _get_spark_session(), options.tables, options.output, {"asked": conditions}
    )
    _output_result(found.drop("search_name"), options)


def search(options: argparse.Namespace) -> None:
    """Bring the search index's postings up to date, and answer a Parquet table of search_name, field and value."""
    spark = _get_spark_session()
    index = SearchableIndex(Location(spark, options.output))
    index.follow()
    with Scratch(spark) as scratch:
        _output_result(
            index.search(spark.read.parquet(options.searches), scratch), options
        )


def match(options: argparse.Namespace) -> None:
    """Find the stored triples with the given subject, predicate and object, or any of them."""
    pattern = Pattern(Term(options.subject), options.predicate, Term(options.object))
    _output_result(
        match_triples(
            _get_spark_session(), options.tables, options.output, {"asked": pattern}
        ).drop("pattern"),
        options,
    )


def cat(options: argparse.Namespace) -> None:
    """Print one stored RDF file."""
    sys.stdout.buffer.writelines(
        RdfFiles(Location(_get_spark_session(), options.output)).open(options.path)
    )


def job(options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs."""
    function = discover_jobs()[options.name]
    output = (
        {"output": options.output}
        if "output" in inspect.signature(function).parameters
        else {}
    )
    _output_result(function(_get_spark_session(), options.tables, **output), options)


def jobs(_options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    summaries = {
        name: inspect.getdoc(function).splitlines()[0]
        for name, function in discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:29}{summary}\n" for name, summary in sorted(summaries.items()))
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_indexer(
    spark: SparkSession, options: argparse.Namespace, is_streamed: bool = False
) -> Indexer:
    tables = Tables(spark, options.tables)
    output = Location(spark, options.output)
    rdf_format = RDF_FORMATS[options.rdf_format]
    if options.sinks is None and tables.location("sinks").exists():
        sinks = registered_sinks(tables, output, rdf_format, is_streamed)
    else:
        names = DEFAULT_SINKS if options.sinks is None else options.sinks
        sinks = [
            create_builtin_sink(name, tables, output, rdf_format, is_streamed)
            for name in names
        ]
    if options.rdf_folder:
        sinks.append(RdfFolder(output, options.rdf_folder))
    if options.archive:
        sinks += [
            HistoryFolder(output),
            ExportFolder(output, initial=stored_files(tables, "exports")),
        ]
    return Indexer(tables, sinks, output, options.clock)


def _rdf_format(text: str) -> RdfFormat:
    name, _, extension = text.partition(":")
    if name not in RDF_FORMATS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(RDF_FORMATS)}")
    return replace(
        RDF_FORMATS[name], extension=extension or RDF_FORMATS[name].extension
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    tables, output, indexing, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    tables.add_argument(
        "--tables", required=True, metavar="DIR", help="folder of the input tables"
    )
    output.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="folder of the sinks and their records",
    )
    indexing.add_argument(
        "--source",
        metavar="DIR",
        help="folder of the messages and requests, if not --tables",
    )
    indexing.add_argument(
        "--sinks",
        nargs="*",
        choices=SINK_NAMES,
        metavar="SINK",
        help=f"default: those of the table 'sinks', or without it {', '.join(DEFAULT_SINKS)}",
    )
    indexing.add_argument(
        "--rdf-format",
        choices=RDF_FORMATS,
        default="ntriples",
        help="of the sink 'snapshots'",
    )
    indexing.add_argument(
        "--clock",
        type=Clock,
        choices=Clock,
        help="what orders the steps of a new output folder",
    )
    indexing.add_argument(
        "--rdf-folder",
        nargs="+",
        type=_rdf_format,
        metavar="FORMAT[:EXTENSION]",
        help=f"also keep whole files under 'files' in the output folder, as {', '.join(RDF_FORMATS)}",
    )
    indexing.add_argument(
        "--archive",
        action="store_true",
        help="also keep history and exports as files in 'archive'",
    )
    result.add_argument(
        "--save", metavar="DIR", help="write the whole result to this new folder"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --save"
    )

    parser = argparse.ArgumentParser(prog="graphwake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    streaming = command(stream, tables, output, indexing)
    streaming.add_argument("--every", default="30 seconds", help="time between batches")
    streaming.add_argument(
        "--once", action="store_true", help="stop when all that has arrived is done"
    )
    streaming.add_argument(
        "--with-requests", action="store_true", help="take reindex requests too"
    )
    streaming.add_argument(
        "--redeliver",
        action="store_true",
        help="update again when content comes or changes",
    )
    origin = streaming.add_mutually_exclusive_group()
    origin.add_argument(
        "--json-lines", metavar="DIR", help="read the messages from a landing folder"
    )
    origin.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="read the messages from Kafka",
    )

    command(backlog, tables, output, indexing)
    command(redeliver, tables, output, indexing)
    reindexing = command(reindex, tables, output, indexing)
    reindexing.add_argument(
        "--base-uri", help="where to start; without it, the table of requests is read"
    )
    reindexing.add_argument(
        "--recursive", action=argparse.BooleanOptionalAction, default=True
    )
    command(compact, tables, output, indexing)
    command(status, tables, output, indexing)
    command(failures, tables, output, indexing, result)
    command(outcomes, tables, output, indexing, result)
    command(superseded, output)
    command(show, tables, output, result).add_argument("sink", choices=SINK_NAMES)
    command(find, tables, output, result).add_argument(
        "conditions", nargs="+", metavar="FIELD=VALUE"
    )
    command(search, output, result).add_argument("searches", metavar="TABLE")
    matching = command(match, tables, output, result)
    for part in ("--subject", "--predicate", "--object"):
        matching.add_argument(part)
    command(cat, output).add_argument("path")
    running = command(job, tables, result)
    running.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="see the command 'jobs'"
    )
    running.add_argument(
        "--output",
        metavar="DIR",
        help="folder of the sinks or tables that the job works on",
    )
    command(jobs)
    return parser
