"""Command line for the sales mart."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import datetime

from chronomart.jobs.mart import BAD_KEY_POLICIES, RunPolicy
from chronomart.plans.catalog import discover_named_queries
from chronomart.plans.live import STREAMS
from chronomart.plans.maintenance.queries import roll_back_run
from chronomart.plans.quality.queries import run_key_tests
from chronomart.plans.sales import ENTITIES, LIVE_ENTITIES, open_mart
from chronomart.session import start_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chronomart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source",
        required=True,
        help="folder of the source tables, or catalog:<schema>",
    )
    live = argparse.ArgumentParser(add_help=False)
    live.add_argument(
        "--live",
        action="store_true",
        help="read the live source tables, not landed extracts",
    )
    target_help = "warehouse folder"

    build = subparsers.add_parser(
        "build",
        parents=[source, live],
        help="snapshot all entities and refresh dimensions",
    )
    build.add_argument("--target", required=True, help=target_help)
    build.add_argument(
        "--entity", action="append", choices=[entity.name for entity in ENTITIES]
    )
    build.add_argument(
        "--run-time",
        action="append",
        type=datetime.fromisoformat,
        help="default: all waiting runs",
    )
    build.add_argument("--bad-keys", choices=BAD_KEY_POLICIES, default="quarantine")
    build.add_argument(
        "--max-missing-share",
        type=float,
        help="skip extracts that lack more of the open keys",
    )
    build.add_argument(
        "--expose",
        action="store_true",
        help="keep histories and dimensions readable by name",
    )
    build.set_defaults(command=_cmd_build)

    withdraw = subparsers.add_parser(
        "withdraw", help="undo one run of an entity, although later ones built on it"
    )
    withdraw.add_argument("--target", required=True, help=target_help)
    withdraw.add_argument(
        "--entity", required=True, choices=[entity.name for entity in ENTITIES]
    )
    withdraw.add_argument("--run-time", required=True, type=datetime.fromisoformat)
    withdraw.set_defaults(command=_cmd_withdraw)

    test = subparsers.add_parser(
        "test",
        parents=[source, live],
        help="run the key tests; exit with 1 if any fails",
    )
    test.add_argument("--target", help=target_help)
    test.set_defaults(command=_cmd_test)

    run = subparsers.add_parser("run", parents=[source], help="run one named query")
    run.add_argument("query", choices=discover_named_queries(), metavar="QUERY")
    run.add_argument("--target", help=f"{target_help}, for queries that write")
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show its first rows",
    )
    run.set_defaults(command=_cmd_run)

    stream = subparsers.add_parser(
        "stream", help="run one streaming job, resuming where it stopped"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the source's files arrive"
    )
    stream.add_argument("--target", required=True, help=target_help)
    stream.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that have arrived are done",
    )
    stream.set_defaults(command=_cmd_stream)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_cmd_list
    )
    return parser


def _cmd_build(arguments: argparse.Namespace) -> int:
    mart = open_mart(start_session(), arguments.target)
    all_entities = LIVE_ENTITIES if arguments.live else ENTITIES
    entities = [
        entity
        for entity in all_entities
        if not arguments.entity or entity.name in arguments.entity
    ]
    policy = RunPolicy(arguments.bad_keys, arguments.max_missing_share)
    if arguments.expose:
        for entity in entities:
            mart.expose(entity)
    summary = mart.build(arguments.source, entities, arguments.run_time, policy)
    summary.orderBy("run_ts", "entity", ascending=False).show(truncate=False)
    return 0


def _cmd_withdraw(arguments: argparse.Namespace) -> int:
    entity = next(entity for entity in ENTITIES if entity.name == arguments.entity)
    roll_back_run(
        open_mart(start_session(), arguments.target), entity, arguments.run_time
    )
    return 0


def _cmd_test(arguments: argparse.Namespace) -> int:
    entities = LIVE_ENTITIES if arguments.live else ENTITIES
    report = run_key_tests(
        start_session(), arguments.source, arguments.target, entities
    )
    report.outcomes.show(truncate=False)
    return 0 if report.passed else 1


def _cmd_run(arguments: argparse.Namespace) -> int:
    query = discover_named_queries()[arguments.query]
    query_kwargs = (
        {"target": arguments.target}
        if "target" in inspect.signature(query).parameters
        else {}
    )
    result = query(start_session(), arguments.source, **query_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)
    return 0


def _cmd_stream(arguments: argparse.Namespace) -> int:
    spark = start_session()
    mart = open_mart(spark, arguments.target)
    create_job, source = STREAMS[arguments.job]
    stream = source.read_stream(spark, arguments.landing)
    checkpoint = mart.warehouse.path(arguments.job, "checkpoints")
    if arguments.once:
        create_job(mart).drain(stream, checkpoint)
    else:
        create_job(mart).start(stream, checkpoint).awaitTermination()
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    lines = (
        f"{name:40}{inspect.getdoc(query).splitlines()[0]}\n"
        for name, query in discover_named_queries().items()
    )
    sys.stdout.write("".join(lines))
    return 0
