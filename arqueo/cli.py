"""The command line. It exits with 0 on success, 1 when a job fails and 2 when it is called wrongly."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date
from inspect import Parameter, getmembers, isfunction, signature

from arqueo import commands
from arqueo.catalogue import all_queries
from arqueo.plans.migration.layouts import JOBS
from arqueo.plans.serving.enquiries import Enquiries, NotFound
from arqueo.session import get_session
from arqueo.settings import ErrorCaps, LedgerSettings

log = logging.getLogger(__name__)

# How the options of an enquiry are read. All others are whole numbers.
_ENQUIRY_ARG_TYPES = {"reference": str, "name": str} | dict.fromkeys(
    ("day", "start", "end"), date.fromisoformat
)


def main(arguments: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        options = _build_parser().parse_args(arguments)
    except SystemExit as stop:
        return stop.code
    try:
        options.run(get_session(), options)
    except (commands.UsageError, NotFound) as error:
        log.error("%s: %s", options.command, error)
        return 1 if isinstance(error, NotFound) else 2
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    stored, capped, alerting, data, optional_data = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder of the written tables"
    )
    capped.add_argument(
        "--max-invalid",
        type=_cap,
        default=ErrorCaps().invalid_rows,
        help="a number, or none",
    )
    capped.add_argument(
        "--max-malformed",
        type=_cap,
        default=ErrorCaps().malformed_lines,
        help="a number, or none",
    )
    alerting.add_argument(
        "--alert-threshold",
        type=int,
        default=LedgerSettings().alert_threshold,
        help="in pesos",
    )
    for parent in (data, optional_data):
        parent.add_argument(
            "--data",
            required=parent is data,
            help="folder of the input tables, as <name>.parquet",
        )

    parser = ArgumentParser(
        "arqueo", description="Back-office data jobs for a retail bank."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    migrate = command(commands.migrate, stored, capped, optional_data)
    migrate.add_argument(
        "--job",
        type=str.lower,
        choices=[*JOBS, commands.ALL_JOBS],
        default=commands.ALL_JOBS,
    )
    migrate.add_argument("--run-id", help="resume this earlier run")
    for job in JOBS:
        migrate.add_argument(
            f"--{job}",
            metavar="CSV",
            help="read this job's input from CSV instead of --data",
        )

    command(commands.ingest, stored, capped).add_argument(
        "--folder", required=True, help="where the files are"
    )
    command(commands.rebuild, stored)
    command(commands.clients, stored, data)
    command(commands.settle, stored, alerting, data)
    command(commands.reconcile, stored, data)
    command(commands.redeliver, stored, alerting, data)

    contested = command(commands.contested, stored)
    contested.add_argument(
        "--since", type=int, default=1, help="count the claims from this batch on"
    )
    contested.add_argument(
        "--output", required=True, help="a new Parquet folder for the report"
    )

    stream = command(commands.stream, stored, capped, alerting, optional_data)
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--folder",
        help="what to watch; topic subscribers default to the ledger's messages",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    export = command(commands.export, stored)
    export.add_argument("channel", choices=["mobile", "web"])
    export.add_argument(
        "--output", required=True, help="a new folder for the documents"
    )

    command(commands.arrange, stored)
    _add_enquiry_subcommands(command(commands.show), stored)

    command(commands.queries)
    query = command(commands.query, data)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="as listed by the queries command",
    )
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser


def _add_enquiry_subcommands(show: ArgumentParser, stored: ArgumentParser) -> None:
    """A subcommand for each method of ``Enquiries``, with an option for each of its parameters."""
    subparsers = show.add_subparsers(dest="enquiry", required=True)
    for name, method in getmembers(Enquiries, isfunction):
        if name.startswith("_"):
            continue
        enquiry = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__, parents=[stored]
        )
        _, *parameters = signature(method).parameters.values()
        enquiry.set_defaults(parameters=[parameter.name for parameter in parameters])
        for parameter in parameters:
            enquiry.add_argument(
                f"--{parameter.name}",
                type=_ENQUIRY_ARG_TYPES.get(parameter.name, int),
                required=parameter.default is Parameter.empty,
                default=parameter.default,
            )


def _cap(text: str) -> int | None:
    return None if text == "none" else int(text)
