"""Command-line interface: run streaming jobs, run a report on a data directory, or list the available jobs."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, date, datetime
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from curbwatch.catalog import REPORTS, STREAM_JOBS
from curbwatch.session import build_session
from curbwatch.settings import Settings
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.monitoring import progress_logged
from curbwatch.streaming.service import build_app

_LOG = logging.getLogger(__name__)

_STREAM_JOBS_BY_NAME = {job.__name__.removeprefix("add_"): job for job in STREAM_JOBS}
_REPORTS_BY_NAME = {report.__name__: report for report in REPORTS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            _format_job_list("Streaming jobs", _STREAM_JOBS_BY_NAME),
            _format_job_list("Reports", _REPORTS_BY_NAME),
            sep="\n\n",
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbwatch").setLevel(logging.INFO)
    try:
        settings = Settings.from_env()
        parameters = (
            parse_parameters(args.name, args.set) if args.command == "report" else {}
        )
    except ValueError as error:
        parser.error(str(error))

    with build_session(settings.app_name, settings.spark_master) as spark:
        if args.command == "stream":
            run_streams(spark, settings, args.jobs or ["ride_streams"], args.until)
        else:
            run_report(spark, args.name, args.data_dir, args.output, parameters)


def run_streams(
    spark: SparkSession, settings: Settings, job_names: Sequence[str], until: str
) -> None:
    """Run the named streaming jobs together until they are `stopped`, `caught-up` or `drained`."""
    _LOG.info("Starting %s with %s", ", ".join(job_names), settings)
    app = build_app(spark, settings)
    for name in job_names:
        _add_job(app, _STREAM_JOBS_BY_NAME[name], settings)
    with progress_logged(spark), _stop_on_signals(app):
        if until == "stopped":
            app.run(settings.trigger_interval)
        elif until == "caught-up":
            app.catch_up()
        else:
            app.drain()


def run_report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    parameters: Mapping[str, object] | None = None,
) -> None:
    """Run a report and write it to a new Parquet table, or show its first rows if `output` is not set."""
    report_df = _REPORTS_BY_NAME[name](spark, data_dir, **(parameters or {}))
    if output:
        report_df.write.parquet(output)
    else:
        report_df.show(truncate=40)


def parse_parameters(report: str, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments for a report, using its type hints."""
    parsers = {
        int: int,
        float: float,
        str: str,
        date: date.fromisoformat,
        datetime: _utc_instant,
    }
    param_types = _get_parameter_types(_REPORTS_BY_NAME[report])
    parameters = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in param_types:
            raise ValueError(
                f"{report} has no parameter {name}; it takes {', '.join(param_types) or 'none'}"
            )
        parameters[name] = parsers[param_types[name]](raw_value)
    return parameters


def _get_parameter_types(report: Callable) -> dict[str, type]:
    """Return the type of each parameter after the session and data directory, unwrapping `X | None` to `X`."""
    hints = get_type_hints(report)
    return {
        name: (get_args(hints[name]) or [hints[name]])[0]
        for name in [*inspect.signature(report).parameters][2:]
    }


def _utc_instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@contextmanager
def _stop_on_signals(app: StreamApp) -> Iterator[None]:
    """Request a graceful shutdown on SIGTERM or SIGINT. Raising an exception would break the in-flight Spark call."""
    with ExitStack() as stack:
        for signum in (signal.SIGTERM, signal.SIGINT):
            stack.callback(
                signal.signal,
                signum,
                signal.signal(signum, lambda *_: app.request_stop()),
            )
        yield


def _add_job(app: StreamApp, job: Callable, settings: Settings) -> None:
    options = {
        "threshold": settings.risk_threshold,
        "exactly_once": settings.exactly_once,
        "fare_model_path": settings.fare_model_path,
    }
    job_params = inspect.signature(job).parameters
    job(app, **{name: value for name, value in options.items() if name in job_params})


def _format_job_list(title: str, jobs: dict[str, Callable]) -> str:
    return "\n".join(
        [
            f"{title}:",
            *(f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()),
        ]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")

    stream = subparsers.add_parser(
        "stream", help="run streaming jobs, with settings from the environment"
    )
    stream.add_argument(
        "jobs",
        nargs="*",
        choices=_STREAM_JOBS_BY_NAME,
        metavar="JOB",
        help="default: ride_streams",
    )
    stream.add_argument(
        "--until",
        choices=["stopped", "caught-up", "drained"],
        default="stopped",
        help="keep running; or process what is there and stop; or also emit all open windows, which is final",
    )

    report = subparsers.add_parser("report", help="run one job over a data folder")
    report.add_argument("name", choices=_REPORTS_BY_NAME, metavar="NAME")
    report.add_argument("data_dir")
    report.add_argument(
        "--output", help="a new folder for the result, which is otherwise shown"
    )
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser
