"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from skyledger.plans import (
    digests,
    fetching,
    learning,
    loading,
    maintenance,
    monitoring,
    reporting,
    streams,
    verification,
    weather,
)
from skyledger.session import build_session
from skyledger.sources.database import Database
from skyledger.sources.mailer import Mailer, SmtpMailer
from skyledger.sources.service import HttpService, Service

# Read secrets from environment variables to keep them out of process listings.
API_KEY_ENV_VAR = "SKYLEDGER_API_KEY"
DATABASE_ENV_VARS = ("SKYLEDGER_DB_USER", "SKYLEDGER_DB_PASSWORD")
MAIL_ENV_VARS = ("SKYLEDGER_MAIL_USER", "SKYLEDGER_MAIL_PASSWORD")

# Address metavar and default connection count for each type of external system.
_CONNECTION_TYPES = {
    Service: ("URL", HttpService.connections),
    Mailer: ("HOST:PORT", SmtpMailer.connections),
    Database: ("JDBC_URL", Database.connections),
}
_JOB_MODULES = (
    fetching,
    loading,
    reporting,
    digests,
    maintenance,
    monitoring,
    verification,
    weather,
    learning,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by job name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="NEW_DIR",
            help="write the result as Parquet, not a preview",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    connections = {
        name: options.pop(f"{name}_connections", None)
        for name in ("service", "mailer", "database")
    }
    sender = options.pop("sender", None)
    if options.get("service"):
        if API_KEY_ENV_VAR not in os.environ:
            parser.error(f"--service needs the key in {API_KEY_ENV_VAR}")
        options["service"] = HttpService(
            options["service"], os.environ[API_KEY_ENV_VAR], connections["service"]
        )
    if options.get("mailer"):
        if not sender:
            parser.error("--mailer needs a --sender")
        options["mailer"] = SmtpMailer(
            options["mailer"],
            sender,
            _get_credentials(*MAIL_ENV_VARS),
            connections["mailer"],
        )

    spark = build_session()
    if options.get("database"):
        credentials = dict(
            zip(("user", "password"), _get_credentials(*DATABASE_ENV_VARS) or ())
        )
        options["database"] = Database(
            spark, options["database"], credentials, connections["database"]
        )

    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _get_credentials(user_var: str, password_var: str) -> tuple[str, str] | None:
    """Read (user, password) from the environment, or return None if the user variable is unset."""
    return (
        (os.environ[user_var], os.environ.get(password_var, ""))
        if user_var in os.environ
        else None
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    required = parameter.default is parameter.empty
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _CONNECTION_TYPES:
        metavar, connections = _CONNECTION_TYPES[param_type]
        parser.add_argument(flag, metavar=metavar, required=required)
        parser.add_argument(
            f"{flag}-connections",
            type=int,
            default=connections,
            help=f"default: {connections}",
        )
        if param_type is Mailer:
            parser.add_argument("--sender", metavar="ADDRESS")
    else:
        default = None if required else parameter.default
        help_text = None if default is None else f"default: {default}"
        converter = date.fromisoformat if param_type is date else param_type
        parser.add_argument(
            flag, type=converter, required=required, default=default, help=help_text
        )
