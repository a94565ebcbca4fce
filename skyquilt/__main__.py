"""Run one job from the command line. Without a job name, list the jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from skyquilt.jobs import Job, get_all_jobs
from skyquilt.schemas import TABLE_SCHEMAS
from skyquilt.session import get_session
from skyquilt.sources.tables import TableLocations


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_table_location(tables: Collection[str], text: str) -> tuple[str, str]:
    name, location = _parse_key_value(text)
    if name not in tables:
        raise argparse.ArgumentTypeError(f"{name!r} is none of {', '.join(tables)}")
    return name, location


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Job, tables: Collection[str]
) -> None:
    description = inspect.getdoc(job)
    parameters = inspect.signature(job).parameters
    serializable_types = (str, int, float, tuple, type(None))
    defaults = [
        f"{parameter.name}={json.dumps(parameter.default)}"
        for parameter in parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
        and isinstance(parameter.default, serializable_types)
    ]
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        epilog=(
            "\n  ".join(["settings and their defaults:", *defaults])
            if defaults
            else None
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    parser.add_argument(
        "--data", default=".", help="the folder that holds the tables as NAME.parquet"
    )
    parser.add_argument(
        "--table",
        type=partial(_parse_table_location, tables),
        help="another place for one table",
        **repeatable,
    )
    if "out_dir" in parameters:
        parser.add_argument(
            "--out",
            required=True,
            help="the folder below which the job keeps its outputs",
        )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        help="a setting of the job, as JSON or plain text",
        **repeatable,
    )
    parser.add_argument(
        "--result",
        help="a new folder for the returned rows, as Parquet; else the first are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser.add_argument(
        "--conf", type=_parse_key_value, help="a Spark setting", **repeatable
    )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    tables: Collection[str] = tuple(TABLE_SCHEMAS),
) -> None:
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(prog="skyquilt", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB")
    for name, job in jobs.items():
        _add_job_parser(subparsers, name, job, tables)
    args = parser.parse_args(argv)
    if args.job is None:
        parser.print_help()
        return

    job, settings = jobs[args.job], dict(args.set)
    if "out" in args:
        settings["out_dir"] = args.out
    try:
        inspect.signature(job).bind(None, None, **settings)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyquilt").setLevel(logging.INFO)
    spark = get_session(args.master, dict(args.conf))
    result = job(spark, TableLocations(args.data, dict(args.table)), **settings)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
