"""CLI entry point: `python -m costloom JOB DATA_DIR [name=value ...]`, or `COMMAND ROOT [name=value ...]`."""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from costloom.jobs import JOBS
from costloom.plans import corrections, exchange, history, payers
from costloom.plans.store import BillStore
from costloom.session import build_session

# Commands that operate on the bill store under a storage root.
STORE_COMMANDS = {
    "refresh": history.refresh_history,
    "rebuild": history.rebuild,
    "reload_month": history.reload_month,
    "delete_rows": history.delete_rows,
    "export_final_bills": exchange.export_final_bills,
    "run_open_months": payers.run_open_months,
    "republish_archives": payers.republish_archives,
    "apply_corrections": corrections.apply_corrections,
}


def _parse_keyword_argument(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON with a string fallback. `months` is a comma-separated list."""
    name, value = text.split("=", 1)
    if name == "months":
        return name, value.split(",")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_command_help(commands: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"  {name}\n      {func.__doc__.splitlines()[0]}"
        for name, func in commands.items()
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "costloom",
        epilog=f"jobs:\n{_format_command_help(JOBS)}\n\nstore commands:\n{_format_command_help(STORE_COMMANDS)}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name",
        choices=[*JOBS, *STORE_COMMANDS],
        metavar="name",
        help="a job or a store command",
    )
    parser.add_argument(
        "folder",
        help="the folder of the input tables, or for a store command the storage root",
    )
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_keyword_argument,
        metavar="name=value",
        help="its arguments",
    )
    parser.add_argument(
        "--output",
        help="write a job's result to this new Parquet folder instead of showing it",
    )
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("costloom").setLevel(logging.INFO)
    spark = build_session()
    options = dict(args.options)
    if args.name in STORE_COMMANDS:
        result = STORE_COMMANDS[args.name](BillStore(spark, args.folder), **options)
    else:
        result = JOBS[args.name](spark, args.folder, **options)
    if not isinstance(result, DataFrame):
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
