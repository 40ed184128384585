"""Command-line interface. Each job is a subcommand whose options are generated from its settings dataclass."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Sequence
from dataclasses import MISSING, dataclass, fields, is_dataclass
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs import (
    compare,
    flow,
    prepare,
    score,
    stream,
    train,
    train_files,
    watch,
)
from plaudit.session import build_session


@dataclass(frozen=True)
class QuerySettings:
    """``name`` is a function of ``plaudit.queries``, such as evaluation.roc_auc. Some take an ``output_dir``."""

    name: str
    data_dir: str
    output_dir: str = ""


def run_query(spark: SparkSession, settings: QuerySettings) -> DataFrame:
    module_name, _, function_name = settings.name.partition(".")
    query = getattr(
        importlib.import_module(f"plaudit.queries.{module_name}"), function_name
    )
    return query(
        spark,
        settings.data_dir,
        **({"output_dir": settings.output_dir} if settings.output_dir else {}),
    )


COMMANDS = {
    "prepare": (
        prepare.PrepareSettings,
        prepare.run,
        "clean a raw CSV corpus into train and test sets",
    ),
    "train": (
        train.TrainSettings,
        train.run,
        "search parameters, then save and report the best model",
    ),
    "train-files": (
        train_files.TrainFilesSettings,
        train_files.run,
        "train on prepared files without ids",
    ),
    "flow": (
        flow.FlowSettings,
        flow.run,
        "prepare and train, resuming where an earlier run stopped",
    ),
    "compare": (
        compare.CompareSettings,
        compare.run,
        "validate both model families and save the better one",
    ),
    "score": (
        score.ScoreSettings,
        score.run,
        "score raw reviews with a saved model or the newest stored one",
    ),
    "watch": (
        watch.WatchSettings,
        watch.run,
        "alert on polled pages that have become available",
    ),
    "stream": (
        stream.StreamSettings,
        stream.run,
        "keep a table current as its input arrives",
    ),
    "query": (QuerySettings, run_query, "run one of the ready-made queries"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    settings_type, run, _ = COMMANDS[options["command"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)

    result = run(
        build_session(f"plaudit {options['command']}"),
        _build_settings(settings_type, options),
    )
    if options["result_path"]:
        result.write.parquet(options["result_path"])
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plaudit",
        fromfile_prefix_chars="@",
        epilog="@FILE reads further options from a file, one per line.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (settings_type, _, summary) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=summary, description=settings_type.__doc__
        )
        _add_options(command, settings_type)
        command.add_argument(
            "--result-path",
            help="write the result to this new Parquet table instead of showing it",
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, settings_type: type, prefix: str = ""
) -> None:
    for field in fields(settings_type):
        field_type = get_type_hints(settings_type)[field.name]
        name = prefix + field.name
        if is_dataclass(field_type):
            _add_options(parser, field_type, f"{name}.")
            continue
        if field_type is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(field_type) is tuple:
            nargs = "+" if ... in get_args(field_type) else len(get_args(field_type))
            option_kwargs = {
                "type": get_args(field_type)[0],
                "nargs": nargs,
                "metavar": "VALUE",
            }
        else:
            option_kwargs = dict(field.metadata) or {
                "type": field_type,
                "metavar": "VALUE",
            }
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            dest=name,
            required=field.default is MISSING and field.default_factory is MISSING,
            help=None if field.default is MISSING else f"default: {field.default!r}",
            **option_kwargs,
        )


def _build_settings(
    settings_type: type, options: dict[str, Any], prefix: str = ""
) -> Any:
    kwargs = {}
    for name, hint in get_type_hints(settings_type).items():
        value = (
            _build_settings(hint, options, f"{prefix}{name}.")
            if is_dataclass(hint)
            else options[prefix + name]
        )
        if value is not None:
            kwargs[name] = tuple(value) if isinstance(value, list) else value
    return settings_type(**kwargs)
