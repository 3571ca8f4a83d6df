"""Command-line interface: ``python -m barloom JOB --data DIR [--bars DIR] [--output DIR] [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from barloom.learners.chain import Chain, Search
from barloom.operators.trades import TradingRules
from barloom.plans import (
    backtests,
    bars,
    deployment,
    evaluation,
    experiments,
    families,
    features,
    indicators,
    labels,
    pooled,
    results,
    scoring,
    sequences,
    trading,
    training,
)
from barloom.session import get_session
from barloom.sources.inputs import Inputs
from barloom.sources.reports import write_report
from barloom.sources.tables import Table
from barloom.spec import FeatureSpec, FoldScheme, Timeline
from barloom.streaming import accounts as account_streams
from barloom.streaming import bars as bar_streams
from barloom.streaming import downloads as download_streams
from barloom.streaming import features as feature_streams
from barloom.streaming import predictions as prediction_streams

_MODULES = (
    *(
        bars,
        labels,
        indicators,
        features,
        training,
        pooled,
        experiments,
        families,
        sequences,
    ),
    *(scoring, deployment, evaluation, results, trading, backtests),
    *(
        bar_streams,
        download_streams,
        feature_streams,
        prediction_streams,
        account_streams,
    ),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _parse_chain(
    model: str, stages: Sequence[str] = (), settings: dict[str, Any] | None = None
) -> Chain:
    return Chain.from_saved(model, stages, {}).with_settings(settings or {})


def _parse_search(
    grid: dict[str, list] | None = None, folds: dict[str, int] | None = None, **chain
) -> Search:
    return Search(_parse_chain(**chain), grid or {}, FoldScheme(**folds or {}))


# Parsers that build structured options from their decoded JSON.
_OPTION_PARSERS: dict[str, Callable[[Any], Any]] = {
    "features": lambda config: FeatureSpec(**config),
    "feature_sets": lambda config: {
        name: FeatureSpec(**fields) for name, fields in config.items()
    },
    "timeline": lambda config: Timeline(**config),
    "rules": lambda config: TradingRules(**config),
    "chain": lambda config: _parse_chain(**config),
    "families": lambda config: {
        name: _parse_chain(**fields) for name, fields in config.items()
    },
    "folds": lambda config: FoldScheme(**config),
    "search": lambda config: _parse_search(**config),
    "searches": lambda config: [_parse_search(**fields) for fields in config],
}


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    if name in _OPTION_PARSERS:
        try:
            return name, _OPTION_PARSERS[name](json.loads(value))
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"{name}: {error}") from None
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:<32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="barloom",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", default=".", help="the folder of input tables")
    parser.add_argument(
        "--bars",
        help="the table of bars that an earlier job wrote, to use in place of daily_bars",
    )
    parser.add_argument(
        "--output",
        help="where to write the result and the job's own tables; else rows are shown",
    )
    parser.add_argument(
        "--csv",
        action="store_true",
        help="write the result as a CSV report instead of Parquet",
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option, as JSON or text",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or write its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = dict(args.set)
    signature = inspect.signature(job)
    if "output" in signature.parameters:
        options["output"] = args.output
    try:
        signature.bind(None, args.data, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    spark = get_session()
    result_df = job(
        spark,
        args.data if args.bars is None else Inputs(args.data, args.bars),
        **options,
    )
    if args.output is None:
        result_df.show(truncate=False)
    elif args.csv:
        write_report(result_df, f"{args.output}/result")
    else:
        Table(spark, f"{args.output}/result").replace(result_df)
