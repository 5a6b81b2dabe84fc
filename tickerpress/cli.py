"""Command-line interface for listing jobs, importing landed files, and running batch or streaming jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickerpress import plans
from tickerpress.models.inference import ModelError
from tickerpress.models.text_models import OnnxTransformer, TextModel
from tickerpress.session import build_session
from tickerpress.sources.landed import READERS
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import (
    SchemaError,
    stop_list,
    get_table_path,
    tracked_companies,
)
from tickerpress.streaming import jobs

# Job name -> (job factory, streaming source tables, static lookup loaders).
_STREAMING_JOBS = {
    "article_dedup": (jobs.article_dedup_job, ["scraped_articles"], []),
    "daily_sentiment": (jobs.daily_sentiment_job, ["scraped_articles"], []),
    "block_bars": (jobs.block_bars_job, ["company_bars"], []),
    "minute_moves": (
        jobs.minute_moves_job,
        ["scraped_articles", "company_bars"],
        [tracked_companies],
    ),
    "headline_terms": (jobs.headline_terms_job, ["news_responses"], [stop_list]),
}


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _resolve_arguments(
    function: Callable, overrides: dict[str, object]
) -> dict[str, object]:
    """Validate argument names against the signature and build an ONNX model from each model argument's JSON object."""
    parameters = inspect.signature(function).parameters
    valid_names = set(parameters) - {"spark", "folder", "data_dir", "output_dir"}
    if unknown_names := overrides.keys() - valid_names:
        raise ValueError(
            f"There is no parameter {min(unknown_names)}; it has: {', '.join(sorted(valid_names)) or 'none'}"
        )
    model_params = [
        name for name in overrides if parameters[name].annotation is TextModel
    ]
    try:
        return overrides | {
            name: OnnxTransformer(**overrides[name]) for name in model_params
        }
    except TypeError:
        raise ValueError(
            'Give a model as {"model_path": ..., "tokenizer_path": ..., "width": ...}.'
        ) from None


def _import_table(spark: SparkSession, args: argparse.Namespace) -> None:
    READERS[args.table](spark, args.folder, **args.parameters).store(
        Outputs(spark, args.data_dir), args.table
    )


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = getattr(plans, args.job)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.data_dir, args.output_dir, **args.parameters)
    else:
        result_df = Outputs(spark, args.output_dir).table(
            args.job, job(spark, args.data_dir, **args.parameters)
        )
    result_df.show(args.show)


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    make_job, source_tables, lookup_loaders = _STREAMING_JOBS[args.job]
    streams = (
        jobs.read_file_stream(spark, get_table_path(args.data_dir, table), table)
        for table in source_tables
    )
    job = make_job(
        *streams,
        f"{args.output_dir}/{args.job}",
        *(loader(spark, args.data_dir) for loader in lookup_loaders),
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up().show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerpress", description="News-and-markets analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    import_parser = subparsers.add_parser(
        "import", help="turn a folder of landed files into an input table"
    )
    import_parser.add_argument("table", choices=READERS)
    import_parser.add_argument("folder")
    import_parser.add_argument("data_dir")

    run_parser = subparsers.add_parser("run", help="run one job and write its tables")
    run_parser.add_argument(
        "job", choices=plans.__all__, metavar="job", help="a name given by 'list'"
    )

    for subparser in (import_parser, run_parser):
        subparser.add_argument(
            "--set",
            type=_parse_parameter,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )

    stream_parser = subparsers.add_parser(
        "stream", help="bring a stored table up to date with newly landed Parquet files"
    )
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )

    for subparser in (run_parser, stream_parser):
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output_dir")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in plans.__all__:
            print(f"{name}: {inspect.getdoc(getattr(plans, name)).splitlines()[0]}")
        return
    if args.command in ("import", "run"):
        function = (
            READERS[args.table]
            if args.command == "import"
            else getattr(plans, args.job)
        )
        try:
            args.parameters = _resolve_arguments(function, dict(args.set))
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tickerpress").setLevel(logging.INFO)
    try:
        {"import": _import_table, "run": _run_batch_job, "stream": _run_streaming_job}[
            args.command
        ](build_session(), args)
    except (ModelError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
