"""Command-line interface with one subcommand per job. Each prints a short result summary."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from supplywarden.detectors.options import TrainingOptions
from supplywarden.jobs.backtest import run_backtest
from supplywarden.jobs.benchmark import (
    run_benchmark_summary,
    run_detector_benchmark,
    run_pr_curves,
)
from supplywarden.jobs.datasets import run_dataset_conversion
from supplywarden.jobs.demand_features import DemandFeatureTable
from supplywarden.jobs.exports import export_risk_reports
from supplywarden.jobs.ingest import OrderIngest, ShipmentIngest
from supplywarden.jobs.inventory import run_inventory
from supplywarden.jobs.labelling import run_order_labelling
from supplywarden.jobs.order_scoring import run_feature_building, run_order_scoring
from supplywarden.jobs.review import read_scored_orders, run_anomaly_review
from supplywarden.jobs.saved_model import run_incremental_scoring
from supplywarden.jobs.supplier_risk import run_orders_to_risk, run_supplier_risk
from supplywarden.operators import reports
from supplywarden.operators.labels import TARGET_LABEL_RATE
from supplywarden.operators.shocks import Shock
from supplywarden.plans.catalog import discover_queries
from supplywarden.session import build_session
from supplywarden.sources.order_exports import read_export_lines
from supplywarden.sources.outputs import FORMATS, OutputFolder
from supplywarden.sources.schemas import ORDERS, SHIPMENTS, scored_orders_spec
from supplywarden.sources.tables import read_path, read_table, read_with_fallback

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

_SUMMARY_ROWS = 20


def _contamination(text: str) -> float | None:
    return None if text == "auto" else float(text)


_STREAM_JOBS = {
    name.removeprefix("stream_"): job
    for name, job in discover_queries(["streams"]).items()
}

_ARGUMENTS = {
    "input_dir": {"help": "folder of input tables, as <name>.parquet or <name>.csv"},
    "output_dir": {"help": "folder for the job's tables and reports"},
    "source": {"help": "file or folder to read"},
    "load_name": {"help": "name of this load; a name is merged only once"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {
        "choices": sorted(_STREAM_JOBS),
        "metavar": "job",
        "help": "one of: %(choices)s",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the output tables",
    },
    "--contamination": {
        "type": _contamination,
        "help": "expected share of anomalies, or auto",
    },
    "--seed": {"type": int, "default": TrainingOptions.seed},
    "--test-share": {"type": float, "default": TrainingOptions.test_share},
    "--strict-dates": {
        "action": "store_true",
        "help": "fail on an unreadable shipment date",
    },
    "--anomaly-flag": {
        "default": "anomaly_flag",
        "help": "the 0/1 column that marks anomalies",
    },
    "--weights": {
        "type": json.loads,
        "help": 'KPI weights as JSON, such as {"late_rate": 1}',
    },
    "--supplier": {"help": "supplier to shock; by default the riskiest"},
    "--lead-time-multiplier": {"type": float, "default": Shock.lead_time_multiplier},
    "--backorder-probability": {"type": float, "default": Shock.backorder_probability},
    "--target-rate": {"type": float, "default": TARGET_LABEL_RATE},
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day not trained on",
    },
    "--fallback": {"help": "where to read instead if the source is missing"},
    "--length": {"type": int, "default": 200, "help": "rows to list"},
    "--include-unflagged": {
        "action": "store_true",
        "help": "fill the list with unflagged rows",
    },
    "--by-rules": {
        "action": "store_true",
        "help": "list the rule-flagged rows instead",
    },
    "--output-dir": {"help": "store the result in this folder"},
}
_TRAINING_ARGS = ("--contamination", "--seed", "--test-share")
_SHOCK_ARGS = (
    "--supplier",
    "--lead-time-multiplier",
    "--backorder-probability",
    "--seed",
)

_commands: dict[Command, Sequence[str]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _commands[handler] = arg_names
        return handler

    return decorator


def _build_training_options(args: Arguments) -> TrainingOptions:
    return TrainingOptions(args.contamination, args.seed, args.test_share)


def _build_output_folder(spark: SparkSession, args: Arguments) -> OutputFolder:
    return OutputFolder(spark, args.output_dir, args.format)


@_register_command("input_dir", "output_dir", "--format", "--strict-dates")
def build_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the valid orders' features, sorted by pharmacy, product and date."""
    outputs = _build_output_folder(spark, args)
    features = run_feature_building(
        args.input_dir, outputs, strict_dates=args.strict_dates
    )
    return features.agg(count("*").alias("n_rows"))


@_register_command(
    "input_dir", "output_dir", "--format", "--strict-dates", *_TRAINING_ARGS
)
def score_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate orders, build their features and flag anomalies by model and by rules."""
    return run_order_scoring(
        args.input_dir,
        _build_output_folder(spark, args),
        _build_training_options(args),
        strict_dates=args.strict_dates,
    ).report


@_register_command("input_dir", "output_dir", "--format", "--contamination", "--seed")
def backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backtest monthly retraining and evaluate each month's alerts against the labels."""
    input_dfs = (
        read_table(spark, args.input_dir, spec) for spec in (ORDERS, SHIPMENTS)
    )
    options = TrainingOptions(args.contamination, args.seed)
    return run_backtest(
        *input_dfs, _build_output_folder(spark, args), options
    ).report.orderBy("month_start")


@_register_command("input_dir", "output_dir", "--format")
def roll_inventory(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write daily inventory levels per pharmacy and product."""
    return (
        run_inventory(args.input_dir, _build_output_folder(spark, args))
        .groupBy("stockout_flag")
        .count()
    )


@_register_command(
    "source", "output_dir", "--format", "--anomaly-flag", "--weights", *_SHOCK_ARGS
)
def rank_suppliers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank suppliers from scored orders, simulate a shock to one, and compare the rankings."""
    return run_supplier_risk(
        args.source,
        _build_output_folder(spark, args),
        anomaly_flag=args.anomaly_flag,
        weights=args.weights,
        supplier_id=args.supplier,
        shock=Shock(args.lead_time_multiplier, args.backorder_probability),
        seed=args.seed,
    ).comparison.orderBy(desc("risk_score_delta"))


@_register_command(
    "input_dir", "output_dir", "--format", "--strict-dates", *_TRAINING_ARGS
)
def orders_to_risk(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score orders and rank suppliers in one resumable batch job."""
    dirs = args.input_dir, args.output_dir
    result = run_orders_to_risk(
        spark,
        *dirs,
        _build_training_options(args),
        args.format,
        strict_dates=args.strict_dates
    )
    return result.ranking.select("risk_rank", "supplier_id", "risk_score").orderBy(
        "risk_rank"
    )


@_register_command("input_dir", "output_dir", "--cutoff", "--contamination", "--seed")
def score_later_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score orders on or after a cutoff date with a saved model trained on earlier orders."""
    options = TrainingOptions(args.contamination, args.seed)
    scores = run_incremental_scoring(
        spark, args.input_dir, args.output_dir, args.cutoff, options
    )
    return scores.orderBy(desc("anomaly_score"))


@_register_command("input_dir", "output_dir", "--format", "--target-rate", "--seed")
def label_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Label orders from shipment evidence and downsample the labels to a target rate."""
    outputs = _build_output_folder(spark, args)
    labelled = run_order_labelling(args.input_dir, outputs, args.target_rate, args.seed)
    return labelled.groupBy("label_type").count()


@_register_command("source", "--fallback", "--anomaly-flag")
def overview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show summary metrics for saved scored orders."""
    spec = scored_orders_spec(args.anomaly_flag, flag_required=False)
    scored = read_with_fallback(spark, args.source, args.fallback or args.source, spec)
    return reports.overview(scored, args.anomaly_flag)


@_register_command(
    "source", "output_dir", "--fallback", "--length", "--include-unflagged"
)
def review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write summary metrics, both anomaly lists and the exports for saved scored orders."""
    listing_options = {
        "length": args.length,
        "only_flagged": not args.include_unflagged,
    }
    paths = args.source, args.output_dir
    return run_anomaly_review(
        spark, *paths, fallback=args.fallback, **listing_options
    ).overview


@_register_command(
    "source", "--fallback", "--length", "--include-unflagged", "--by-rules"
)
def list_anomalies(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the top anomalies in saved scored orders, with their reasons."""
    scored = read_scored_orders(spark, args.source, args.fallback)
    if args.by_rules:
        return reports.rule_anomaly_listing(scored, args.length)
    return reports.top_anomalies(
        scored, args.length, only_flagged=not args.include_unflagged
    )


@_register_command("source", "output_dir", "--fallback", "--anomaly-flag")
def export_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export saved scored orders and their supplier ranking as CSV."""
    scored = read_scored_orders(spark, args.source, args.fallback)
    exports = export_risk_reports(scored, args.output_dir, args.anomaly_flag)
    return exports.ranking.select("risk_rank", "supplier_id", "risk_score")


@_register_command("source", "output_dir")
def ingest_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV order exports into a typed table, quarantining malformed lines."""
    ingest = OrderIngest(spark, args.output_dir)
    ingest.load(read_export_lines(spark, args.source))
    return ingest.quarantine.read()


@_register_command("source", "output_dir", "load_name")
def merge_shipments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a batch of carrier records into the current shipments table."""
    ingest = ShipmentIngest(spark, args.output_dir)
    ingest.merge(args.load_name, read_path(spark, args.source, SHIPMENTS))
    return ingest.current.read().agg(count("*").alias("n_shipments"))


@_register_command("source", "output_dir", "load_name")
def update_demand_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch of new and late-arriving orders into the rolling demand feature table."""
    table = DemandFeatureTable(spark, args.output_dir)
    table.load(args.load_name, args.source)
    return table.read().groupBy("load_name").count()


@_register_command("source", "output_dir")
def convert_datasets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert a Parquet table of labelled vectors into one flat CSV dataset per name."""
    return run_dataset_conversion(spark, args.source, args.output_dir)


@_register_command("source", "output_dir", *_TRAINING_ARGS)
def benchmark(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the three detectors on a folder of CSV datasets or a table of samples."""
    return run_detector_benchmark(
        spark, args.source, args.output_dir, _build_training_options(args)
    ).best


@_register_command("source", "output_dir")
def summarize_benchmark(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarize a saved results file by dataset and by model."""
    return run_benchmark_summary(spark, args.source, args.output_dir)


@_register_command("source", "output_dir", *_TRAINING_ARGS)
def pr_curves(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the three detectors' precision-recall curves for every dataset."""
    curves = run_pr_curves(
        spark, args.source, args.output_dir, _build_training_options(args)
    )
    return curves.filter("point_no = 0").select(
        "dataset", "model", "pr_auc", "baseline"
    )


@_register_command("job", "input_dir", "output_dir", "--every")
def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the files that have arrived since it last ran."""
    return _STREAM_JOBS[args.job](spark, args.input_dir, args.output_dir, args.every)


@_register_command("name", "input_dir", "--output-dir", "--format")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a folder of tables."""
    result = discover_queries()[args.name](spark, args.input_dir)
    return (
        _build_output_folder(spark, args).save(args.name, lambda: result)
        if args.output_dir
        else result
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        "supplywarden", description="Order and supplier risk jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _commands.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` or on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("supplywarden").setLevel(logging.INFO)
    args.run(build_session(), args).show(
        getattr(args, "length", _SUMMARY_ROWS), truncate=False
    )
