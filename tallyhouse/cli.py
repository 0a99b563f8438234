"""Run a query or a job from the command line."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import (
    daily_orders,
    delivery,
    loyalty,
    members,
    plan_periods,
    restaurant_load,
    subscriptions,
)
from tallyhouse.plans.index import QUERIES
from tallyhouse.session import build_session
from tallyhouse.sources.readers import require_columns, list_stored_tables
from tallyhouse.sources.writers import write_spreadsheets, write_table
from tallyhouse.streaming import (
    current_plans,
    hourly_orders,
    loyalty_points,
    order_pickups,
    runner_totals,
)
from tallyhouse.streaming.micro_batches import TriggerConfig

BATCH_JOBS = {
    "load-restaurant": restaurant_load.load_restaurant,
    "loyalty-report": loyalty.publish_report,
    "ledger": loyalty.publish_ledger,
    "ranked-ledger": loyalty.publish_ranked_ledger,
    "stage-items": delivery.stage_items,
    "stage-runs": delivery.stage_runs,
    "audit-feeds": delivery.audit_feeds,
    "delivery-report": delivery.publish_report,
    "order-facts": delivery.publish_order_facts,
    "subscription-report": subscriptions.publish_report,
    "payments": subscriptions.publish_payments,
}
MERGE_JOBS = {
    "upsert-members": members.upsert_members,
    "refresh-daily-orders": daily_orders.refresh,
    "merge-plan-periods": plan_periods.merge,
}
STREAM_JOBS = {
    "stream-points": loyalty_points.stream_points,
    "stream-hourly-orders": hourly_orders.stream_hourly_orders,
    "stream-runner-totals": runner_totals.stream_runner_totals,
    "stream-order-pickups": order_pickups.stream_order_pickups,
    "stream-current-plans": current_plans.stream_current_plans,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the command and show the first rows of its result."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command == "list":
        print(
            "\n".join(
                f"{name:45}{_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return
    if command in STREAM_JOBS:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    result = options.pop("run")(build_session(master), **options)
    if isinstance(result, DataFrame):
        result.show(truncate=60)


def run_query(
    spark: SparkSession, name: str, input_dir: str, output_dir: str | None, csv: bool
) -> DataFrame:
    """Run a predefined query, and write its result if an output directory is given."""
    require_columns(spark, input_dir, *list_stored_tables(spark, input_dir))
    result = QUERIES[name](spark, input_dir)
    if output_dir is None:
        return result
    write = write_spreadsheets if csv else write_table
    return write(result, output_dir, name.replace("/", "_"))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    parsers = {}
    for name, handler in {
        "query": run_query,
        **BATCH_JOBS,
        **MERGE_JOBS,
        **STREAM_JOBS,
    }.items():
        subparser = parsers[name] = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", dest="input_dir", required=True, help="folder of input tables"
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=name != "query",
            help="folder to write to",
        )
        if name in MERGE_JOBS:
            subparser.add_argument(
                "--batch",
                type=int,
                required=True,
                help="number of this batch; numbers must rise",
            )
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
            )
            subparser.add_argument(
                "--interval",
                help='keep running and look for files this often, e.g. "1 hour"',
            )

    parsers["query"].add_argument(
        "name", choices=QUERIES, metavar="NAME", help="as shown by the list command"
    )
    parsers["query"].add_argument(
        "--csv", action="store_true", help="write CSV files instead of Parquet"
    )
    parsers["load-restaurant"].add_argument(
        "--namespace", default="restaurant", help="catalog namespace to create"
    )
    parsers["loyalty-report"].add_argument(
        "--month", type=int, default=1, help="month of the members' points, 1 to 12"
    )
    parsers["subscription-report"].add_argument(
        "--year", type=int, default=2020, help="year to report on"
    )
    parsers["payments"].add_argument(
        "--through", type=date.fromisoformat, required=True, help="last day to bill"
    )
    parsers["stage-runs"].add_argument(
        "--missing-as-zero", action="store_true", help="read empty measures as zero"
    )
    return parser


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")
