"""Command-line interface."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenkeel.allocations.csv_files import export_sheets, import_sheet_files
from evenkeel.broker.cash_checks import filter_failed_checks
from evenkeel.broker.queries import cash_verification
from evenkeel.catalog import discover_queries
from evenkeel.jobs.queries import rebalance_dry_run, rebalance_run
from evenkeel.jobs.run import RunOptions
from evenkeel.ledger.compaction import compact_log
from evenkeel.ledger.gate import GateRule
from evenkeel.ledger.log import TradeLog
from evenkeel.ledger.status import summarise_account_status
from evenkeel.plans.messages import Link
from evenkeel.session import build_session
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace
from evenkeel.streaming.broker import BalanceAssembler, OrderFills, OutageAlerts
from evenkeel.streaming.ledger import LedgerIngest, StaleRunAlerts
from evenkeel.streaming.plans import LatestPlans
from evenkeel.streaming.prices import DriftMonitor, LatestPrices

STREAM_JOBS = {
    "balances": BalanceAssembler,
    "drift": DriftMonitor,
    "fills": OrderFills,
    "ledger": LedgerIngest,
    "outages": OutageAlerts,
    "plans": LatestPlans,
    "prices": LatestPrices,
    "stale-runs": StaleRunAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    result = args.command(args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evenkeel", description="Rebalance many accounts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *dir_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if "data" in dir_options:
            subparser.add_argument(
                "--data", required=True, help="folder of the landed tables"
            )
        if "files" in dir_options:
            subparser.add_argument(
                "--files", required=True, help="folder of the CSV files"
            )
        if "log" in dir_options:
            subparser.add_argument(
                "--log",
                help="workspace of the rebalancing job, to cover its own runs too",
            )
        if "out" in dir_options:
            subparser.add_argument(
                "--out", help="workspace folder; the same one again resumes a job"
            )
            subparser.add_argument(
                "--save", help="new folder for the whole result, as Parquet"
            )
        return subparser

    run_parser = add_command("run", _run, "data", "out")
    run_parser.add_argument(
        "--account", type=int, action="append", default=[], help="only this account id"
    )
    run_parser.add_argument("--account-type", help="only accounts with this label")
    run_parser.add_argument(
        "--test", action="store_true", help="show the possible orders and write nothing"
    )
    run_parser.add_argument(
        "--force", action="store_true", help="ignore the calendar and the re-run gate"
    )
    run_parser.add_argument(
        "--trust-reg-date",
        action="store_true",
        help="let the gate skip old log partitions",
    )
    run_parser.add_argument(
        "--log-url", help="link for run reports; may hold {account_id}"
    )
    run_parser.add_argument(
        "--plan-url", help="link for plan notices; may hold {account_id}"
    )
    run_parser.add_argument("--log-label", help="the text of the link for run reports")
    run_parser.add_argument(
        "--plan-label", help="the text of the link for plan notices"
    )
    add_command("status", _status, "data", "out")
    add_command("compact-log", _compact_log, "out")
    add_command("verify-cash", _verify_cash, "data", "out")
    add_command("query", _query, "data", "out", "log").add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    stream_parser = add_command("stream", _stream, "data", "out", "log")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch at this interval, like '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most new files to take into one batch"
    )
    add_command("export-sheets", _export_sheets, "data", "files")
    add_command("import-sheets", _import_sheets, "files", "out")
    add_command("list", _list)
    return parser


def _run(args: argparse.Namespace) -> DataFrame:
    """Rebalance the accounts that have open run requests."""
    options = RunOptions(
        account_ids=args.account,
        account_type=args.account_type,
        force=args.force,
        rule=GateRule(trust_reg_date=args.trust_reg_date),
        log_link=Link(args.log_url, args.log_label) if args.log_url else None,
        plan_link=Link(args.plan_url, args.plan_label) if args.plan_url else None,
    )
    if args.test:
        return rebalance_dry_run(build_session(), args.data, options)
    if args.out is None:
        raise SystemExit(
            "a live run needs --out: that workspace is what keeps it from ordering twice"
        )
    return rebalance_run(build_session(), args.data, args.out, options)


def _status(args: argparse.Namespace) -> DataFrame:
    """Report each account's runs, crashes and trades from a job's trade log, without running the job."""
    if args.out is None:
        raise SystemExit("status needs --out, the workspace of the job")
    spark = build_session()
    return summarise_account_status(
        TradeLog(Workspace(spark, args.out)).read(),
        Landing(spark, args.data)["market_calendar"],
    )


def _compact_log(args: argparse.Namespace) -> DataFrame:
    """Compact past days' small files in a job's log, and list the replaced files in 'superseded_log_files'."""
    if args.out is None:
        raise SystemExit("compact-log needs --out, the workspace of the job")
    log = TradeLog(Workspace(build_session(), args.out))
    report = compact_log(log)
    log.workspace.publish("superseded_log_files", log.table.superseded_files())
    return report


def _verify_cash(args: argparse.Namespace) -> DataFrame:
    """Show the balances that do not reconcile with the broker's own figures."""
    return filter_failed_checks(cash_verification(build_session(), args.data, args.out))


def _query(args: argparse.Namespace) -> DataFrame:
    """Run one of the queries or jobs shown by 'list'."""
    query = discover_queries()[args.name]
    query_params = inspect.signature(query).parameters
    if args.log and "log_dir" not in query_params:
        raise SystemExit(
            f"{args.name} is no report on the trade log, so it takes no --log"
        )
    dir_kwargs = {"out_dir": args.out, "log_dir": args.log}
    return query(
        build_session(),
        args.data,
        **{name: path for name, path in dir_kwargs.items() if name in query_params},
    )


def _stream(args: argparse.Namespace) -> DataFrame:
    """Update a streaming job's tables, once or continuously."""
    if args.log and args.job != "stale-runs":
        raise SystemExit("only stale-runs takes --log")
    spark = build_session()
    landing = Landing(spark, args.data, args.files_per_batch, args.log)
    job = STREAM_JOBS[args.job](landing, Workspace(spark, args.out))
    if args.every is None:
        return job.catch_up()
    job.start(args.every)
    spark.streams.awaitAnyTermination()
    return job.read()


def _export_sheets(args: argparse.Namespace) -> None:
    """Write each account's latest sheet of target weights as CSV."""
    export_sheets(Landing(build_session(), args.data)["allocation_sheets"], args.files)


def _import_sheets(args: argparse.Namespace) -> DataFrame:
    """Read target weights from CSV files, regardless of column order."""
    return import_sheet_files(args.files, Workspace(build_session(), args.out))


def _list(args: argparse.Namespace) -> None:
    """List every query and job with a one-line description."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
