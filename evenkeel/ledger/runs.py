"""Run-level analysis of the trade log: run states, crash recovery and gate violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import first_match, named
from evenkeel.functions.clock import kst_date, minutes_between
from evenkeel.ledger.gate import DEFAULT_RULE, GateRule, flag_blocked_requests
from evenkeel.ledger.log import IS_FINISH, IS_KNOWN_TYPE, IS_START
from evenkeel.market.calendar import with_trading_flag
from evenkeel.operators.reuse import checkpoint
from evenkeel.operators.scan import (
    max_before,
    max_overall,
    min_after,
    prefix_scan_by_time,
    with_key_aggregates,
)

RUN_KEY = ["account_id", "run_id"]


def summarise_runs(log: DataFrame) -> DataFrame:
    """Aggregate the log to one row per run. An account's rows without a ``run_id`` count as a single run."""
    return (
        log.filter(IS_KNOWN_TYPE)
        .groupBy(*RUN_KEY)
        .agg(
            *named(
                started_at=f"min(IF({IS_START}, update_dt, NULL))",
                finished_at=f"min(IF({IS_FINISH}, update_dt, NULL))",
                last_at="max(update_dt)",
                log_rows="count(*)",
            )
        )
    )


def classify_runs(
    runs: DataFrame, log: DataFrame, rule: GateRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``run_state`` as of ``now``, which is the latest timestamp in ``log`` rather than wall-clock time."""
    state_conditions = {
        "legacy": "run_id IS NULL",
        "finished": "finished_at IS NOT NULL",
        "running": f"now < {rule.stale_at('started_at')}",
        "stale": "started_at IS NOT NULL",
    }
    return runs.withColumn("now", log.agg(F.max("update_dt")).scalar()).select(
        "*", *named(run_state=first_match(state_conditions, "unmarked"))
    )


def find_unrecovered_accounts(
    log: DataFrame, calendar: DataFrame, rule: GateRule = DEFAULT_RULE
) -> DataFrame:
    """Find accounts with a stale run and no successful run since, and report whether they can be retried now."""
    runs = with_key_aggregates(
        classify_runs(summarise_runs(log), log, rule).drop("finished_at", "log_rows"),
        ["account_id"],
        ["run_id"],
        last_success=max_overall(
            "IF(run_state IN ('finished', 'legacy'), last_at, NULL)"
        ),
    )
    accounts = checkpoint(
        runs.filter("run_state = 'stale' AND (last_success >= started_at) IS NOT TRUE")
        .groupBy("account_id", *named(requested_at="now"))
        .agg(*named(newest="max(struct(started_at, run_id))", stale_runs="count(*)"))
    )
    action_conditions = {"market_closed": "NOT is_trading_day", "blocked": "is_blocked"}
    return with_trading_flag(
        flag_blocked_requests(accounts, log, rule), calendar, kst_date("requested_at")
    ).select(
        "account_id",
        "newest.run_id",
        "newest.started_at",
        "stale_runs",
        *named(
            stale_minutes=minutes_between("newest.started_at", "requested_at"),
            action=first_match(action_conditions, "retry"),
        ),
    )


def _get_started_runs(log: DataFrame) -> DataFrame:
    runs = summarise_runs(log).filter("run_id IS NOT NULL AND started_at IS NOT NULL")
    return runs.select(*RUN_KEY, "started_at", "finished_at")


def find_crash_chains(log: DataFrame) -> DataFrame:
    """Find sequences of consecutive unfinished runs per account, each with the run that ended the outage.

    Unfinished runs belong to the same sequence if and only if they share the same next finished run.
    """
    recovery_expr = (
        "IF(finished_at IS NULL, NULL, struct(started_at, run_id, finished_at))"
    )
    return (
        prefix_scan_by_time(
            _get_started_runs(log),
            ["account_id"],
            ["started_at", "run_id"],
            recovery=min_after(recovery_expr),
        )
        .filter("finished_at IS NULL")
        .groupBy(
            "account_id",
            *named(recovered_by="recovery.run_id", recovered_at="recovery.finished_at"),
        )
        .agg(*named(head="min(struct(started_at, run_id))", attempts="count(*)"))
        .select(
            "account_id",
            *named(first_run_id="head.run_id", first_started_at="head.started_at"),
            "attempts",
            "recovered_by",
            "recovered_at",
            *named(
                minutes_to_recover=minutes_between("head.started_at", "recovered_at")
            ),
        )
    )


def find_gate_violations(log: DataFrame, rule: GateRule = DEFAULT_RULE) -> DataFrame:
    """Find runs that started too soon after a finished run, or while another run was in progress."""
    runs = checkpoint(_get_started_runs(log))
    busy_until = f"least(unix_micros({rule.stale_at('started_at')}) - 1, unix_micros(finished_at))"
    start_events = runs.select(
        "account_id", "started_at", *named(busy_until=busy_until)
    )
    finish_events = log.filter(
        f"{IS_KNOWN_TYPE} AND ({IS_FINISH} OR run_id IS NULL)"
    ).select("account_id", *named(started_at="update_dt", finish="update_dt"))
    timeline = (
        start_events.unionByName(finish_events, allowMissingColumns=True)
        .groupBy("account_id", "started_at")
        .agg(*named(busy_until="max(busy_until)", finish="max(finish)"))
    )
    with_prior_state = prefix_scan_by_time(
        timeline,
        ["account_id"],
        ["started_at"],
        prior_finish_at=max_before("finish"),
        others_busy_until=max_before("busy_until"),
    )
    violations = with_prior_state.select(
        "account_id",
        "started_at",
        "prior_finish_at",
        *named(
            too_soon=f"(started_at < {rule.forgotten_at('prior_finish_at')}) IS TRUE",
            concurrent="(unix_micros(started_at) <= others_busy_until) IS TRUE",
        ),
    ).filter("too_soon OR concurrent")
    return runs.join(violations, ["account_id", "started_at"]).select(
        *RUN_KEY, "started_at", "prior_finish_at", "too_soon", "concurrent"
    )
