"""The gate that prevents an account from being rebalanced twice in a week.

A run blocks its account for half an hour after it starts, and while any row showing that it finished
is within the lookback window. The block from a crashed run therefore expires automatically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import first_match, named
from evenkeel.functions.clock import kst_date, kst_midnight, add_minutes, utc_date
from evenkeel.ledger.log import IS_FINISH, IS_KNOWN_TYPE, IS_START
from evenkeel.market.calendar import with_trading_flag
from evenkeel.operators.asof import join_next
from evenkeel.operators.links import SMALL_GROUP_THRESHOLD, traverse_links
from evenkeel.operators.reuse import checkpoint
from evenkeel.operators.scan import max_before, prefix_scan_by_time, sum_before


@dataclass(frozen=True)
class GateRule:
    """Settings for how long a logged run blocks subsequent runs.

    The gate filters on ``update_dt``. With ``trust_reg_date`` it also prunes older log partitions,
    which is safe only if no row has a ``reg_date`` earlier than its UTC date.
    """

    lookback_days: int = 7
    stale_minutes: int = 30
    trust_reg_date: bool = False

    def forgotten_at(self, logged_at: str) -> str:
        """Return SQL for when a row leaves the lookback window, which compares its UTC date with today's KST date."""
        return kst_midnight(f"date_add({utc_date(logged_at)}, {self.lookback_days})")

    def stale_at(self, started_at: str) -> str:
        """Return SQL for when an unfinished run becomes stale."""
        return add_minutes(started_at, self.stale_minutes)


DEFAULT_RULE = GateRule()

RUN_REASONS = {
    "force": "is_force",
    "test": "is_test",
    "market_closed": "NOT is_trading_day",
    # Retirement accounts never trade through the job, so the log check does not apply to them.
    "already_run": "is_blocked AND NOT is_irp",
}


def filter_to_lookback(
    log: DataFrame, requests: DataFrame, rule: GateRule = DEFAULT_RULE
) -> DataFrame:
    """Drop ``log`` rows too old to block any of ``requests``. The filter is pushed down to the scan."""
    cutoff = add_minutes("min(requested_at)", -rule.lookback_days * 24 * 60)
    if rule.trust_reg_date:
        log = log.filter(
            F.col("reg_date") >= requests.agg(F.expr(utc_date(cutoff))).scalar()
        )
    return log.filter(F.col("update_dt") >= requests.agg(F.expr(cutoff)).scalar())


def build_blocking_intervals(
    log: DataFrame, rule: GateRule = DEFAULT_RULE
) -> DataFrame:
    """Return the half-open intervals [``blocks_from``, ``blocks_until``) in which each run blocks its account.

    A run's intervals never overlap. An account's rows without a ``run_id`` count as one finished run.
    Rows are pre-aggregated by run and day, so each window partition has at most a few rows per day.
    """
    per_run = "PARTITION BY account_id, run_id"
    daily_runs = (
        log.filter(IS_KNOWN_TYPE)
        .groupBy("account_id", "run_id", *named(day=utc_date("update_dt")))
        .agg(
            *named(
                started_at=f"min(IF({IS_START}, update_dt, NULL))",
                finished_at=f"min(IF({IS_FINISH} OR run_id IS NULL, update_dt, NULL))",
            )
        )
    )
    prior_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # A duplicate start marker does not reset the timeout unless the earlier one has left the lookback window.
    intervals = f"""stack(2,
        finished_at, {rule.forgotten_at("finished_at")},
        greatest(started_at, {rule.forgotten_at("earlier_start")}),
        least({rule.stale_at("started_at")}, {rule.forgotten_at("started_at")}))"""
    prior_end = f"max(blocks_until) OVER ({per_run} ORDER BY begins {prior_rows})"
    return (
        daily_runs.select(
            "*",
            *named(
                earlier_start=f"max(started_at) OVER ({per_run} ORDER BY day {prior_rows})"
            ),
        )
        .selectExpr("account_id", "run_id", f"{intervals} AS (begins, blocks_until)")
        .filter("begins < blocks_until")
        .select(
            "account_id",
            "run_id",
            *named(blocks_from=f"greatest(begins, {prior_end})"),
            "blocks_until",
        )
        .filter("blocks_from < blocks_until")
    )


def flag_blocked_requests(
    requests: DataFrame, log: DataFrame, rule: GateRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``blocking_runs`` and ``is_blocked`` to ``requests``, checking each independently against ``log``.

    Uses a sweep line to avoid a range join between requests and runs. Each interval contributes +1 at
    its start and -1 at its end, and each request takes the running sum at its timestamp.
    """
    deltas = build_blocking_intervals(
        filter_to_lookback(log, requests, rule), rule
    ).selectExpr(
        "account_id",
        "stack(2, blocks_from, 1, blocks_until, -1) AS (requested_at, step)",
    )
    timeline = (
        deltas.unionByName(
            requests.selectExpr("account_id", "requested_at", "0 AS step")
        )
        .groupBy("account_id", "requested_at")
        .agg(*named(step="sum(step)"))
    )
    counts = prefix_scan_by_time(
        timeline, ["account_id"], ["requested_at"], so_far=sum_before("step")
    ).select(
        "account_id",
        "requested_at",
        *named(
            blocking_runs="coalesce(so_far, 0) + step", is_blocked="blocking_runs > 0"
        ),
    )
    return requests.join(counts, ["account_id", "requested_at"], "left")


def with_eligibility(
    requests: DataFrame,
    calendar: DataFrame,
    log: DataFrame | None,
    rule: GateRule = DEFAULT_RULE,
) -> DataFrame:
    """Add ``reason``, ``should_run`` and ``writes_log`` to ``requests``, which must have an ``is_irp`` column."""
    if log is None:
        flagged = requests.withColumn("is_blocked", F.lit(False))
    else:
        flagged = flag_blocked_requests(requests, log, rule)
    return with_trading_flag(flagged, calendar, kst_date("requested_at")).select(
        *requests.columns,
        *named(
            reason=first_match(RUN_REASONS, "due"),
            should_run="reason IN ('force', 'test', 'due')",
            writes_log="should_run AND NOT is_test AND NOT is_irp",
        ),
    )


def admit_sequentially(attempts: DataFrame, rule: GateRule = DEFAULT_RULE) -> DataFrame:
    """Return the ``request_id`` of each attempt not blocked by an earlier admitted attempt for the same account.

    ``attempts`` are requests that passed the log check, with the columns ``is_force`` and ``finishes``
    (false if the run would fail after starting). Forced attempts are always admitted. Accounts with few
    attempts are collected into one array each and folded; skewed accounts use a distributed traversal.
    """
    with_expiry = attempts.select(
        "*",
        *named(
            free_at=f"IF(finishes, {rule.forgotten_at('requested_at')}, {rule.stale_at('requested_at')})"
        ),
    )
    skewed_accounts = (
        with_expiry.groupBy("account_id")
        .count()
        .filter(F.col("count") > SMALL_GROUP_THRESHOLD)
    )
    if skewed_accounts.isEmpty():
        return _admit_by_array_fold(with_expiry)
    skewed_accounts = checkpoint(skewed_accounts)
    return _admit_by_array_fold(
        with_expiry.join(skewed_accounts, "account_id", "left_anti")
    ).union(
        _admit_by_link_traversal(
            with_expiry.join(skewed_accounts, "account_id", "left_semi")
        )
    )


def _admit_by_array_fold(df: DataFrame) -> DataFrame:
    fold_expr = """aggregate(
        sort_array(collect_list(struct(requested_at, request_id, is_force, free_at))),
        named_struct('free_at', timestamp(NULL), 'ids', CAST(array() AS ARRAY<BIGINT>)),
        (gate, attempt) -> IF(NOT attempt.is_force AND attempt.requested_at < gate.free_at, gate, named_struct(
            'free_at', greatest(gate.free_at, attempt.free_at), 'ids', array_append(gate.ids, attempt.request_id))))"""
    return (
        df.groupBy("account_id")
        .agg(*named(admitted=fold_expr))
        .selectExpr("explode(admitted.ids) AS request_id")
    )


def _admit_by_link_traversal(df: DataFrame) -> DataFrame:
    """Link each unforced attempt to the next one after its block expires, and admit those reachable from the first."""
    # The first attempt admitted at a timestamp blocks all other unforced attempts at that timestamp.
    by_timestamp = df.groupBy("account_id", "requested_at").agg(
        *named(
            head="min(struct(request_id, is_force, free_at))",
            forced_until="max(IF(is_force, free_at, NULL))",
        )
    )
    candidates = checkpoint(
        prefix_scan_by_time(
            by_timestamp,
            ["account_id"],
            ["requested_at"],
            held_until=max_before("forced_until"),
        )
        .filter("NOT head.is_force AND (requested_at < held_until) IS NOT TRUE")
        .selectExpr("account_id", "requested_at", "head.request_id", "head.free_at")
    )
    successors = candidates.selectExpr("account_id", "requested_at AS next_node")
    links = join_next(
        candidates, successors, ["account_id"], "free_at", ["next_node"]
    ).selectExpr(
        "account_id",
        "request_id",
        "requested_at AS node",
        "next_node",
        "false AS is_start",
    )
    start_nodes = candidates.groupBy("account_id").agg(
        *named(
            next_node="min(requested_at)",
            node=add_minutes("next_node", -1),
            is_start="true",
        )
    )
    reachable = traverse_links(
        links.unionByName(start_nodes, allowMissingColumns=True), "account_id"
    )
    forced = df.filter("is_force").select("request_id")
    return reachable.filter("NOT is_start").select("request_id").union(forced)
