"""Detect balance responses that the broker reports as successful but are probably empty or wrong.

The model for valid responses is fitted from the data: the log total is distributed around the
account's mean, which is shrunk toward the global mean when the account has few observations,
and each anomaly occurs at its base rate. A failed response has each anomaly with probability
0.5, and an arbitrary total with probability 0.5. Bayes' rule gives the failure probability.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.broker.answers import HOLDING_ENTRIES, validate_calls
from evenkeel.broker.balances import assemble_opening_balances
from evenkeel.broker.capacity import IRP_LIMIT_FIELD, LIMIT_FIELD, extract_limit_amounts
from evenkeel.broker.paging import IS_LAST_PAGE
from evenkeel.functions import all_matches, named
from evenkeel.functions.numbers import decimal_text, integer_text, share
from evenkeel.functions.payloads import get_member_records
from evenkeel.ledger.trades import LOAD_KEY
from evenkeel.operators.reuse import checkpoint
from evenkeel.operators.scan import with_totals

# Maps each column name to its source field in the response summary.
AMOUNT_COLUMNS = {
    "cash": "prvs_rcdl_excc_amt",
    "stock_value": "scts_evlu_amt",
    "stated_total": "tot_evlu_amt",
}
ANOMALY_RULES = {
    "no_holdings": "stock_value = 0",
    "no_cash": "cash = 0",
    "no_buy_limit": "limit_amount = 0",
    "limit_above_total": "limit_amount > greatest(total_value, 0) AND total_value IS NOT NULL",
    "holdings_disagree": "abs(listed_value - stock_value) >= 1",
    "total_disagrees": "total_value != stated_total",
    "unreadable": "page_no = 1 AND total_value + stated_total IS NULL",
}

PRIOR_FAILURE_PROBABILITY = 0.02
# Totals have at most 15 digits; incorrect totals are modeled as log-uniform over that range.
MAX_TOTAL = 10**15
LOG_TOTAL_RANGE = math.log(MAX_TOTAL)
# Lower bounds on the fitted standard deviations of log totals, which a few identical balances would make zero.
MIN_STDDEV_WITHIN = 0.05
MIN_STDDEV_BETWEEN = 0.5
_MAD_TO_STDDEV = 1.4826
_CALL_COLUMNS = ("call_id", "request_id", "phase", "page_no")


def extract_response_features(
    balance_pages: DataFrame, requests: DataFrame, order_capacity: DataFrame
) -> DataFrame:
    """Return one row per successful call, across all phases and pages, with its total and anomalies.

    Holdings are reconciled with the summary only when the full list is available: in a single-page
    response or a complete opening balance. Calls made after the orders are stored without holdings.
    """
    holdings_value = f"aggregate({HOLDING_ENTRIES}, 0D, (total, entry) -> total + {decimal_text('entry.evlu_amt')})"
    calls = (
        validate_calls(balance_pages)
        .filter("verdict = 'ok'")
        .select(
            "*",
            *named(
                summary=f"get({get_member_records('body', 'output2', tuple(AMOUNT_COLUMNS.values()))}, 0)"
            ),
        )
        .select(
            *_CALL_COLUMNS,
            *named(
                **{
                    name: integer_text(f"summary.{field}")
                    for name, field in AMOUNT_COLUMNS.items()
                },
                own_value=f"IF(phase != 'after' AND page_no = 1 AND {IS_LAST_PAGE}, {holdings_value}, NULL)",
            ),
        )
        .distinct()
    )
    multi_page_balances = assemble_opening_balances(balance_pages).filter(
        "problem IS NULL AND last_page > 1"
    )
    limits = extract_limit_amounts(order_capacity).filter("call_kind = 'opening'")
    return (
        calls.join(requests.select("request_id", "account_id"), "request_id", "left")
        .join(
            multi_page_balances.selectExpr("request_id", "stock_value AS paged_value"),
            "request_id",
            "left",
        )
        .join(limits, "request_id", "left")
        .select(
            "*",
            *named(
                total_value="double(stock_value) + cash",
                listed_value="coalesce(own_value, IF(phase = 'before', paged_value, NULL))",
                limit_amount=f"coalesce({LIMIT_FIELD}, {IRP_LIMIT_FIELD})",
            ),
        )
        .select(
            *_CALL_COLUMNS,
            "account_id",
            "total_value",
            *named(oddities=all_matches(ANOMALY_RULES)),
        )
    )


def score_responses(responses: DataFrame, trades: DataFrame) -> DataFrame:
    """Score each row from ``extract_response_features`` with its expected total and ``failure_chance``."""
    responses = checkpoint(_with_account_baselines(checkpoint(responses), trades))
    global_params = _fit_global_params(responses)
    anomaly_terms = " + ".join(
        f"ln(0.5 / IF(array_contains(oddities, '{name}'), {name}_rate, 1 - {name}_rate))"
        for name in ANOMALY_RULES
    )
    # Student's t with four degrees of freedom; the heavy tails allow for deposits and withdrawals.
    valid_density = "0.375 / scatter * pow(1 + deviation * deviation / 4, -2.5)"
    log_total_term = (
        f"coalesce(ln(0.5 + 0.5 / ({LOG_TOTAL_RANGE}D * {valid_density})), 0)"
    )
    prior_log_odds = math.log(
        PRIOR_FAILURE_PROBABILITY / (1 - PRIOR_FAILURE_PROBABILITY)
    )
    return (
        responses.withColumns(
            {name: F.lit(value) for name, value in global_params.items()}
        )
        .select(
            "*",
            *named(
                certainty="1 / variance_between + observations / variance_within",
                expected="(overall_level / variance_between + level_sum / variance_within) / certainty",
                scatter="sqrt(variance_within + 1 / certainty)",
                deviation="(level - expected) / scatter",
                log_odds=f"{prior_log_odds}D + {log_total_term} + {anomaly_terms}",
            ),
        )
        .select(
            *_CALL_COLUMNS,
            "account_id",
            "total_value",
            *named(expected_total="expm1(expected)"),
            "observations",
            "deviation",
            *named(
                oddities="array_join(oddities, ',')",
                failure_chance="1 / (1 + exp(-log_odds))",
                is_suspect="log_odds > 0",
            ),
        )
    )


def _with_account_baselines(responses: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the leave-one-out count and sum of the account's trusted log totals, excluding the row's own request.

    Trusted values are the totals implied by logged runs and, for each request, the mean over its
    responses that have no anomalies.
    """
    log_total = named(level="IF(total_value < 0, 0, log1p(total_value))")
    responses = responses.select("*", *log_total)
    request_totals = responses.groupBy("request_id", "account_id").agg(
        *named(
            trusted="avg(level) FILTER (WHERE size(oddities) = 0 AND total_value > 0 AND account_id IS NOT NULL)"
        )
    )
    run_totals = (
        trades.groupBy(*LOAD_KEY)
        .agg(*named(total_value=share("sum(current_value) * 100", "sum(current_pct)")))
        .filter(f"total_value > 0 AND total_value < {MAX_TOTAL}")
        .select(*LOAD_KEY, *named(trusted="log1p(total_value)"))
    )
    count = "int(trusted IS NOT NULL)"
    amount = "coalesce(trusted, 0)"
    observations = request_totals.unionByName(run_totals, allowMissingColumns=True)
    baselines = with_totals(
        observations, ["account_id"], ["request_id", "update_dt"], n=count, total=amount
    ).select(
        "request_id", *named(observations=f"n - {count}", level_sum=f"total - {amount}")
    )
    return responses.join(baselines, "request_id")


def _fit_global_params(responses: DataFrame) -> dict[str, float]:
    """Estimate the model parameters shared by all accounts."""
    abs_residual = "abs(level - try_divide(level_sum, observations))"
    stddev_within = f"{_MAD_TO_STDDEV} * percentile_approx({abs_residual}, 0.5) FILTER (WHERE size(oddities) = 0)"
    stddev_between = "stddev(level) FILTER (WHERE size(oddities) = 0)"
    # Empty responses can be common (e.g. among probes) and must not bias the base rates for valid ones.
    is_nonzero = "total_value IS DISTINCT FROM 0"
    anomaly_rates = {
        f"{name}_rate": f"(count_if({is_nonzero} AND array_contains(oddities, '{name}')) + 1)"
        f" / (count_if({is_nonzero}) + 2)"
        for name in ANOMALY_RULES
    }
    param_exprs = named(
        overall_level=f"coalesce(avg(level) FILTER (WHERE size(oddities) = 0), {LOG_TOTAL_RANGE / 2}D)",
        variance_within=f"pow(greatest({stddev_within}, {MIN_STDDEV_WITHIN}), 2)",
        variance_between=f"pow(greatest({stddev_between}, {MIN_STDDEV_BETWEEN}), 2)",
        **anomaly_rates,
    )
    return responses.agg(*param_exprs).first().asDict()
