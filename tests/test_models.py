"""Test the models against held-out data, exact solutions and synthetic data with known structure."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest

from evenkeel import plain_sql
from evenkeel.models import margins, queries, refusals
from evenkeel.sources.tables import SnapshotTable
from tests.book import DAY, NOW, make_holding, summary
from tests.compare import collect_by_key, connect, collect_sorted


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_refusal_model_generalizes_to_later_orders(spark, sample_root):
    scored_pdf = queries.order_refusal_model(
        spark, str(sample_root / "sf0.1")
    ).toPandas()
    assert compute_roc_auc(scored_pdf.refused, scored_pdf.refusal_chance) >= 0.75
    assert scored_pdf.refusal_chance.mean() == pytest.approx(
        scored_pdf.refused.mean(), abs=0.02
    )


def test_refusal_score_avoids_label_leakage_and_handles_unseen_values(spark, book):
    for n in range(40):
        book.trade(n, NOW, "AB"[n % 2], requested_quantity=1, is_success=n % 2 == 0)
    model = refusals.fit_refusal_model(
        refusals.answered_orders(book.frame(spark, "trade_log"))
    )
    book.trade(
        50,
        NOW,
        "B",
        requested_quantity=1,
        is_success=True,
        filled_quantity=1,
        response_msg="done",
    )
    book.trade(
        51,
        NOW,
        "UNSEEN",
        requested_quantity=1,
        is_success=True,
        current_price=float("nan"),
    )
    scored_df = refusals.score_refusals(
        model, refusals.answered_orders(book.frame(spark, "trade_log"))
    )
    probabilities = dict(collect_sorted(scored_df, "account_id", "refusal_chance"))
    assert (
        0
        < probabilities[0]
        < probabilities[51]
        < probabilities[1]
        == probabilities[50]
        < 1
    )


@pytest.mark.parametrize(
    "earlier_outcomes, rate", [([], 0), ([True], 0), ([False, False], 1)]
)
def test_single_class_training_set_predicts_base_rate(
    spark, book, tmp_path, earlier_outcomes, rate
):
    for account_id, is_success in enumerate(earlier_outcomes):
        book.trade(
            account_id, NOW - 9 * DAY, "A", requested_quantity=1, is_success=is_success
        )
    book.trade(1, NOW, "A", requested_quantity=1, is_success=True)
    scored_df = queries.order_refusal_model(
        spark, book.land(tmp_path), train_before=datetime.date(2025, 7, 1)
    )
    assert collect_sorted(scored_df, "refusal_chance") == [(rate,)]


def test_margins_match_least_squares_on_corrupted_tables(spark, odd_dir):
    amount_exprs = [
        f"{plain_sql.MACROS['integer_text'].format(field)} AS {alias}"
        for alias, field in margins.AMOUNT_COLUMNS.items()
    ]
    calls = connect(odd_dir).sql(
        f"SELECT DISTINCT call_id, call_kind, {', '.join(amount_exprs)} FROM order_capacity WHERE rt_cd = '0' AND y > 0"
    )
    fits = collect_by_key(queries.buy_limit_model(spark, odd_dir), "call_kind")
    assert set(fits) == {"opening", "funded"}
    for kind, fit in fits.items():
        c, r, y = (
            calls.df()
            .dropna()
            .query("call_kind == @kind")[["c", "r", "y"]]
            .to_numpy(float)
            .T
        )
        coefficients, (squared_error,), *_ = np.linalg.lstsq(np.column_stack([c, r]), y)
        assert fit[1:] == pytest.approx(
            (len(y), *coefficients, np.sqrt(squared_error / len(y))), rel=1e-9
        )


def test_margins_are_exact_for_large_amounts_and_null_for_collinear_amounts(
    spark, book
):
    large_amount = 8 * 10**14
    for cash, reusable in [
        (large_amount, large_amount),
        (large_amount + 4, large_amount),
        (large_amount, -8),
    ]:
        amounts = {
            "ord_psbl_cash": cash,
            "nrcvb_buy_amt": cash * 3 // 4 + reusable // 4,
        }
        book.capacity(1, "opening", ruse_psbl_amt=reusable, **amounts)
        book.capacity(1, "funded", ruse_psbl_amt=cash // 2, **amounts)
    assert collect_sorted(margins.fit_margins(book.frame(spark, "order_capacity"))) == [
        ("funded", 3, None, None, None),
        ("opening", 3, 0.75, 0.25, 0),
    ]


def test_clusters_are_compact_and_deterministic_with_exact_distances(
    spark, sample_root, workspace
):
    data_dir = str(sample_root / "sf0.01")
    allocations_pdf = (
        connect(data_dir).sql(plain_sql.build_statement("allocation_sync")).df()
    )
    vectors = allocations_pdf.pivot(
        index="account_id", columns="ticker", values="weight"
    ).fillna(0)
    first_run, second_run = (
        queries.allocation_clusters(spark, data_dir, workspace.folder)
        .toPandas()
        .set_index("account_id")
        .sort_index()
        for _ in range(2)
    )
    assert first_run.cluster_id.equals(second_run.cluster_id) and set(
        first_run.cluster_id
    ) <= set(range(8))
    assert (
        first_run.ticker_count.to_dict()
        == allocations_pdf.groupby("account_id").size().to_dict()
    )
    centroids = vectors.groupby(first_run.cluster_id).mean()
    distances = (
        (vectors.to_numpy() - centroids.loc[first_run.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    assert first_run.squared_distance.to_numpy() == pytest.approx(distances, abs=1e-9)
    assert distances.sum() <= 0.55 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    schema = "cluster_id INT, ticker STRING, mean_weight DOUBLE"
    centroid_table = SnapshotTable(spark, workspace.path("model_portfolios"), schema)
    expected = centroids.stack()[lambda weight: weight != 0].to_dict()
    assert {
        row[:2]: row[2] for row in collect_sorted(centroid_table.read())
    } == pytest.approx(expected)


def test_equal_weights_share_cluster_regardless_of_formatting(spark, book, tmp_path):
    book.sheet(1, {"A": 0.5, "B": 0.5})
    book.sheet(2, {"B": ".50", "C": 0, "A": 0.5})
    assert collect_sorted(queries.allocation_clusters(spark, book.land(tmp_path))) == [
        (1, 2, 0, 0),
        (2, 3, 0, 0),
    ]
    book.sheet(3, {"A": 0})
    assignments = collect_by_key(
        queries.allocation_clusters(spark, book.land(tmp_path)), "account_id"
    )
    assert (
        assignments[1].cluster_id
        == assignments[2].cluster_id
        != assignments[3].cluster_id
    )
    assert {assignment.squared_distance for assignment in assignments.values()} == {0}


def test_flags_only_injected_anomalous_responses(spark, book, tmp_path):
    rng = random.Random(9)

    def add_balance_response(
        request_id: int, account_id: int, stock_value: int, cash: int
    ) -> None:
        book.request(request_id, account_id)
        book.page(
            request_id,
            [make_holding("A", 1, stock_value)] if stock_value else [],
            summary(cash, stock_value),
        )
        book.capacity(request_id, "opening", nrcvb_buy_amt=cash)

    account_sizes = {account_id: 10 ** rng.uniform(5, 9) for account_id in range(100)}
    for account_id, size in account_sizes.items():
        for week in (1, 2, 3):
            value = size * rng.uniform(0.85, 0.95)
            book.trade(
                account_id,
                NOW - 7 * week * DAY,
                "A",
                current_value=value,
                current_pct=90.0,
            )
        add_balance_response(
            account_id, account_id, int(size * rng.uniform(0.8, 1)), int(size / 10)
        )
    # A logged load with an infinite implied total must not affect its account's expected total.
    book.trade(3, NOW - DAY, "A", current_value=1e308, current_pct=1e-300)
    add_balance_response(100, 100, 9_000_000, 1_000_000)
    add_balance_response(200, 0, 0, 0)
    add_balance_response(201, 1, 0, int(account_sizes[1] / 10))
    add_balance_response(202, 2, int(account_sizes[2] * 90), int(account_sizes[2] * 10))
    add_balance_response(203, 101, 0, 0)
    scores = collect_by_key(
        queries.silent_failure_score(spark, book.land(tmp_path)), "request_id"
    )
    assert len(scores) == 105
    assert {request_id for request_id, score in scores.items() if score.is_suspect} == {
        200,
        201,
        202,
        203,
    }
    assert scores[200].expected_total == pytest.approx(account_sizes[0], rel=0.1)
    assert (scores[200].oddities, scores[202].oddities) == (
        "no_holdings,no_cash,no_buy_limit",
        "",
    )


def test_flags_empty_responses_in_every_phase_but_missing_holdings_only_before_orders(
    spark, book, tmp_path
):
    for account_id in range(40):
        book.request(account_id, account_id)
        book.page(
            account_id, [make_holding("A", 1, 9_000_000)], summary(1_000_000, 9_000_000)
        )
        book.page(account_id, figures=summary(1_000_000, 9_000_000), phase="after")
    empty_pages = [book.page(n % 5, phase="probe") for n in range(30)] + [
        book.page(6, phase="after"),
        book.page(99),
    ]
    scores = collect_by_key(
        queries.silent_failure_score(spark, book.land(tmp_path)), "call_id"
    )
    assert len(scores) == 112
    assert {call_id for call_id, score in scores.items() if score.is_suspect} == {
        page["call_id"] for page in empty_pages
    }
    assert {score.oddities for score in scores.values() if not score.is_suspect} == {""}


def test_scores_every_successful_call_in_corrupted_tables(spark, odd_dir):
    scores = collect_by_key(queries.silent_failure_score(spark, odd_dir), "call_id")
    successful_pdf = (
        connect(odd_dir)
        .sql(plain_sql.build_statement("response_guard"))
        .df()
        .query("verdict == 'ok'")
    )
    assert set(scores) == set(successful_pdf.call_id)
    assert all(0 <= score.failure_chance <= 1 for score in scores.values())
    suspect_requests = {
        score.request_id for score in scores.values() if score.is_suspect
    }
    verification_pdf = (
        connect(odd_dir).sql(plain_sql.build_statement("cash_verification")).df()
    )
    assert suspect_requests >= set(
        verification_pdf.query("warning == 'all_zero'").request_id
    )
    assert len(suspect_requests) < 0.2 * len(set(successful_pdf.request_id))
