"""Estimate the fractions of settled and reusable cash that the broker counts toward the buy limit.

This is a least-squares fit with two coefficients. Spark aggregates the normal equations exactly in one
pass, giving six integers per call kind, and the driver solves them with rational arithmetic. Large amounts
therefore lose no precision, the result is independent of row order, and singular systems are detected exactly.
"""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from evenkeel.functions import named
from evenkeel.functions.numbers import integer_text

AMOUNT_COLUMNS = {"c": "ord_psbl_cash", "r": "ruse_psbl_amt", "y": "nrcvb_buy_amt"}
MOMENTS = ("cc", "cr", "rr", "cy", "ry", "yy")

# Products have up to 30 digits. Summing high and low parts separately fits 10**21 rows in DECIMAL(38).
_SPLIT_BASE = 10**15

_RESULT_SCHEMA = pa.schema(
    [
        ("call_kind", pa.string()),
        ("examples", pa.int64()),
        ("cash_factor", pa.float64()),
        ("reuse_factor", pa.float64()),
        ("rmse", pa.float64()),
    ]
)


def fit_margins(order_capacity: DataFrame) -> DataFrame:
    """Fit the cash and reuse factors for each ``call_kind`` and report the RMSE."""
    examples = (
        order_capacity.filter("rt_cd = '0' AND call_kind IN ('opening', 'funded')")
        .select(
            "call_id",
            "call_kind",
            *named(
                **{alias: integer_text(col) for alias, col in AMOUNT_COLUMNS.items()}
            ),
        )
        .filter("c IS NOT NULL AND r IS NOT NULL AND y > 0")
        .distinct()
        .select(
            "call_kind",
            *named(**{m: f"CAST({m[0]} AS DECIMAL(15)) * {m[1]}" for m in MOMENTS}),
        )
    )
    split_sums = {
        m: f"array(sum(CAST({m} DIV {_SPLIT_BASE} AS DECIMAL(38))), sum(CAST(mod({m}, {_SPLIT_BASE}) AS DECIMAL(38))))"
        for m in MOMENTS
    }
    moment_rows = (
        examples.groupBy("call_kind")
        .agg(*named(examples="count(*)", **split_sums))
        .collect()
    )
    return order_capacity.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [_solve_least_squares(row) for row in moment_rows], _RESULT_SCHEMA
        )
    )


def _solve_least_squares(row: Row) -> dict:
    cc, cr, rr, cy, ry, yy = (
        int(row[m][0]) * _SPLIT_BASE + int(row[m][1]) for m in MOMENTS
    )
    result = {"call_kind": row.call_kind, "examples": row.examples}
    determinant = cc * rr - cr * cr
    if determinant == 0:
        return result
    cash_factor = Fraction(cy * rr - ry * cr, determinant)
    reuse_factor = Fraction(ry * cc - cy * cr, determinant)
    rmse = math.sqrt((yy - cash_factor * cy - reuse_factor * ry) / row.examples)
    return result | {
        "cash_factor": float(cash_factor),
        "reuse_factor": float(reuse_factor),
        "rmse": rmse,
    }
