"""Row-level SQL expression builders.

Each function takes and returns Spark SQL expression strings, so that rules read as they
would in a query and are evaluated in the JVM. ``named`` converts these strings to columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def first_match(rules: dict[str, str], otherwise: str | None = None) -> str:
    """Return the label of the first matching rule in ``rules`` (label to condition)."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return f"CASE {branches} ELSE {fallback} END"


def all_matches(rules: dict[str, str]) -> str:
    """Return an array of the labels of all matching ``rules`` (label to condition), in order."""
    labels = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in rules.items()
    )
    return f"array_compact(array({labels}))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
