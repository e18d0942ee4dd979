"""Reference implementations of the queries in DuckDB SQL, used to document and test the Spark code.

Each package has one statement per result in its ``sql`` directory, written for clarity rather
than scale. A statement can select from any other statement by its file name.
"""

import re
from functools import cache
from pathlib import Path

# SQL macros that a statement can apply to a column.
MACROS = {
    "integer_text": "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]{{1,15}} *') THEN trim({0})::BIGINT END",
    "decimal_text": (
        "CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
        " AND isfinite(try_cast(trim({0}) AS DOUBLE)) THEN try_cast(trim({0}) AS DOUBLE) END"
    ),
    "kst_date": "({0} + INTERVAL 9 HOUR)::DATE",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(MACROS)})\(([^()]+)\)")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Build a self-contained query over the landed tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statement_files()[cte_name].read_text(encoding="utf-8")
        for relation in _RELATION_PATTERN.findall(sql):
            if relation in statement_files() and relation not in ctes:
                add_cte(relation)
        ctes[cte_name] = _MACRO_CALL.sub(
            lambda match: MACROS[match[1]].format(match[2]), sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
