"""Number and string formatting for human-readable output.

``format_number`` rounds the exact value of a double half to even (2.25 gives 2.2), whereas
``format_string`` and ``round`` would round its shortest decimal representation half up.
"""

from string import Formatter, ascii_lowercase, ascii_uppercase


def _format_magnitude(value: str, decimals: int) -> str:
    return f"replace(format_number(abs({value}), {decimals}), ',', '')"


def _sign_prefix(value: str) -> str:
    return f"IF(({value}) < 0, '-', '')"


def amount(value: str) -> str:
    """Format a value as a whole number with commas as thousands separators."""
    return f"concat({_sign_prefix(value)}, format_number(abs({value}), 0))"


def format_fixed(value: str, decimals: int = 1) -> str:
    """Format a number with a fixed number of decimal places and no thousands separators."""
    return f"concat({_sign_prefix(value)}, {_format_magnitude(value, decimals)})"


def format_signed(value: str, decimals: int = 1, minus: str = "-") -> str:
    """Like ``format_fixed``, but always include the sign of the unrounded value; 0 gets a plus sign."""
    return f"concat(IF(({value}) < 0, '{minus}', '+'), {_format_magnitude(value, decimals)})"


def plain(value: str) -> str:
    """Format a double so that it round-trips, avoiding scientific notation where possible."""
    decimal = f"try_cast({value} AS DECIMAL(38, 20))"
    digits = f"regexp_replace(string({decimal}), '[.]?0*$', '')"
    return f"IF({value} = 0, '0', IF(try_cast({digits} AS DOUBLE) = {value}, {digits}, string({value})))"


def format_template(template: str, **values: str) -> str:
    """Replace each ``{name}`` in ``template`` with its expression in ``values``, or else with that column."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append("'" + literal.replace("\\", "\\\\").replace("'", "\\'") + "'")
        if name:
            parts.append(f"string({values.get(name, name)})")
    return f"concat({', '.join(parts)})"


def ascii_lower(text: str) -> str:
    """Lowercase the letters A to Z in ``text``, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
