"""Numeric string parsing and safe arithmetic, so that one bad row cannot fail a job."""

# Stricter than a cast, which also accepts 'NaN', '0.2d', hexadecimal and control characters.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,15} *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def integer_text(text: str) -> str:
    """Parse ``text`` as a bigint; null unless it is 1 to 15 digits, optionally signed and space-padded."""
    return f"IF({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def integer_or_zero(text: str) -> str:
    """Parse an optional field with ``integer_text``, defaulting to 0 if it is missing or invalid."""
    return f"coalesce({integer_text(text)}, 0)"


def decimal_text(text: str) -> str:
    """Parse ``text`` as a double; null unless it is a plain, finite decimal number."""
    return finite_or_null(
        f"double(IF({text} RLIKE r'{DECIMAL_PATTERN}', {text}, NULL))"
    )


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite.

    Modulo infinity, a finite number is unchanged and any other becomes NaN. Unlike a
    comparison, this evaluates ``value`` only once.
    """
    return f"nanvl(mod({value}, double('inf')), NULL)"


def finite_or_zero(value: str) -> str:
    """Return ``value``, or 0 if it is null or not finite; Spark orders NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, 0D)"


def truncate_to_bigint(value: str) -> str:
    """Truncate ``value`` toward zero to a bigint; null on overflow."""
    return f"try_cast({value} AS BIGINT)"


def share(part: str, total: str) -> str:
    """Return ``part / total``, or null unless ``total`` is positive."""
    return f"IF(({total}) > 0, try_divide({part}, {total}), NULL)"


def sum_if(condition: str, value: str) -> str:
    """Return an aggregate that sums ``value`` over rows matching ``condition``, or 0 if none match."""
    return f"coalesce(sum(IF({condition}, {value}, NULL)), 0)"
