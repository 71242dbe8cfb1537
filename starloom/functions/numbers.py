"""SQL predicates and literals for floating-point numbers."""

from starloom.plans.steps import Sql

# Matches an ASCII decimal number with optional sign and exponent. Avoids backslashes so it can be embedded in SQL.
DECIMAL = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"


def double(value: float) -> Sql:
    """Format a value as an exact DOUBLE literal, so that Spark does not parse it as a DECIMAL."""
    return f"{float(value)!r}D"


def is_finite(*values: Sql) -> Sql:
    """Check that no value is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return "(" + " AND ".join(f"abs({value}) < double('inf')" for value in values) + ")"


def is_positive(value: Sql) -> Sql:
    """Check that a value is finite and greater than zero."""
    return f"({value} > 0 AND {value} < double('inf'))"


def finite_or_null(value: Sql) -> Sql:
    """Return the value if it is finite, otherwise null so that aggregates skip it."""
    return f"if({is_finite(value)}, {value}, NULL)"


def positive_or_null(value: Sql) -> Sql:
    """Return the value if it is finite and positive, otherwise null so that aggregates skip it."""
    return f"if({is_positive(value)}, {value}, NULL)"
