"""SQL text (DuckDB dialect) for the same rules as the column expressions.

The query modules build their checking SQL from these fragments, so that a
plain SQL engine can state independently what each report must return.
"""

from __future__ import annotations

from string import Template


def sale_date(c: str) -> str:
    """Strict ISO date text as DATE, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def valid_time(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"


def day_of_week(c: str) -> str:
    """1 for Sunday through 7 for Saturday."""
    return f"CAST(dayofweek({sale_date(c)}) + 1 AS INTEGER)"


def order_instant(d: str, t: str) -> str:
    return (
        f"CASE WHEN {sale_date(d)} IS NOT NULL AND {valid_time(t)} "
        f"THEN CAST(strptime({d} || ' ' || {t}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"
    )


# Unicode white space: ASCII controls, next line, and every space separator.
_WS = r"[\t\n\x0B\f\r \x{85}\pZ]"


def normal_form(c: str) -> str:
    return (
        f"lower(regexp_replace(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', '_', 'g'))"
    )


LINES = "(SELECT *, quantity * price AS revenue FROM pizza_sales WHERE quantity > 0)"


def fill(sql: str, **params) -> str:
    """Put parameter values into a checking query's ``$name`` placeholders."""
    return Template(sql).safe_substitute({k: str(v) for k, v in params.items()})
