"""Building blocks of the DuckDB reference SQL that tests compare queries with.

Each query module holds its reference SQL as a top-level constant. The
constants are plain SQL over the input tables, registered as views under their
names, so an independent engine can state what a query returns. This module
holds the pieces they share: amount parsing, exact rounding and the chain of
models from the raw tables to the series values.

DuckDB divides decimals as DOUBLE, so exact rounding goes through HUGEINT
arithmetic on values scaled by 10^9: for ``A >= 0`` and ``R > 0`` the
quotient ``A / R`` rounded half up to ``k`` places is
``(2 * A * 10^k + R) // (2 * R)`` units of ``10^-k``.
"""

from __future__ import annotations

from pricepanel.config import LEGACY_AMOUNT_COLUMNS, PRODUCT_NAMES, PRODUCT_UNITS, PRODUCTS


def parse_sql(col: str) -> str:
    """Amount text to DECIMAL(38,9) in DuckDB, as :func:`pricepanel.functions.parse_amount`."""
    s = f"regexp_replace(replace({col}, ',', ''), '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({s} AS DECIMAL(38,9)) END)"


def _scaled(x: str) -> str:
    return f"CAST({x} * 1000000000 AS HUGEINT)"


def div_round_sql(a: str, r: str, places: int) -> str:
    """``round(a / r, places)`` half away from zero, exact, as DECIMAL(38,9)."""
    A, R = _scaled(a), _scaled(r)
    unit = 10**places
    q = f"((2 * abs({A}) * {unit} + abs({R})) // (2 * abs({R})))"
    return f"CAST(CAST(sign({A}) * sign({R}) * {q} AS DECIMAL(38,0)) * {1 / unit:.{places}f} AS DECIMAL(38,9))"


def fill_gross_sql(net: str, excise: str, vat: str) -> str:
    """``round((net + excise) * (1 + vat / 100), 2)`` half away from zero, exact."""
    return f"CAST(round(CAST(({net} + {excise}) AS DECIMAL(38,9)) * CAST((100 + {vat}) AS DECIMAL(38,9)), 0) * 0.01 AS DECIMAL(38,9))"


STAGED_LEGACY_SQL = (
    "SELECT bulletin_number, date, "
    + parse_sql("exchange_rate")
    + " AS exchange_rate, price_in_euros, country_code, "
    + ", ".join(f"{parse_sql(c)} AS {c}" for c in LEGACY_AMOUNT_COLUMNS)
    + " FROM legacy_prices"
)


def staged_modern_sql(table: str) -> str:
    return (
        "SELECT edition_id, loaded_at, date, country_code, "
        + parse_sql("exchange_rate")
        + " AS exchange_rate, "
        + ", ".join(f"{parse_sql(p)} AS {p}" for p in PRODUCTS)
        + f" FROM {table}"
    )


def current_rows_sql(table: str) -> str:
    return (
        f"SELECT * FROM {table} WHERE date IS NOT NULL AND country_code IS NOT NULL "
        "QUALIFY rank() OVER (PARTITION BY date, country_code ORDER BY loaded_at DESC, edition_id DESC) = 1"
    )


def _convert(c: str) -> str:
    return f"CASE WHEN price_in_euros THEN {c} ELSE {div_round_sql(c, 'exchange_rate', 2)} END"


CONVERTED_LEGACY_SQL = (
    "SELECT date, country_code, exchange_rate, "
    + ", ".join(
        f"{_convert(f'{p}_{m}') if m != 'vat' else f'{p}_{m}'} AS {p}_{m}"
        for p in PRODUCTS
        for m in ("wo_taxes", "with_taxes", "vat", "excise")
    )
    + f" FROM ({STAGED_LEGACY_SQL}) WHERE date < DATE '2005-01-01'"
)

HARMONIZED_LEGACY_SQL = (
    "SELECT date, country_code, "
    + div_round_sql("1", "exchange_rate", 5)
    + " AS exchange_rate, "
    + ", ".join(
        f"{p}_wo_taxes, coalesce({p}_with_taxes, {fill_gross_sql(f'{p}_wo_taxes', f'{p}_excise', f'{p}_vat')}) AS {p}_with_taxes, {p}_vat, {p}_excise"
        for p in PRODUCTS
    )
    + f" FROM ({CONVERTED_LEGACY_SQL})"
)

COMBINED_MODERN_SQL = (
    "SELECT g.date, g.country_code, g.exchange_rate, "
    + ", ".join(f"g.{p} AS {p}_with_taxes" for p in PRODUCTS)
    + ", "
    + ", ".join(f"n.{p} AS {p}_wo_taxes" for p in PRODUCTS)
    + f" FROM ({staged_modern_sql('(' + current_rows_sql('modern_gross') + ')')}) g"
    + f" JOIN ({staged_modern_sql('(' + current_rows_sql('modern_net') + ')')}) n"
    + " ON g.date = n.date AND g.country_code = n.country_code"
)


def _long_sql(wide: str) -> str:
    parts = []
    for p in PRODUCTS:
        for flag, suffix in (("true", "with_taxes"), ("false", "wo_taxes")):
            parts.append(
                f"SELECT date, country_code, exchange_rate, '{PRODUCT_NAMES[p]}' AS product_name, "
                f"'{PRODUCT_UNITS[p]}' AS price_units, {flag} AS taxes, {p}_{suffix} AS price FROM w "
                f"WHERE {p}_{suffix} IS NOT NULL"
            )
    return f"(WITH w AS ({wide}) " + " UNION ALL ".join(parts) + ")"


FACT_ROWS_SQL = (
    "SELECT DISTINCT l.date, c.country_name, c.country_code, l.product_name, l.price_units, "
    "CASE WHEN l.exchange_rate = 1 THEN 'EUR' ELSE c.currency_code END AS currency_code, "
    "l.exchange_rate AS euro_exch_rate, l.price, l.taxes FROM ("
    + _long_sql(HARMONIZED_LEGACY_SQL)
    + " UNION ALL "
    + _long_sql(COMBINED_MODERN_SQL)
    + ") l LEFT JOIN country_codes c ON l.country_code = c.country_code"
)

SERIES_VALUES_SQL = (
    "SELECT date, country_code, product_name, taxes, CAST(avg(price) AS DOUBLE) AS price "
    f"FROM ({FACT_ROWS_SQL}) WHERE country_code IS NOT NULL GROUP BY ALL"
)


def with_series(body: str) -> str:
    """A query over the series values, available as the CTE ``sv``."""
    return f"WITH sv AS ({SERIES_VALUES_SQL}) {body}"
