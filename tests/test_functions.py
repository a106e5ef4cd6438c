"""Amount parsing and exact price arithmetic: golden cases and a decimal property test."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from pricepanel.config import LEGACY_RAW_COLUMNS, PRODUCTS
from pricepanel.functions import (
    convert_currency,
    gross_from_parts,
    invert_rate,
    is_decimal_comma,
    parse_amount,
    parse_cell_date,
    parse_flag,
    parse_int_strict,
)
from pricepanel.operators.panel import harmonize_legacy, stage_legacy
from pricepanel.sources.tables import LEGACY_PRICES_SCHEMA


def test_parse_amount_edge_texts(spark):
    cases = {
        "1,234.5": Decimal("1234.5"),
        "1.234,56": Decimal("1.23456"),
        " 12.50 ": Decimal("12.5"),
        "0,00,0": Decimal("0"),
        "-3": Decimal("-3"),
        "1.0000": Decimal("1"),
        "-": None,
        "n.a.": None,
        "tbc": None,
        "…": None,
        "NA ": None,
        "see note": None,
        ".5": None,
        "5.": None,
        "1_000": None,
        "- 5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", parse_amount("t").alias("v")).collect()}
    assert got.pop(None) is None
    for text, want in cases.items():
        assert (got[text] is None and want is None) or got[text] == want, text


def test_decimal_comma_and_flags(spark):
    df = spark.createDataFrame([("1.234,56",), ("0,5",), ("-12,5",), ("1,234.56",), ("12,345",), (None,)], "t string")
    got = [r.s for r in df.select(is_decimal_comma("t").alias("s")).collect()]
    assert got == [True, True, True, False, False, None]
    flags = spark.createDataFrame([("True",), ("true",), ("1",), (None,)], "t string")
    assert [r.f for r in flags.select(parse_flag("t").alias("f")).collect()] == [True, False, False, False]


def test_cell_dates_and_strict_integers(spark):
    df = spark.createDataFrame([("2005-01-10 00:00:00",), ("2005-01-10",), ("10/01/2005",)], "t string")
    got = [r.d for r in df.select(parse_cell_date("t").alias("d")).collect()]
    assert str(got[0]) == "2005-01-10" and got[1] is None and got[2] is None
    ok = spark.createDataFrame([("12",), (" -3",)], "t string")
    assert [r.n for r in ok.select(parse_int_strict("t").alias("n")).collect()] == [12, -3]
    for text in ("12a", None):
        bad = spark.createDataFrame([(text,)], "t string")
        with pytest.raises(Exception, match="not an integer"):
            bad.select(parse_int_strict("t", "bulletin number")).collect()


def _round(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


amounts = st.decimals(min_value=Decimal("-1e20"), max_value=Decimal("1e20"), places=6, allow_nan=False, allow_infinity=False)
rates = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("99999"), places=5, allow_nan=False, allow_infinity=False)
vats = st.decimals(min_value=Decimal("0"), max_value=Decimal("60"), places=2, allow_nan=False, allow_infinity=False)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_around_a_million_millions(spark, ansi):
    rows = [(Decimal(10) ** 12 + Decimal(d), Decimal("6.55957"), Decimal("0.005"), Decimal("19.6")) for d in ("-0.01", "0", "0.01", "234567890123.45")]
    df = spark.createDataFrame(rows, "a decimal(38,9), r decimal(38,9), e decimal(38,9), v decimal(38,9)")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = df.select(convert_currency(F.col("a"), F.col("r"), F.lit(False)).alias("c"), gross_from_parts(F.col("a"), F.col("e"), F.col("v")).alias("g")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for (a, r, e, v), out in zip(rows, got):
        assert out.c == _round(_exact_div(a, r), 2)
        assert out.g == _round((a + e) * (1 + v / 100), 2)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(amounts, rates, amounts, vats), min_size=1, max_size=40))
def test_arithmetic_matches_python_decimal(spark, rows):
    # Generated amounts, rates and VAT percentages.
    df = spark.createDataFrame(rows, "a decimal(38,9), r decimal(38,9), e decimal(38,9), v decimal(38,9)")
    got = df.select(
        convert_currency(F.col("a"), F.col("r"), F.lit(False)).alias("c"),
        invert_rate(F.col("r")).alias("i"),
        gross_from_parts(F.col("a"), F.col("e"), F.col("v")).alias("g"),
    ).collect()
    for (a, r, e, v), out in zip(rows, got):
        assert out.c == _round(_exact_div(a, r), 2)
        assert out.i == _round(_exact_div(Decimal(1), r), 5)
        assert out.g == _round((a + e) * (1 + _exact_div(v, Decimal(100))), 2)


def _exact_div(a: Decimal, r: Decimal) -> Decimal:
    from decimal import Context

    return Context(prec=60).divide(a, r)


def _legacy_row(country, rate, euros, net=None, gross=None, excise=None, vat=None, date="2000-01-03"):
    import datetime as dt

    values = {c: None for c in LEGACY_RAW_COLUMNS}
    values.update(
        bulletin_number=1,
        country_code=country,
        exchange_rate=rate,
        date=dt.date.fromisoformat(date) if date else None,
        price_in_euros=euros,
        euro_super_wo_taxes=net,
        euro_super_with_taxes=gross,
        euro_super_excise=excise,
        euro_super_vat=vat,
    )
    return Row(**values)


def test_legacy_golden_cases(spark):
    # Made-up rows, one per rounding and conversion rule.
    rows = [
        _legacy_row("IT", "1,936.27", False, "500,000", None, "1,000,000", "20"),
        _legacy_row("DE", "1", True, "300.125", "1,050.50"),
        _legacy_row("FR", "6.55957", True, "250", "900", "500", "19.6"),
        _legacy_row("AT", "2", False, "2.01", None, None, "20"),
        _legacy_row("BE", "1", False, "1.0049996"),
        _legacy_row("NL", "2", False, "2.01", None, "2.01", "0"),
        _legacy_row("ES", None, True, "200", None, "300", "16"),
        _legacy_row("PT", None, False, "200", "600", "300", "17"),
        _legacy_row("LU", "1", True, "12,5", "junk"),
    ]
    raw = spark.createDataFrame(rows, LEGACY_PRICES_SCHEMA)
    out = {r.country_code: r for r in harmonize_legacy(stage_legacy(raw)).collect()}
    D = Decimal
    expect = {
        "IT": (D("258.23"), D("929.63"), D("0.00052")),
        "DE": (D("300.125"), D("1050.50"), D("1")),
        "FR": (D("250"), D("900"), D("0.15245")),
        "AT": (D("1.01"), None, D("0.5")),
        "BE": (D("1.00"), None, D("1")),
        "NL": (D("1.01"), D("2.02"), D("0.5")),
        "ES": (D("200"), D("580.00"), None),
        "PT": (None, None, None),
        "LU": (D("125"), None, D("1")),
    }
    for code, (net, gross, rate) in expect.items():
        r = out[code]
        assert (r.euro_super_wo_taxes, r.euro_super_with_taxes, r.exchange_rate) == (net, gross, rate), code


def test_legacy_dates_and_zero_rate(spark):
    # Made-up rows around the era boundary, and one with a zero rate.
    rows = [
        _legacy_row("AT", "2", False, "2", date="2004-12-31"),
        _legacy_row("AT", "2", False, "2", date="2005-01-01"),
        _legacy_row("AT", "2", False, "2", date=None),
    ]
    out = harmonize_legacy(stage_legacy(spark.createDataFrame(rows, LEGACY_PRICES_SCHEMA))).collect()
    assert [str(r.date) for r in out] == ["2004-12-31"]
    zero = spark.createDataFrame([_legacy_row("AT", "0", False, "2")], LEGACY_PRICES_SCHEMA)
    with pytest.raises(Exception, match="zero exchange rate"):
        harmonize_legacy(stage_legacy(zero)).collect()


def test_every_product_is_converted(spark):
    # A made-up legacy row with every product's net price filled.
    values = {c: None for c in LEGACY_RAW_COLUMNS}
    values.update(bulletin_number=1, country_code="AT", exchange_rate="4", price_in_euros=False)
    import datetime as dt

    values["date"] = dt.date(2001, 1, 1)
    for p in PRODUCTS:
        values[f"{p}_wo_taxes"] = "10"
    out = harmonize_legacy(stage_legacy(spark.createDataFrame([Row(**values)], LEGACY_PRICES_SCHEMA))).first()
    assert all(out[f"{p}_wo_taxes"] == Decimal("2.50") for p in PRODUCTS)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_gross_with_any_vat(spark, ansi):
    """A VAT text with a decimal comma reads as a huge percentage; the price is still exact."""
    cases = [("100.01", "7.5", "19,600000"), ("123456789012.34", "0.01", "19.6"), ("-5.55", "0", "12345678901.123456789"), ("0.005", "0", "0")]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(cases, "net string, excise string, vat string").select(*[parse_amount(c).alias(c) for c in ("net", "excise", "vat")])
        got = [r[0] for r in df.select(gross_from_parts(F.col("net"), F.col("excise"), F.col("vat"))).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    with localcontext() as context:
        context.prec = 60
        parts = [[Decimal(x.replace(",", "")) for x in case] for case in cases]
        want = [((n + e) * (100 + v) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, e, v in parts]
    assert got == want
