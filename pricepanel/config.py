"""Shared vocabulary of the price panel: types, product catalogue and header maps.

Operators take these as default parameters, so the same code works on any
spreadsheet-born price panel with a different catalogue.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType

# Exact amount type: 38 digits, 9 after the point.
NUM = DecimalType(38, 9)

# Product column prefixes, in catalogue order.
PRODUCTS = (
    "euro_super",
    "diesel",
    "heating_gasoil",
    "fueloil_sulfur_lt_1",
    "fueloil_sulfur_ht_1",
    "lpg",
)

# Display name and price unit of each product, in catalogue order.
PRODUCT_NAMES = {
    "euro_super": "Euro-super 95",
    "diesel": "Automotive gas oil",
    "heating_gasoil": "Heating gas oil",
    "fueloil_sulfur_lt_1": "Fuel oil - Sulphur less than 1%",
    "fueloil_sulfur_ht_1": "Fuel oil - Sulphur higher than 1%",
    "lpg": "LPG - motor fuel",
}
PRODUCT_UNITS = {
    "euro_super": "1000L",
    "diesel": "1000L",
    "heating_gasoil": "1000L",
    "fueloil_sulfur_lt_1": "t",
    "fueloil_sulfur_ht_1": "t",
    "lpg": "1000L",
}

# Measures of the legacy wide table, as column suffixes.
LEGACY_MEASURES = ("wo_taxes", "with_taxes", "vat", "excise")

# Column order of the raw legacy table.
LEGACY_RAW_COLUMNS = (
    ["bulletin_number", "country_code"]
    + [f"{p}_{m}" for p in PRODUCTS for m in LEGACY_MEASURES]
    + ["exchange_rate", "date", "price_in_euros"]
)
LEGACY_AMOUNT_COLUMNS = [f"{p}_{m}" for p in PRODUCTS for m in LEGACY_MEASURES]

# Column order of a landed modern table.
MODERN_TEXT_COLUMNS = ["exchange_rate"] + list(PRODUCTS)
MODERN_COLUMNS = ["edition_id", "loaded_at", "date", "exchange_rate", "country_code"] + list(PRODUCTS)

# Extraction-sheet headers of the legacy series. Scalars map one to one; each
# product stem combined with each suffix names one amount column.
LEGACY_SCALAR_HEADERS = {
    "BulNum": "bulletin_number",
    "Country_ID": "country_code",
    "taux": "exchange_rate",
    "price_date": "date",
    "Euro_Price": "price_in_euros",
}
# Product stems, in catalogue order.
LEGACY_PRODUCT_STEMS = ("EURO", "DIESEL", "HGASOIL", "RFO 1", "RFO 2", "LPG 1")
# Header suffix of each measure.
LEGACY_SUFFIXES = {" HT": "wo_taxes", " TTC": "with_taxes", "_TVA": "vat", "_Excise": "excise"}


def legacy_header_map() -> dict[str, str]:
    """Every extraction-sheet header text and the raw legacy column it fills."""
    mapping = dict(LEGACY_SCALAR_HEADERS)
    for stem, product in zip(LEGACY_PRODUCT_STEMS, PRODUCTS):
        for suffix, measure in LEGACY_SUFFIXES.items():
            mapping[f"{stem}{suffix}"] = f"{product}_{measure}"
    return mapping


# Header texts of the history workbook sheets and the raw modern column each
# names. Matched exactly: leading spaces, double spaces and carriage returns
# count. Two spellings name the low-sulphur fuel oil.
MODERN_HEADERS = {
    "Date": "date",
    "Exchange\rRate\rTo €": "exchange_rate",
    "Euro-super 95  (I)": "euro_super",
    " Gas oil automobile Automotive gas oil Dieselkraftstoff (I)": "diesel",
    " Gas oil de chauffage Heating gas oil Heizöl (II)": "heating_gasoil",
    " Fuel oil - Schweres Heizöl (III) Soufre <= 1% Sulphur <= 1% Schwefel <= 1%": "fueloil_sulfur_lt_1",
    " Fuel oil - Schweres Heizöl (III) Soufre ": "fueloil_sulfur_lt_1",
    " Fuel oil -Schweres Heizöl (III) Soufre > 1% Sulphur > 1% Schwefel > 1%": "fueloil_sulfur_ht_1",
    "GPL pour moteur LPG motor fuel": "lpg",
}

# Missing-value token of the history workbooks.
NA_TOKEN = "N.A"

# First day of the modern era; legacy rows must be dated before it.
MODERN_ERA_START = "2005-01-01"
