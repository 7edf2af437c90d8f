"""Standardization rules for the free-text columns of inventory filings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from gapwright.functions.text import (
    canonical_name,
    empty_to_null,
    remove_substrings,
    strip,
    upper_stripped,
)

# Maps each canonical manufacturer name to the aliases used in filings.
MANUFACTURER_SPELLINGS = {
    "BOEING": (
        "THEBOEINGCO",
        "BOEINGCO",
        "BOEINGCO.",
        "BOEINGCOMPANY",
        "THEBOEINGCOMPANY",
        "BOEING(MCDONNELL-DOUGLAS)",
        "BOEING747-446",
        "B757-223",
    ),
    "AIRBUS": ("AIRBUSINDUSTRIES", "AIRBUSINDUSTRIE", "AIRBUSCOMPANY"),
    "MCDONNELL DOUGLAS": (
        "MCDONNELLDOUGLAS",
        "MCDONNELL-DOUGLAS",
        "MCDONNELDOUGLAS",
        "MCDONNELLDOUGLASMD11-F",
        "MDDOUGLAS",
        "MCDONNELLDOUG",
        "MCDO",
        "MCDONNELL",
        "MCDONNEL",
        "MCDONALD DOUGLAS",
    ),
    "SAAB": ("SAAB AIRCRAFT", "SAABFAIRCHILD", "SAAB-FAIRCHILD", "SAABSCANIA"),
    "DASSAULT": ("DASSULT SUD", "DASSAULT/SUD"),
    "BOMBARDIER": ("BOMBARDIERAEROSPACE",),
    "DOUGLAS": ("DOUGLASAIRCRAFT",),
}

# Passenger cabin suffixes, removed from model names in this order.
CABIN_SUFFIXES = (
    "-PSGR",
    "PSGR",
    "-PAX",
    "PAX",
    "-PASSENGER",
    "PASSENGER",
    "PASSENGERONLY",
    "ALLPAX",
    "-ALLPAX",
    "ALLPASSENGER",
)

# Matches Boeing's "B" or "B-" prefix before a series number from 717 to 787.
SERIES_PREFIX = r"\AB-?(?=7[1-8]7-)"


def standard_manufacturer(text: Column) -> Column:
    """Map a known manufacturer alias to its canonical name."""
    return canonical_name(upper_stripped(text), MANUFACTURER_SPELLINGS)


def standard_model(text: Column) -> Column:
    """Uppercase a model name and remove cabin suffixes and the Boeing prefix: 'b-737-8Q-pax' becomes '737-8Q'."""
    return strip(
        regexp_replace(
            remove_substrings(upper_stripped(text), CABIN_SUFFIXES), SERIES_PREFIX, ""
        )
    )


def standard_operating_status(text: Column) -> Column:
    """Trim and uppercase the status, returning null if it is blank."""
    return empty_to_null(upper_stripped(text))


STANDARDIZERS = {
    "aircraft_status": upper_stripped,
    "operating_status": standard_operating_status,
    "manufacturer": standard_manufacturer,
    "model": standard_model,
}
