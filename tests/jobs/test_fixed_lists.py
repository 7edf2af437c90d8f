"""Pin the constants shared by the jobs and their reference SQL, since parity tests can't detect a wrong entry."""

from gapwright.functions.missing import MISSING_TOKENS
from gapwright.plans.flights.etl import COLUMNS
from gapwright.plans.inventory.spellings import CABIN_SUFFIXES, MANUFACTURER_SPELLINGS


def test_missing_tokens():
    expected = "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null"
    assert "|".join(MISSING_TOKENS) == expected


def test_flight_headers_match_column_names():
    exceptions = {"flight_year": "year", "flight_month": "month"}
    assert len(COLUMNS) == 29
    for header, name, _ in COLUMNS:
        assert header.replace("_", "").lower() == exceptions.get(
            name, name.replace("_", "")
        )


def test_cabin_suffixes_are_in_removal_order():
    expected = "-PSGR PSGR -PAX PAX -PASSENGER PASSENGER PASSENGERONLY ALLPAX -ALLPAX ALLPASSENGER"
    assert " ".join(CABIN_SUFFIXES) == expected


def test_manufacturer_spellings():
    assert {
        name: ", ".join(spellings) for name, spellings in MANUFACTURER_SPELLINGS.items()
    } == {
        "BOEING": "THEBOEINGCO, BOEINGCO, BOEINGCO., BOEINGCOMPANY, THEBOEINGCOMPANY, BOEING(MCDONNELL-DOUGLAS), "
        "BOEING747-446, B757-223",
        "AIRBUS": "AIRBUSINDUSTRIES, AIRBUSINDUSTRIE, AIRBUSCOMPANY",
        "MCDONNELL DOUGLAS": "MCDONNELLDOUGLAS, MCDONNELL-DOUGLAS, MCDONNELDOUGLAS, MCDONNELLDOUGLASMD11-F, MDDOUGLAS, "
        "MCDONNELLDOUG, MCDO, MCDONNELL, MCDONNEL, MCDONALD DOUGLAS",
        "SAAB": "SAAB AIRCRAFT, SAABFAIRCHILD, SAAB-FAIRCHILD, SAABSCANIA",
        "DASSAULT": "DASSULT SUD, DASSAULT/SUD",
        "BOMBARDIER": "BOMBARDIERAEROSPACE",
        "DOUGLAS": "DOUGLASAIRCRAFT",
    }
