"""Test star schema maintenance (loads, monthly runs, backfills, deliveries) on synthetic data."""

import re
from datetime import date
from pathlib import Path

import pytest
from landfall.operators.checks import DataQualityError
from landfall.plans import reconciliation
from landfall.plans.backfill import delivery_backfill
from landfall.plans.climate_refresh import country_climate_refresh
from landfall.plans.merges import temperature_delivery_merge
from landfall.plans.monthly import fact_monthly_reload, star_monthly_update
from tests.made_up import NAN, sas_day, make_line_rows, write_sources

STAR_JOIN_SQL = """
    SELECT immigrant_id, arrival_day, country_name, average_temperature, v.visatype
    FROM t_immigration_fact f
    JOIN t_immigration_calendar c ON c.arrdate <=> f.arrdate
    JOIN t_country ON country_code <=> nanvl(country_residence_code, NULL)
    JOIN t_visa_type v USING (visa_type_id)
"""


def arrival(
    cicid: int,
    month: float | None,
    arrival_date: str,
    country_code: float,
    visatype: str,
) -> dict:
    record = {
        "cicid": cicid,
        "i94yr": 2016.0,
        "i94mon": month,
        "arrdate": sas_day(arrival_date),
    }
    return record | {"i94res": country_code, "visatype": visatype, "i94visa": NAN}


MARCH = arrival(1, 3, "2016-03-01", 101, "B1")
IN_MARCH = (1, 1, "Coldia", 2.0, "B1")
APRIL = arrival(2, 4, "2016-04-02", 102, "B2")
IN_APRIL = (2, 2, "Warmia", 25.0, "B2")
LATE = arrival(3, 4, "2016-04-30", NAN, "F1")
FILED_LATE = (3, 30, None, None, "F1")


def sources(source_dir: Path, *arrivals: dict, **extra_tables) -> str:
    return write_sources(
        source_dir,
        i94_arrivals=arrivals,
        country_codes=[("101", "Coldia"), ("102", "Warmia"), ("103", "Coldia")],
        city_temperatures=[
            (date(2000, 1, 1), 2.0, None, "Frost", "Coldia"),
            (date(2000, 1, 1), 25.0, None, "Edge", "Warmia"),
        ],
        **extra_tables,
    )


# Synthetic deliveries covering every line category, including deliberately corrupt lines.
DELIVERED = {
    "arrival_csv_lines": make_line_rows(
        "a.csv", ["cicid,i94res", "1,101", "1,101", ",", "2,n/a"]
    )
    + make_line_rows("b.csv", ["cicid"]),
    "temperature_csv_lines": make_line_rows(
        "a.csv", ["h", ',,,A "B",Coldia,,', ',3,,A "B",Coldia,,', ""]
    )
    + make_line_rows("b.csv", ["h", ',1,,A "B",Coldia,,']),
    "demographics_csv_lines": make_line_rows(
        "a.csv", ["h", "A;S;;1;1;2;0;0;2.5;AA;;", "A;S;;;;;;;;;;"]
    ),
    "airport_json_lines": make_line_rows(
        "a.json", ['{"ident": "A"}', '{"ident": "B"}', '{"ident"']
    ),
}


def test_reconciliation_fails_when_rejected_line_is_not_quarantined(
    spark, tmp_path, monkeypatch
):
    original = reconciliation.Delivery.rejected
    monkeypatch.setattr(
        reconciliation.Delivery, "rejected", lambda self: original(self).limit(0)
    )
    with pytest.raises(
        DataQualityError, match="1 rejected, but . are stored and 0 quarantined"
    ):
        reconciliation.star_delivery_reconciliation(
            spark, sources(tmp_path, **DELIVERED)
        )
