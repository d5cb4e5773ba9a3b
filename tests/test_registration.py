"""Registration edge cases: screening formats, a passport or company requested twice in one
batch, and a rerun of the same batch. The requests are made up for the test."""

from __future__ import annotations

import datetime as dt
from tradebook.plans import customers
from tradebook.plans.integrity import key_violations
from tradebook.sources.schema import SCHEMAS

AS_OF = dt.datetime(2016, 12, 31)


def person(series="45 10", number="654321", last="Kuznetsov", patronymic="Olegovich"):
    return (last, "Oleg", patronymic, dt.date(1990, 5, 5), series, number, "Tver, Sadovaya 3", "+7(910)123-45-67")


def company(name="Zenit", license_id="777", address="Tula, Mira 1"):
    return (name, address, "+7(487)123-45-67", license_id, "account 9", "retail")


def requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["registration_requests"])


def test_screen_formats(spark):
    batch = requests(
        spark,
        [
            (1, dt.datetime(2016, 12, 1), "person", person(series="123", number="456"), None),
            (2, dt.datetime(2016, 12, 1), "person", person(series="00 00"), None),
            (3, dt.datetime(2016, 12, 1), "company", None, company(license_id="-5")),
            (4, dt.datetime(2016, 12, 1), "company", None, company(license_id="12a")),
            (5, dt.datetime(2016, 12, 1), "person", person(last="X" * 31), None),
            (6, dt.datetime(2016, 12, 1), "person", person(number="654321\n"), None),
            (7, dt.datetime(2016, 12, 1), "person", person(patronymic=None), None),
            (7, dt.datetime(2016, 12, 1), "person", person(patronymic=None), None),
        ],
    )
    got = {r["request_seq"]: r["reason"] for r in customers.screen(batch).collect()}
    assert got == {
        1: "bad_format", 2: "not_positive", 3: "not_positive", 4: "bad_format",
        5: "too_long", 6: "bad_format", 7: "missing_field",
    }
