"""Hand-computed cases for the column expressions: DNs, ids, times, cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opslake.functions import cells, clock, directory as D


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).head()["r"]


def test_dn_split_keeps_escaped_commas(spark):
    dn = "CN=Doe\\, Ann,OU=IT,OU=HQ,DC=corp,DC=example"
    assert one(spark, D.dn_parts, dn) == ["CN=Doe\\, Ann", "OU=IT", "OU=HQ", "DC=corp", "DC=example"]
    assert one(spark, lambda c: D.first_rdn_value(c, "CN"), dn) == "Doe\\, Ann"
    assert one(spark, lambda c: D.first_rdn_value(c, "OU"), dn) == "IT"
    assert one(spark, D.parent_dn, dn) == "OU=IT,OU=HQ,DC=corp,DC=example"


def test_dn_without_component_gives_null(spark):
    assert one(spark, lambda c: D.first_rdn_value(c, "OU"), "CN=x,DC=corp") is None
    assert one(spark, D.parent_dn, "DC=corp") is None


def test_security_id_decoding(spark):
    # Made up for the test: revision 1, authority 5, sub-authorities 21 and 500.
    sid = "010200000000000515000000f4010000"
    assert one(spark, D.decode_sid, sid) == "S-1-5-21-500"
    assert one(spark, D.decode_sid, sid[:-2]) is None
    assert one(spark, D.decode_sid, "zz") is None
    assert one(spark, D.decode_sid, "0100000000000005") == "S-1-5-"


def test_ticks_since_1601(spark):
    assert one(spark, D.ticks_to_timestamp, "0") is None
    assert one(spark, D.ticks_to_timestamp, "9223372036854775807") is None
    assert one(spark, D.ticks_to_timestamp, "abc") is None
    # 134056625611234567 ticks is 2025-10-23T03:09:21.1234567Z; micros are kept exactly.
    got = one(spark, D.ticks_to_timestamp, "134056625611234567")
    assert got == dt.datetime(2025, 10, 23, 3, 9, 21, 123456)


def test_generalized_time(spark):
    assert one(spark, D.directory_time, "20250324013920.0Z") == dt.datetime(2025, 3, 24, 1, 39, 20)
    assert one(spark, D.directory_time, "20251324013920.0Z") is None


def test_account_control_unparsable_means_no_flags(spark):
    assert one(spark, lambda c: D.flag_set(D.account_control(c), 2), "x") is False
    assert one(spark, lambda c: D.flag_set(D.account_control(c), 2), "514") is True


def test_clean_cell_null_tokens(spark):
    for token in ["", "  ", "nan", "N/A", "-", "None", "NaT", "null"]:
        assert one(spark, cells.clean_cell, token) is None
    assert one(spark, cells.clean_cell, "  Dell \t") == "Dell"


def test_sheet_dates_and_years(spark):
    assert one(spark, cells.sheet_date, "2021-03-04") == dt.date(2021, 3, 4)
    assert one(spark, cells.sheet_date, "2021-03-04 00:00:00") == dt.date(2021, 3, 4)
    assert one(spark, cells.sheet_date, "23/4/2021") == dt.date(2021, 4, 23)
    assert one(spark, cells.sheet_date, "TBD") is None
    assert one(spark, cells.sheet_year, "2021.0") == 2021
    assert one(spark, cells.sheet_year, "1999") is None
    assert one(spark, cells.sheet_year, "20xx") is None


def test_whole_numbers_and_report_times(spark):
    assert one(spark, cells.whole_number, "12") == 12
    assert one(spark, cells.whole_number, "1,234") is None
    assert one(spark, cells.report_timestamp, "9/11/2025 5:55:28") == dt.datetime(2025, 11, 9, 5, 55, 28)
    assert one(spark, cells.report_timestamp, "2025-11-07T09:07:53") == dt.datetime(2025, 11, 7, 9, 7, 53)
    assert one(spark, cells.report_timestamp, "2025-11-10T00:00:00+00:00") is None


def test_hour_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 10, 59), dt.datetime(2025, 1, 1, 11, 1))],
                               "a timestamp, b timestamp")
    assert df.select(clock.hour_boundaries(F.col("a"), F.col("b"))).head()[0] == 1
