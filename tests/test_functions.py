from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderflow.functions.text import title_case_words
from orderflow.functions.times import day_name_padded, format_event_time, parse_event_time


def test_title_case_words(spark):
    cases = {
        "navi-MUMBAI": "Navi-Mumbai",
        "o'daly cross": "O'Daly Cross",
        "kESTREL bAY": "Kestrel Bay",
        "\tlakeshire": "\tLakeshire",
        "são teodro": "São Teodro",
        "3RD street": "3rd Street",
        "": "",
        "  two  spaces ": "  Two  Spaces ",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = {r[0]: r[1] for r in df.select("c", title_case_words(F.col("c"))).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_parse_and_format_event_time(spark):
    texts = ["2026-02-03T10:11:12.123456", "2026-02-03 10:11:12", "2026-02-03T10:11:12Z",
             "2026-02-03T10:11:12+05:30", "2026-02-03", "not-a-time", "10:11:12", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 2, 3, 10, 11, 12, 123456), dt.datetime(2026, 2, 3, 10, 11, 12),
                   dt.datetime(2026, 2, 3, 10, 11, 12), dt.datetime(2026, 2, 3, 4, 41, 12),
                   dt.datetime(2026, 2, 3), None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2026, 2, 3, 10, 11, 12, 120000),), (dt.datetime(2026, 2, 3),)], "ts timestamp")
    assert [r[0] for r in ts.select(format_event_time(F.col("ts"))).collect()] == [
        "2026-02-03T10:11:12.12", "2026-02-03T00:00:00"]


def test_day_name_is_padded(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 3),)], "ts timestamp")
    assert [r[0] for r in df.select(day_name_padded(F.col("ts"))).collect()] == ["Monday   ", "Wednesday"]
