import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from emporium.functions.calendar import date_key, day_name, elapsed_days, iso_weekday, month_name
from emporium.functions.exact import exact_avg, exact_ratio, money, ratio_or_zero
from emporium.functions.keys import compact_ids, smallest_id, surrogate_key, text_ids
from emporium.functions.parsing import lenient_number, lenient_timestamp, whole_number
from emporium.functions.text import clean_text, null_missing, strip, title_case


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_removes_unicode_whitespace(spark):
    vals = ["  a\t", "\xa0b\xa0", "\r\n c 　", "   ", "d e", None]
    got = [r[0] for r in one_col(spark, vals).select(strip(F.col("v"))).collect()]
    assert got == ["a", "b", "c", "", "d e", None]


def test_missing_tokens_become_null_before_stripping(spark):
    vals = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", " NA ", "na", "x"]
    got = [r[0] for r in one_col(spark, vals).select(clean_text(F.col("v"))).collect()]
    assert got == [None] * 9 + ["NA", "na", "x"]
    assert one_col(spark, [" "]).select(null_missing(F.col("v"))).first()[0] == " "


def test_title_case_starts_words_after_any_separator(spark):
    vals = ["mogi-guacu", "santa barbara d'oeste", "SÃO paulo/sp", "rio de JANEIRO", "2b or not", None, ""]
    got = [r[0] for r in one_col(spark, vals).select(title_case(F.col("v"))).collect()]
    assert got == ["Mogi-Guacu", "Santa Barbara D'Oeste", "São Paulo/Sp", "Rio De Janeiro", "2b Or Not", None, ""]


def test_lenient_timestamp(spark):
    vals = ["2018-02-30 00:00:00", "2018-01-02", "0000-00-00 00:00:00", "31/12/2017 08:00",
            "2018", "2018-1-2", "2018-01-02 24:00:00", "2017-10-15 00:30:00", "2018-01-02 10:15", None]
    got = [r[0] for r in one_col(spark, vals).select(lenient_timestamp(F.col("v"))).collect()]
    assert got == [None, dt.datetime(2018, 1, 2), None, None, None, None, None,
                   dt.datetime(2017, 10, 15, 0, 30), None, None]


def test_lenient_number(spark):
    vals = ["129.90", "-0.01", "7", "+5", "12,50", "R$ 59.90", "abc", "-", "1e5", ".5", "NaN", "1.0"]
    got = [r[0] for r in one_col(spark, vals).select(lenient_number(F.col("v"))).collect()]
    assert got == [129.9, -0.01, 7.0, 5.0, None, None, None, None, None, None, None, 1.0]


def test_whole_number_keeps_value_not_text(spark):
    got = [r[0] for r in one_col(spark, ["01037", "1037", "12a", "-5", None]).select(whole_number(F.col("v"))).collect()]
    assert got == [1037, 1037, None, None, None]


def test_elapsed_days_truncate_toward_zero(spark):
    rows = [(dt.datetime(2017, 1, 1, 23), dt.datetime(2017, 1, 3, 1)),
            (dt.datetime(2017, 1, 3, 0), dt.datetime(2017, 1, 1, 12)),
            (dt.datetime(2017, 1, 1, 10), dt.datetime(2017, 1, 1, 0)),
            (dt.datetime(2017, 1, 1), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_days(F.col("a"), F.col("b"))).collect()] == [1, -1, 0, None]


def test_elapsed_days_ignore_session_time_zone(spark):
    rows = [(dt.datetime(2017, 10, 14, 0, 30), dt.datetime(2017, 10, 15, 0, 15)),
            (dt.datetime(2017, 10, 15, 0, 30), dt.datetime(2017, 10, 16, 0, 45))]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Sao_Paulo", "UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
            assert [r[0] for r in df.select(elapsed_days(F.col("a"), F.col("b"))).collect()] == [0, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_attributes(spark):
    df = one_col(spark, [dt.date(2016, 1, 1), dt.date(2017, 1, 1), dt.date(2018, 12, 31)], "date")
    got = df.select(date_key(F.col("v")), F.weekofyear("v"), iso_weekday(F.col("v")),
                    month_name(F.col("v")), day_name(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [
        (20160101, 53, 5, "January  ", "Friday   "),
        (20170101, 52, 7, "January  ", "Sunday   "),
        (20181231, 1, 1, "December ", "Monday   "),
    ]


def test_surrogate_key_is_md5_of_dash_joined_text(spark):
    df = spark.createDataFrame([("o1", 1), (None, 2)], "a string, b long")
    got = [r[0] for r in df.select(surrogate_key(F.col("a"), F.col("b"))).collect()]
    assert got[0] == "d6deb0c4ae1b1259b4e11dd05bf8d397"
    assert got[1] is not None and got[1] != got[0]


def test_compact_ids_keep_texts_apart_and_in_order(spark):
    digits = "0123456789abcdef" * 2
    vals = [digits, digits.upper(), digits + "\n", digits[:31] + "\n", digits[:16], "f" * 32, "", " ", "é", "\0" * 17, "g", None]
    ids = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "n long, v_id string")
    compact = compact_ids(ids)
    assert [r.v_id for r in text_ids(compact).orderBy("n").collect()] == vals
    assert compact.select("v_id").distinct().count() == len(vals)
    assert {r[0] for r in compact.where(F.col("v_id").isNotNull() & F.col("n").isin(0, 5)).select(F.length("v_id")).collect()} == {16}
    for some in (vals, vals[:1] + vals[5:6], vals[5:6] + vals[10:], vals[1:2] + vals[5:6], vals[-1:]):
        rows = spark.createDataFrame([(v,) for v in some], "v_id string")
        first = text_ids(compact_ids(rows).agg(smallest_id(compact_ids(rows), "v_id").alias("v_id"))).first()[0]
        assert first == rows.agg(smallest_id(rows, "v_id")).first()[0] == min((v for v in some if v is not None), default=None)


def _round_half_away(fr: Fraction, scale: int) -> Decimal:
    q = abs(fr) * 10**scale
    i = q.numerator // q.denominator
    if (q - i) * 2 >= 1:
        i += 1
    return Decimal(i if fr >= 0 else -i).scaleb(-scale)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12),
                          st.integers(-10**6, 10**6).filter(lambda d: d != 0)), min_size=1, max_size=40))
def test_exact_ratio_rounds_once_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame([(Decimal(n).scaleb(-2), d) for n, d in pairs], "n decimal(20,2), d long")
    got = df.select(*[exact_ratio(F.col("n"), F.col("d"), 30, s).alias(f"s{s}") for s in (0, 2, 6)]).collect()
    for (n, d), row in zip(pairs, got):
        fr = Fraction(n, 100) / d
        assert [row["s0"], row["s2"], row["s6"]] == [_round_half_away(fr, s) for s in (0, 2, 6)]


def test_exact_avg_does_not_round_twice(spark):
    rows = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "v decimal(10,2)")
    assert df.agg(exact_avg(F.col("v"), 10, 2)).first()[0] == Decimal("0.00")
    df2 = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),), (None,)], "v decimal(10,2)")
    assert df2.agg(exact_avg(F.col("v"), 10, 2)).first()[0] == Decimal("1.01")
    empty = spark.createDataFrame([(None,)], "v decimal(10,2)")
    assert empty.agg(exact_avg(F.col("v"), 10, 2)).first()[0] is None


def test_ratio_or_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"), 3), (Decimal("5.00"), 0), (None, 2)], "n decimal(20,2), d long")
    got = [r[0] for r in df.select(ratio_or_zero(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.333333"), Decimal("0E-6"), None]


def test_money_rounds_half_away_and_fails_on_overflow(spark):
    df = one_col(spark, [1.005, -1.005, 129.9, None], "double")
    assert [r[0] for r in df.select(money(F.col("v"))).collect()] == [
        Decimal("1.01"), Decimal("-1.01"), Decimal("129.90"), None]
    with pytest.raises(Exception):
        one_col(spark, [123456789.0], "double").select(money(F.col("v"))).collect()
