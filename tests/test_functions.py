import datetime as dt

from pyspark.sql import functions as F

from millrace.functions.text import replace_invalid_utf8, snake_case, snake_case_columns
from millrace.functions.timefns import days_between, local_date, weekday_name
from millrace.operators import rentals as rt


def test_invalid_utf8_becomes_caret(spark):
    # Made-up byte strings for the test: 0xFF and a lone continuation byte are not UTF-8.
    df = spark.createDataFrame([("61FF62",), ("C3A9",), ("80",)], "h string") \
        .select(F.unhex("h").cast("string").alias("s"))
    got = [r[0] for r in df.select(replace_invalid_utf8(F.col("s"))).collect()]
    assert got == ["a^b", "é", "^"]


def test_snake_case():
    assert snake_case("TotalAccounts") == "total_accounts"
    assert snake_case("totalClosedAccounts") == "total_closed_accounts"
    assert snake_case("DVDId") == "d_v_d_id"


def test_snake_case_columns(spark):
    df = spark.createDataFrame([(1, 2)], "MemberId int, DVDId int")
    assert snake_case_columns(df).columns == ["member_id", "d_v_d_id"]


def test_local_date_across_clock_changes(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2024, 3, 10, 7, 59),), (t(2024, 3, 10, 8, 0),), (t(2024, 11, 3, 7, 30),)],
                               "ts timestamp_ntz")
    got = [(str(r.d), r.w) for r in df.select(local_date(F.col("ts"), "America/Los_Angeles").alias("d"))
           .select("d", weekday_name(F.col("d")).alias("w")).collect()]
    # 07:59 UTC on 10 March is 23:59 on the 9th in Los Angeles (UTC-8 until 10:00 UTC that day);
    # 07:30 UTC on 3 November is 00:30 local, still UTC-7 until 09:00 UTC.
    assert got == [("2024-03-09", "Saturday"), ("2024-03-10", "Sunday"), ("2024-11-03", "Sunday")]


def test_days_between_keeps_fractions(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2024, 1, 1), t(2024, 1, 2, 12))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(days_between(F.col("b"), F.col("a"))).first()[0] == 1.5


def _rental(spark, rows):
    return spark.createDataFrame(rows, "rental_id bigint, member_id bigint, dvd_id bigint, request_date timestamp_ntz, "
                                       "shipped_date timestamp_ntz, returned_date timestamp_ntz")


def test_compat_and_corrected_returns_and_losses(spark):
    t = dt.datetime(2024, 12, 1)
    rental = _rental(spark, [(1, 7, 50, t, t, t), (2, 7, 50, t, t, None), (3, 8, 60, t, t, None)])
    actions = spark.createDataFrame([(10, 7, 50, 0), (11, 8, 60, 1)], "action_id bigint, member_id bigint, dvd_id bigint, action int")
    dvd = spark.createDataFrame([(50, "A", 0, 1, 0, None), (60, "B", 1, 1, 0, None)],
                                "dvd_id bigint, title string, on_hand int, on_rent int, lost int, release_year int")
    v = rt.validate_rental_actions(actions, rental)
    fixed = {r.dvd_id: (r.on_hand, r.on_rent, r.lost) for r in rt.apply_inventory_deltas(dvd, v).collect()}
    compat = {r.dvd_id: (r.on_hand, r.on_rent, r.lost) for r in rt.apply_inventory_deltas(dvd, v, compat=True).collect()}
    assert fixed == {50: (1, 0, 0), 60: (1, 0, 1)}
    assert compat == {50: (1, 1, 0), 60: (1, 1, 1)}
    closed = rt.apply_closures(rental, rt.rental_closures(v, rental, "2024-12-31 12:00:00"))
    got = {r.rental_id: r.returned_date for r in closed.collect()}
    assert got[1] == t and got[2] == dt.datetime(2024, 12, 31, 12) and got[3] == dt.datetime(2024, 12, 31, 12)
    old = {r.rental_id: r.returned_date for r in rt.apply_returns_compat(rental, v, "2024-12-31 12:00:00").collect()}
    # The legacy rules restamp the earlier return too and leaves the lost disc's rental open.
    assert old == {1: dt.datetime(2024, 12, 31, 12), 2: dt.datetime(2024, 12, 31, 12), 3: None}
