"""Flow codes, client sales, the rule-based forecast and the scores on small
hand-made series with known answers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from stockpulse.operators import forecast
from stockpulse.operators.series import client_monthly_sales, monthly_totals

# Made-up sales of two products in one branch; "walk-in" is no registered client.
LAMP = [("2023-08-12", 3, "KLM0007"), ("2023-07-20", 5, "walk-in"), ("2023-07-02", 2, "KLM0008"), ("2023-06-15", 7, "KLM0007"),
        ("2023-06-15", 1, "walk-in"), ("2023-05-09", 6, "walk-in"), ("2023-04-30", 40, "walk-in")]
DESK = [("2023-08-05", 2, "KLM0009"), ("2023-07-11", 9, "walk-in"), ("2023-06-21", 12, "KLM0008"), ("2023-05-02", 15, "walk-in")]


def rows(spark):
    data = [("B1", name, dt.date.fromisoformat(d), q, c) for name, sales in (("lamp", LAMP), ("desk", DESK)) for d, q, c in sales]
    return spark.createDataFrame(data, "branch string, product_id string, date date, quantity int, client_id string")


def clients(spark):
    return spark.createDataFrame([(f"KLM000{i}", None) for i in (7, 8, 9)], "client_id string, city string")


def test_monthly_totals(spark):
    got = {(r.product_id, r.month): r.units for r in monthly_totals(rows(spark)).collect()}
    assert [got[("lamp", m)] for m in range(4, 9)] == [40, 6, 8, 7, 3]
    assert [got[("desk", m)] for m in range(5, 9)] == [15, 12, 9, 2]


def test_flow_codes_and_remaining_days(spark):
    got = {r.product_id: r for r in forecast.flow_index(rows(spark)).collect()}
    # 8.4 times the units of August stand for its end: 25 and 16.
    assert got["lamp"].estimate == 25 and got["lamp"].flow_code == "SBS" and got["lamp"].remaining_days == 19
    assert got["desk"].estimate == 16 and got["desk"].flow_code == "BBS" and got["desk"].remaining_days == 26


def test_client_sales(spark):
    got = {(r.product_id, r.month): r.client_units for r in client_monthly_sales(rows(spark), clients(spark)).collect()}
    assert [got[("lamp", m)] for m in (6, 7, 8)] == [7, 2, 3]
    assert [got[("desk", m)] for m in (6, 8)] == [12, 2]


def test_predictions(spark):
    got = {r.product_id: r for r in forecast.heuristic_forecast(rows(spark), clients(spark)).collect()}
    # Mid-month: between July and the estimate, for 19 of 30 days.
    assert got["lamp"].index_sum == 16 and got["lamp"].prediction == 10
    # Early in the month: the estimate, for 26 of 30 days.
    assert got["desk"].index_sum == 16 and got["desk"].prediction == 13


def test_zero_case(spark):
    data = [("B1", "p", dt.date(2023, 4, 3), 0, "walk-in"), ("B1", "p", dt.date(2023, 8, 5), 0, "walk-in")]
    df = spark.createDataFrame(data, "branch string, product_id string, date date, quantity int, client_id string")
    assert forecast.heuristic_forecast(df, clients(spark)).collect()[0].prediction == 0


def test_scores(spark):
    p = [0, 1, 2, 3, 4, 6, 6, 6, 6, 8]
    y = [21, 23, 4, 5, 17, 5, 5, 3, 5, 7]
    df = spark.createDataFrame([("s", i, float(a), float(b)) for i, (a, b) in enumerate(zip(p, y))],
                               "k string, t int, p double, y double")
    r = forecast.score(df, ["k"], "t").collect()[0]
    assert math.isclose(r.mae, 6.7) and math.isclose(r.mfe, -5.3)
    assert math.isclose(r.rmse, math.sqrt(111.5)) and math.isclose(r.da, 5 / 9)
    assert r.n == 10


def test_single_pair_has_no_direction(spark):
    df = spark.createDataFrame([("s", 0, 1.0, 2.0)], "k string, t int, p double, y double")
    assert forecast.score(df, ["k"], "t").collect()[0].da is None
