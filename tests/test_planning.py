"""Periods without stock."""

import datetime as dt

from stockpulse.operators import planning


def day(n):
    return dt.date(2025, 1, n)


def test_stockouts_are_gaps_between_numbered_captures(spark):
    stock = spark.createDataFrame(
        [("north", "lamp", day(2), 4), ("north", "lamp", day(2), 1), ("north", "lamp", day(5), -1), ("north", "lamp", day(9), 2),
         ("south", "lamp", day(1), 3), ("south", "lamp", day(2), 3), ("west", "lamp", day(5), 0), (None, "lamp", day(9), 1)],
        "branch string, product_id string, date date, stock bigint")
    captures = spark.createDataFrame([("lamp", day(n)) for n in (1, 2, 4, 5, 9, 12)] + [("desk", day(3))], "product_id string, date date")
    found = planning.stockout_periods(stock, captures)
    assert found.columns == ["branch", "product_id", "first_date", "last_date", "captures", "stock_before", "restocked_on"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("north", "lamp", day(4), day(5), 2, 5, day(9)), ("north", "lamp", day(12), day(12), 1, 2, None),
        ("south", "lamp", day(4), day(12), 4, 3, None), (None, "lamp", day(12), day(12), 1, 1, None)], key=str)


def test_a_branch_gets_no_row_for_each_capture_it_missed(spark):
    stock = spark.createDataFrame([(f"b{n}", "lamp", day(1), 1) for n in range(40)], "branch string, product_id string, date date, stock bigint")
    captures = spark.createDataFrame([("lamp", day(n)) for n in range(1, 29)], "product_id string, date date")
    found = planning.stockout_periods(stock, captures)
    assert [r.captures for r in found.collect()] == [27] * 40
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 1 and "date#" in joins[0]
