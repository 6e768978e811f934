"""Invoice lines -> clean sales in local currency.

Rules, in order: the invoice date text must read in one of the documented
layouts (others are quarantined); the line must fall in the date range and
have a positive price; its product must be in the catalog; prices and costs
are converted with the day's rate; quantity, price and cost must be positive;
then one line is kept per (folio, product_id, date, client_id), the first
captured (ties: smallest quantity, total, storage).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date, invoice_time
from stockpulse.operators.joins import sized_broadcast
from stockpulse.schemas import SALES_COLUMNS, SALES_KEY

MISSING_DATE = "missing_date"
BAD_DATE = "bad_date"


def positive(col: str) -> F.Column:
    """``col > 0`` where null and NaN fail (NaN > 0 holds in Spark)."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def fecha_prefix_range(date_from: dt.date, date_to: dt.date) -> F.Column:
    """Text bounds on ``fecha`` that every readable date in the range meets.

    All readable layouts start with ``YYYY-MM-DD``, so this plain string range
    is implied by the date range; Parquet can skip row groups with it.
    """
    upper = (date_to + dt.timedelta(days=1)).isoformat()
    return (F.col("fecha") >= F.lit(date_from.isoformat())) & (F.col("fecha") < F.lit(upper))


def with_invoice_time(lines: DataFrame) -> DataFrame:
    return lines.withColumn("event_ts", invoice_time("fecha"))


def quarantine_invoices(lines: DataFrame) -> DataFrame:
    """Invoice lines whose date text cannot be read, with the reason."""
    reason = F.when(F.col("fecha").isNull() | (F.col("fecha") == ""), MISSING_DATE).otherwise(BAD_DATE)
    return (with_invoice_time(lines).where(F.col("event_ts").isNull())
            .withColumn("reason", reason).drop("event_ts"))


def convert(amount: str, coin: str, rate: str = "exchange_rate") -> F.Column:
    """Amount in local currency: coin 0 = local, 1 = USD (times the rate)."""
    return F.col(amount) * (F.lit(1) - F.col(coin) + F.col(rate) * F.col(coin))


def normalise_lines(lines: DataFrame, products: DataFrame, rates: DataFrame,
                    date_from, date_to) -> DataFrame:
    """Readable, in-range, priced lines of catalog products in local currency,
    before the one-row-per-key rule.  Keeps ``captured_at``."""
    date_from, date_to = as_date(date_from), as_date(date_to)
    # For a readable text the prefix range is exactly the date range, so the
    # (costly) parsed value is only tested for null, not compared again.
    parsed = (lines.where(fecha_prefix_range(date_from, date_to) & positive("precio"))
              .withColumn("event_ts", invoice_time("fecha"))
              .where(F.col("event_ts").isNotNull())
              .withColumn("date", F.to_date("event_ts")))
    return normalise_parsed(parsed, products, rates)


def normalise_parsed(parsed: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency conversion and value filters of lines that carry ``date``."""
    catalog = sized_broadcast(products.select(
        F.col("product_id").alias("articulo"), "description", F.col("cost").alias("_unit_cost"),
        "buy_coin", "sell_coin"))
    # The rate calendar has one row per day between two dates: bounded by construction.
    day_rates = F.broadcast(rates.select("date", "exchange_rate"))
    joined = parsed.join(catalog, "articulo", "inner").join(day_rates, "date", "inner")
    converted = joined.select(
        F.col("articulo").alias("product_id"),
        "description",
        F.col("cantidad").try_cast("int").alias("quantity"),
        "date",
        convert("total", "sell_coin").alias("total"),
        convert("precio", "sell_coin").alias("price"),
        convert("_unit_cost", "buy_coin").alias("cost"),
        F.col("cliente").alias("client_id"),
        F.col("factura").alias("folio"),
        F.col("almacen").alias("sale_storage_id"),
        "captured_at",
    )
    return converted.where(positive("quantity") & positive("price") & positive("cost"))


def one_row_per_key(converted: DataFrame, keep_capture: bool = False) -> DataFrame:
    """Keep the first captured line per sales key (nulls equal).

    A grouped ``min`` over a struct whose leading fields are the ordering
    keys: a hash aggregate with map-side combine, so repeated lines collapse
    before the shuffle and no key group is ever sorted as a whole.
    """
    rest = [c for c in SALES_COLUMNS if c not in SALES_KEY]
    order = ["captured_at", "quantity", "total", "sale_storage_id"]
    tail = [c for c in rest if c not in order]
    best = F.min(F.struct(*order, *tail)).alias("_best")
    kept = converted.groupBy(*SALES_KEY).agg(best)
    out = SALES_COLUMNS + (["captured_at"] if keep_capture else [])
    return kept.select(*[F.col(c) if c in SALES_KEY else F.col(f"_best.{c}").alias(c) for c in out])


def clean_sales(lines: DataFrame, products: DataFrame, rates: DataFrame, date_from, date_to) -> DataFrame:
    """Clean sales rows dated in [date_from, date_to]."""
    return one_row_per_key(normalise_lines(lines, products, rates, date_from, date_to))


def load_report(lines: DataFrame, products: DataFrame, rates: DataFrame, date_from, date_to) -> DataFrame:
    """Invoice lines per capture day and outcome: written, or the first rule that left them out.

    Of the lines that pass every rule, each sales key keeps the first captured
    one.  So the written lines of a day are the keys first seen that day, and
    the rest of its passing lines are duplicates: no line is compared with others.
    """
    date_from, date_to = as_date(date_from), as_date(date_to)
    catalog = sized_broadcast(products.select(F.col("product_id").alias("articulo"), F.col("cost").alias("_unit_cost"),
                                              "buy_coin", "sell_coin", F.lit(True).alias("_listed")))
    dated = lines.withColumn("date", F.to_date(invoice_time("fecha")))
    rows = dated.join(catalog, "articulo", "left").join(F.broadcast(rates.select("date", "exchange_rate")), "date", "left")
    rows = rows.withColumns({"quantity": F.col("cantidad").try_cast("int"), "price": convert("precio", "sell_coin"),
                             "cost": convert("_unit_cost", "buy_coin")})
    outcome = (F.when(F.col("date").isNull(), "unreadable_date")
               .when(~F.col("date").between(date_from, date_to), "outside_window")
               .when(F.col("_listed").isNull(), "unknown_product")
               .when(F.col("exchange_rate").isNull(), "no_rate")
               .when(~(positive("precio") & positive("price")), "bad_price")
               .when(~positive("quantity"), "bad_quantity")
               .when(~positive("cost"), "bad_cost")
               .otherwise("written"))
    rows = rows.select(F.to_date("captured_at").alias("load_date"), outcome.alias("outcome"), F.col("factura").alias("folio"),
                       F.col("articulo").alias("product_id"), "date", F.col("cliente").alias("client_id"))
    counts = rows.groupBy("load_date", "outcome").agg(F.count("*").alias("lines"))
    written = (rows.where("outcome = 'written'").groupBy(*SALES_KEY).agg(F.min("load_date").alias("load_date"))
               .groupBy("load_date").agg(F.count("*").alias("_written")))
    split = counts.join(F.broadcast(written), "load_date", "left")
    passed = F.col("outcome") == "written"
    kept = F.struct(F.col("outcome"), F.when(passed, F.coalesce("_written", F.lit(0))).otherwise(F.col("lines")).alias("lines"))
    twice = F.struct(F.lit("duplicate").alias("outcome"), F.when(passed, F.col("lines") - F.coalesce("_written", F.lit(0))).otherwise(0).alias("lines"))
    return split.select("load_date", F.explode(F.array(kept, twice)).alias("o")).select("load_date", "o.*").where("lines > 0")


def rates_until(closes: DataFrame, end: dt.date) -> DataFrame:
    """Daily rate before ``end`` from market days: each day has the latest known rate on or before it.

    ``closes`` has ``date`` and ``exchange_rate``; days before the first known rate have none.
    """
    known = closes.where(F.col("exchange_rate").isNotNull() & (F.col("date") < F.lit(end)))
    until = F.coalesce(F.lead("date").over(Window.orderBy("date")), F.lit(end))
    days = F.sequence("date", F.date_sub("_until", 1))
    return known.withColumn("_until", until).select(F.explode(days).alias("date"), "exchange_rate")


def earlier_sales(lines: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Clean sales of every readable date, by the rules of :func:`clean_sales`."""
    parsed = lines.where(positive("precio")).withColumn("date", F.to_date(invoice_time("fecha"))).where("date is not null")
    return one_row_per_key(normalise_parsed(parsed, products, rates))
