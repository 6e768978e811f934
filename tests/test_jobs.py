"""Jobs that write: rerunning them leaves the tables unchanged, and the
dashboard views agree with the single-job results."""

import tempfile

from stockpulse.plans import jobs, queries
from stockpulse.schemas import RAW_SCHEMAS, SALES_SCHEMA

from compare import assert_same, rows_of_spark


def warehouse(spark):
    return jobs.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))


def test_nightly_refresh_is_idempotent(spark, sf0001):
    wh = warehouse(spark)
    first = rows_of_spark(jobs.nightly_refresh(spark, sf0001, "2025-12-31", wh))
    second = rows_of_spark(jobs.nightly_refresh(spark, sf0001, "2025-12-31", wh))
    assert first == second
    expected = queries.sales_mart_build(spark, sf0001).where("date between date'2025-12-01' and date'2025-12-31'")
    assert_same(first, rows_of_spark(expected))
    assert wh.read_facts("sales", SALES_SCHEMA).count() == queries.sales_ingest(spark, sf0001).count()
    quarantined = wh.read("invoice_quarantine", queries.invoice_quarantine(spark, sf0001).schema)
    assert quarantined.count() == queries.invoice_quarantine(spark, sf0001).count()


def test_backfill_restart_has_no_duplicates(spark, sf0001):
    wh = warehouse(spark)
    jobs.sales_backfill_job(spark, sf0001, warehouse=wh)
    jobs.sales_backfill_job(spark, sf0001, warehouse=wh)
    stored = wh.read_facts("sales", SALES_SCHEMA)
    assert_same(rows_of_spark(stored), rows_of_spark(queries.sales_backfill(spark, sf0001)))


def test_rate_append_job_upserts(spark, sf0001):
    wh = warehouse(spark)
    jobs.rate_append_job(spark, sf0001, "2026-01-11", None, wh)
    jobs.rate_append_job(spark, sf0001, "2026-01-11", 17.25, wh)
    table = wh.read("rates_extracted", RAW_SCHEMAS["rates_extracted"])
    day = table.where("date = date'2026-01-11'").collect()
    assert len(day) == 1 and day[0].exchange_rate == 17.25 and day[0].fallback == ""


def test_dashboard_views_share_one_window(spark, sf0001):
    views = jobs.dashboard_views(spark, sf0001)
    try:
        assert_same(rows_of_spark(views["abc_classes"]), rows_of_spark(queries.abc_classes(spark, sf0001)))
        assert_same(rows_of_spark(views["element_card"]), rows_of_spark(queries.element_card(spark, sf0001)))
    finally:
        views["sales_window"].unpersist()


def test_series_export_is_partitioned_by_branch(spark, sf0001):
    out = tempfile.mkdtemp(prefix="export-") + "/series"
    jobs.export_series_datasets(spark, sf0001, out)
    back = spark.read.parquet(out)
    assert "branch" in back.columns
    assert back.count() == queries.series_dataset_export(spark, sf0001).count()


def copy_tables(spark, src, empty=()):
    """Copy the raw tables to a new folder, leaving the named ones without rows."""
    import os
    from stockpulse.schemas import RAW_TABLES
    from stockpulse.sources.raw import read_raw
    out = tempfile.mkdtemp(prefix="raw-copy-")
    for t in RAW_TABLES:
        df = read_raw(spark, src, t)
        (df.limit(0) if t in empty else df).coalesce(1).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


def test_refresh_stops_on_empty_input(spark, sf0001):
    import pytest
    data = copy_tables(spark, sf0001, empty=("invoice_lines",))
    with pytest.raises(jobs.EmptyInput):
        jobs.nightly_refresh(spark, data, "2025-12-31", warehouse(spark))


def test_a_repeated_backup_import_changes_nothing(spark, sf0001):
    from stockpulse.schemas import RAW_SCHEMAS
    wh = warehouse(spark)

    def stored():
        return {name: rows_of_spark(wh.read(f"raw_{name}", RAW_SCHEMAS[name]))
                for name in ("category_catalog", "product_catalog", "rates_history", "rates_extracted", "invoice_lines")}

    written = {r.target: r["count"] for r in jobs.legacy_backup_import(spark, sf0001, warehouse=wh).groupBy("target").count().collect()}
    first = stored()
    assert {name: len(rows) for name, rows in first.items()} == written
    jobs.legacy_backup_import(spark, sf0001, warehouse=wh)
    assert stored() == first


def test_refresh_uses_appended_rates_and_leaves_out_purged_documents(spark, sf0001):
    from stockpulse.schemas import PURGED_SCHEMA, RATES_CLEAN_SCHEMA
    wh = warehouse(spark)
    jobs.rate_append_job(spark, sf0001, "2025-12-31", fetched=99.5, warehouse=wh)
    jobs.purge_history_job(spark, sf0001, "2025-11-20", warehouse=wh)
    jobs.nightly_refresh(spark, sf0001, "2025-12-31", warehouse=wh)
    rate = wh.read("staging_rates", RATES_CLEAN_SCHEMA).where("date = date'2025-12-31'").first()
    assert rate.exchange_rate == 99.5
    kept = queries.existence_purge(spark, sf0001)
    purged = wh.read("purged_documents", PURGED_SCHEMA)
    assert purged.join(kept, "_id").isEmpty()
    assert purged.count() + kept.count() == queries.Raw(spark, sf0001).existence_history.count()


def test_profile_append_is_keyed_by_day(spark, sf0001):
    wh = warehouse(spark)
    jobs.append_dataset_profiles(spark, sf0001, "2025-12-31", wh)
    jobs.append_dataset_profiles(spark, sf0001, "2025-12-31", wh)
    jobs.append_dataset_profiles(spark, sf0001, "2025-11-30", wh)
    schema = queries.dataset_profile(spark, sf0001).schema
    table = wh.read("dataset_profiles", schema)
    one_day = queries.dataset_profile(spark, sf0001).count()
    assert table.where("profile_date = date'2025-12-31'").count() == one_day
    assert table.select("profile_date").distinct().count() == 2
