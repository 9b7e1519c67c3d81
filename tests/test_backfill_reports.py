"""Backfill reports against their DuckDB statements, on the smallest tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from obsflow.plans import reports

from .conftest import as_rows, duck_for

CASES = [
    ("city_day_grid", reports.city_day_grid, reports.CITY_DAY_GRID_SQL),
    ("lookback_dates", reports.lookback_dates, reports.LOOKBACK_DATES_SQL),
    ("fetch_plan", reports.fetch_plan, reports.FETCH_PLAN_SQL),
    ("cursor_filter", reports.cursor_filter, reports.CURSOR_FILTER_SQL),
    ("plan_order", reports.plan_order, reports.PLAN_ORDER_SQL),
    ("request_url", reports.request_url, reports.REQUEST_URL_SQL),
    ("cursor_load", reports.cursor_load, reports.CURSOR_LOAD_SQL),
    ("cursor_date_text", reports.cursor_date_text, reports.CURSOR_DATE_TEXT_SQL),
    ("cursor_lookup", reports.cursor_lookup, reports.CURSOR_LOOKUP_SQL),
    ("cursor_audit", reports.cursor_audit, reports.CURSOR_AUDIT_SQL),
    ("fetch_success_filter", reports.fetch_success_filter, reports.FETCH_SUCCESS_FILTER_SQL),
    ("forecast_guard", reports.forecast_guard, reports.FORECAST_GUARD_SQL),
    ("response_flatten", reports.response_flatten, reports.RESPONSE_FLATTEN_SQL),
    ("response_date_check", reports.response_date_check, reports.RESPONSE_DATE_CHECK_SQL),
    ("fetch_attempts", reports.fetch_attempts, reports.FETCH_ATTEMPTS_SQL),
    ("history_fetch", reports.history_fetch, reports.HISTORY_FETCH_SQL),
    ("fetch_failures", reports.fetch_failures, reports.FETCH_FAILURES_SQL),
    ("cursor_advance", reports.cursor_advance, reports.CURSOR_ADVANCE_SQL),
    ("cursor_save", reports.cursor_save, reports.CURSOR_SAVE_SQL),
    ("incremental_backfill", reports.incremental_backfill, reports.INCREMENTAL_BACKFILL_SQL),
    ("backfill_rerun_plan", reports.backfill_rerun_plan, reports.BACKFILL_RERUN_PLAN_SQL),
    ("backfill_catchup", reports.backfill_catchup, reports.BACKFILL_CATCHUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, data_root, scale, name, job, sql):
    folder = os.path.join(data_root, scale)
    df = job(spark, folder)
    expected = duck_for(folder).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    assert as_rows(df.collect()) == as_rows(expected.fetchall())


def test_plan_and_covered_days_partition_the_grid(spark, data_root):
    folder = os.path.join(data_root, "odd")
    grid = reports.city_day_grid(spark, folder)
    plan = reports.fetch_plan(spark, folder)
    covered = reports.cursor_filter(spark, folder).select("city", "date", "days_back")
    assert plan.intersect(covered).count() == 0
    assert grid.exceptAll(plan.unionByName(covered)).count() == 0
    assert plan.unionByName(covered).exceptAll(grid).count() == 0


def test_rerun_plans_nothing_for_advanced_cities(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rerun = reports.backfill_rerun_plan(spark, folder)
    advanced = reports.cursor_advance(spark, folder)
    assert rerun.join(advanced, "city", "left_semi").count() == 0


def test_published_messages_decode_to_the_published_records(spark, data_root):
    from pyspark.sql import functions as F

    from obsflow import schema
    from obsflow.functions.messages import decode_value

    folder = os.path.join(data_root, "odd")
    messages = reports.message_publish(spark, folder)
    decoded = messages.select(F.col("key"), decode_value(F.col("value").cast("binary")).alias("r"))
    assert decoded.where(F.col("key") != F.col("r.city")).count() == 0
    records = reports.incremental_backfill(spark, folder).select(*schema.OBSERVATION_COLUMNS)
    got = decoded.select("r.*")
    assert got.count() == records.count() > 0
    assert got.exceptAll(records).count() == 0 and records.exceptAll(got).count() == 0
