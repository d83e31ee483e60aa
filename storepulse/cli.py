"""Command line: run one job over a data folder and show or write its result.

    python -m storepulse dau_hourly_comparison /data/shop --param date=2025-03-05
    python -m storepulse sale_details /data/shop --out /tables/sale_details
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import alerts, changes, collector, dau, logs, orders, reports, requests, sales, search, users

JOBS: dict[str, Callable[..., DataFrame]] = {
    f.__name__: f
    for f in [
        logs.parse_log_messages, logs.archive_log_messages,
        dau.daily_active_devices, dau.dau_total, dau.dau_hourly, dau.dau_hourly_comparison, dau.new_devices_by_day,
        dau.approx_daily_devices, dau.incremental_new_devices, dau.dau_late_backfill,
        changes.capture_order_changes, orders.order_table_load, orders.parse_order_lines, orders.gmv_total,
        orders.gmv_hourly, orders.gmv_hourly_comparison, users.user_dimension, users.user_dimension_as_of,
        users.user_ages, reports.daily_totals, reports.daily_report_backfill, reports.hourly_report_backfill,
        reports.hourly_series_maps, reports.reject_summary, alerts.device_coupon_windows, alerts.abuse_windows,
        alerts.coupon_abuse_alerts, alerts.alert_device_profile, sales.order_detail_interval_join,
        sales.order_line_reconciliation, sales.sale_details, sales.top_products_daily, search.tokenize_sku_names,
        search.keyword_match_all, search.keyword_match_any, search.rank_by_relevance, search.sale_search_page,
        search.sale_search_stats, search.sale_facets, search.sale_search_summary, search.search_all_collections,
        requests.validate_dashboard_requests, requests.answer_total_requests, requests.answer_hourly_requests,
        requests.answer_search_requests, requests.answer_search_pages, collector.collect_app_logs,
    ]
}


def _params(pairs: list[str]) -> dict[str, object]:
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv: list[str] | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="storepulse", description="Run one storepulse job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per input table")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"storepulse-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **_params(args.param))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return result
