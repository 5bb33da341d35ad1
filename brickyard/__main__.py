"""Command-line runner: ``python -m brickyard <job> <data_dir> [--out FOLDER] [--show N]``.

Runs one job over a folder of tables and either writes its result as Parquet to ``--out``
or prints the first rows.  ``python -m brickyard --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from brickyard.plans import (catalog, customers, exports, intake, order_events, order_views,
                             profiles, quality, refresh, revenue, sales, staff, streams)
from brickyard.session import build_session

JOBS = {
    "browse_catalog": catalog.browse_catalog,
    "list_categories": catalog.list_categories,
    "inventory_listing": catalog.inventory_listing,
    "low_stock_report": catalog.low_stock_report,
    "maintain_catalog": catalog.maintain_catalog,
    "customer_report": customers.customer_report,
    "customer_summary": customers.customer_summary,
    "customer_profiles": customers.customer_profiles,
    "normalize_phones": customers.normalize_phones,
    "phone_duplicate_customers": customers.phone_duplicate_customers,
    "customer_reorder_gaps": customers.customer_reorder_gaps,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "merge_duplicate_customers": customers.merge_duplicate_customers,
    "erase_inactive_customers": customers.erase_inactive_customers,
    "bought_together": sales.bought_together,
    "material_sales": sales.material_sales,
    "restock_plan": sales.restock_plan,
    "underpriced_sales": sales.underpriced_sales,
    "return_cancelled_stock": order_events.return_cancelled_stock,
    "refresh_shop_tables": refresh.refresh_shop_tables,
    "daily_revenue": revenue.daily_revenue,
    "admin_dashboard": revenue.admin_dashboard,
    "track_orders": order_views.track_orders,
    "order_board": order_views.order_board,
    "plan_delivery_rounds": order_views.plan_delivery_rounds,
    "order_lines_flat": order_views.order_lines_flat,
    "pack_order_items": order_views.pack_order_items,
    "unpack_items": order_views.unpack_items,
    "order_total_mismatches": order_views.order_total_mismatches,
    "order_labels": order_views.order_labels,
    "line_amounts": order_views.line_amounts,
    "place_orders": intake.place_orders,
    "allocate_stock": intake.allocate_stock,
    "stock_shortfall": intake.stock_shortfall,
    "intake_outcomes_daily": intake.intake_outcomes_daily,
    "material_demand_daily": intake.material_demand_daily,
    "decode_order_requests": intake.decode_order_requests,
    "request_totals": intake.request_totals,
    "upsert_customers": intake.upsert_customers,
    "append_orders": intake.append_orders,
    "append_order_items": intake.append_order_items,
    "apply_order_events": order_events.apply_order_events,
    "order_status_timeline": order_events.order_status_timeline,
    "parse_callbacks": order_events.parse_callbacks,
    "callback_outcomes_daily": order_events.callback_outcomes_daily,
    "update_profiles": profiles.update_profiles,
    "profile_edit_rejects": profiles.profile_edit_rejects,
    "profile_order_cascade": profiles.profile_order_cascade,
    "maintain_staff": staff.maintain_staff,
    "staff_queue": staff.staff_queue,
    "constraint_violations": quality.constraint_violations,
    "duplicate_keys": quality.duplicate_keys,
    "find_orphans": quality.find_orphans,
    "contact_email_check": quality.contact_email_check,
    "data_quality_report": quality.data_quality_report,
    "export_orders_json": exports.export_orders_json,
    "stream_order_intake": streams.stream_order_intake,
    "stream_order_state": streams.stream_order_state,
    "stream_daily_revenue": streams.stream_daily_revenue,
    "stream_catalog_changes": streams.stream_catalog_changes,
    "stream_low_stock_alerts": streams.stream_low_stock_alerts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="brickyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet file per table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = build_session(f"brickyard-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
