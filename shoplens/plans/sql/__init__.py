"""DuckDB SQL that states what some jobs return, used by the tests as an independent check.

Each ``<name>.sql`` file is one SELECT over the raw tables, registered as
views under their table names.  Shared steps are CTE files (``cte_*.sql``)
that :func:`duckdb_statement` prepends, so every statement runs on its own.
"""

from __future__ import annotations

from importlib import resources

# Query name -> CTE files it builds on, in order.
_DEPENDS = {
    "click_decode": ("cte_click_parts",),
    "click_rejects": ("cte_click_parts",),
    "visit_flags": ("cte_click_parts", "cte_clicks", "cte_flags_plain"),
    "visit_flags_with_history": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded"),
    "channel_pv_uv": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded", "cte_grains"),
    "channel_freshness": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded", "cte_grains"),
    "channel_area": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded", "cte_grains"),
    "channel_network": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded", "cte_grains"),
    "channel_browser": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded"),
    "channel_report_custom": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded", "cte_grains"),
    "channel_dwell_time": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded", "cte_grains"),
    "channel_retention": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded"),
    "visitor_sessions": ("cte_click_parts", "cte_clicks"),
    "channel_visits": ("cte_click_parts", "cte_clicks"),
    "click_enrich": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded"),
    "visit_history_update": ("cte_click_parts", "cte_clicks", "cte_last_visits"),
    "keyed_put_cell": ("cte_click_parts", "cte_clicks", "cte_last_visits"),
    "counter_merge": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded", "cte_grains"),
    "report_keyed_export": ("cte_click_parts", "cte_clicks", "cte_stored_visits", "cte_flags_seeded", "cte_grains"),
    "order_report_job": ("cte_order_rows_replica", "cte_orders"),
    "channel_window_visits": ("cte_click_parts", "cte_clicks"),
    "visit_last_seen": ("cte_click_parts", "cte_clicks"),
    "hot_channels_top_k": ("cte_click_parts", "cte_clicks"),
    "order_decode": ("cte_order_rows_replica", "cte_orders"),
    "order_rejects": ("cte_order_rows_replica", "cte_orders"),
    "order_enrich": ("cte_order_rows_replica", "cte_orders"),
    "merchant_revenue": ("cte_order_rows_replica", "cte_orders"),
    "payment_revenue": ("cte_order_rows_replica", "cte_orders"),
    "order_range_scan": (),
    "keyed_range_scan": (),
    "keyed_get_cell": ("cte_click_parts", "cte_clicks", "cte_visitor_keys"),
    "keyed_get_cells": ("cte_click_parts", "cte_clicks", "cte_visitor_keys"),
    "keyed_delete_rows": ("cte_click_parts", "cte_clicks"),
    "ad_decode": ("cte_ad_parts",),
    "ad_rejects": ("cte_ad_parts",),
    "ad_enrich": ("cte_ad_parts",),
    "ad_campaign_daily": ("cte_ad_parts",),
    "campaign_revenue_job": ("cte_ad_parts", "cte_order_rows_replica", "cte_orders"),
    "replica_row_history": ("cte_change_parts",),
    "change_decode": ("cte_change_parts",),
    "change_rejects": ("cte_change_parts",),
    "change_route": ("cte_change_parts",),
    "change_mutations": ("cte_change_parts",),
    "replica_snapshot": ("cte_change_parts",),
    "replica_sync_job": ("cte_change_parts",),
    "cdc_order_revenue": ("cte_change_parts", "cte_order_rows_cdc", "cte_orders"),
    "binlog_filter": (),
    "binlog_row_images": (),
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def names() -> tuple[str, ...]:
    return tuple(_DEPENDS)


def duckdb_statement(name: str) -> str:
    """The full DuckDB statement for ``name``: its CTEs followed by its SELECT."""
    ctes = [_read(c) for c in _DEPENDS.get(name, ())]
    body = _read(name)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + body
