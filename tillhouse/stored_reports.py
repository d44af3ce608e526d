"""Reports and audits that run on a stored warehouse without rereading the source extracts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.audits import consistency, runs
from tillhouse.learning import baskets, recommendations, segments
from tillhouse.model.entities import CUSTOMER, DIMENSIONS, ITEM, SALES, STORE
from tillhouse.operators.timelines import timeline_faults
from tillhouse.reports import customers, estimates, history, sales
from tillhouse.sources.warehouse import Warehouse


def stored_reports(
    warehouse: Warehouse, top_n: int = 10
) -> dict[str, Callable[[], DataFrame]]:
    """Return report functions by name, bound to the current table snapshots. `top_n` limits each ranking."""
    fact = warehouse.gold(SALES).read()
    sale_lines = warehouse.silver(SALES).read()
    run_log = warehouse.run_log().read()
    silver_dims = {entity: warehouse.silver(entity).read() for entity in DIMENSIONS}
    customer_versions = warehouse.gold(CUSTOMER).read()
    store_versions = warehouse.gold(STORE).read()
    # Sales of deleted items remain in the fact table, and only silver retains their category.
    items = silver_dims[ITEM]
    return {
        "sales_calendar_rollup": partial(sales.calendar_rollup, fact, items),
        "store_daily_sales_trend": partial(sales.daily_trend, fact),
        "store_hourly_traffic": partial(sales.hourly_traffic, fact),
        "top_items_per_category": partial(sales.best_sellers, fact, items, top_n),
        "approx_active_customers": partial(estimates.active_customers, fact),
        "approx_ticket_value_quantiles": partial(
            estimates.ticket_value_quantiles, fact
        ),
        "customer_value_summary": partial(
            customers.customer_values, fact, silver_dims[CUSTOMER]
        ),
        "signup_cohort_retention": partial(
            customers.cohort_retention, fact, silver_dims[CUSTOMER]
        ),
        "sales_at_customer_version": partial(
            history.with_customer_version, fact, customer_versions
        ),
        "state_sales_then_and_now": partial(
            history.restate_by_state, fact, store_versions
        ),
        "frequent_item_sets": partial(baskets.bought_together, fact),
        "item_recommendations": partial(recommendations.recommend, fact, items, top_n),
        "customer_segments": lambda: segments.segment_customers(
            segments.compute_rfm(fact)
        ),
        "customer_timelines": partial(timeline_faults, customer_versions, CUSTOMER.key),
        "store_timelines": partial(timeline_faults, store_versions, STORE.key),
        "orphan_sales": partial(consistency.missing_parents, sale_lines, silver_dims),
        "refresh_reload_drift": partial(
            consistency.reload_drift, sale_lines, silver_dims
        ),
        "task_health_daily": partial(runs.daily_health, run_log),
        "refresh_cycle_latency": partial(runs.cycle_latency, run_log),
        "skipped_run_root_causes": partial(runs.skip_causes, run_log),
    }
