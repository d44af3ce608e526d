"""Receipts: nest sale lines by ticket, and serialize and parse the JSON returned to callers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json import boolean_field, integer_field, with_json_elements
from tillhouse.functions.totals import money_total
from tillhouse.model.schemas import SALE_REQUESTS, SRC_STORE_SALES
from tillhouse.plans.sale_requests import append_sales_batch
from tillhouse.sources.inputs import Inputs

TICKETS_PER_PAGE = 10_000

_ENTRY_FIELDS = {
    "customer_id": integer_field,
    "ticket_id": integer_field,
    "create_new_customer": boolean_field,
}


def nest_lines(lines: DataFrame) -> DataFrame:
    """Collect raw `lines` into one sorted array per ticket. All lines of a ticket must fit in a single row."""
    line_struct = F.expr(
        "struct(ss_item_sk AS item_id, ss_quantity AS quantity, ss_net_paid AS paid_amount)"
    )
    by_ticket = lines.filter("ss_ticket_number IS NOT NULL").groupBy(
        F.col("ss_ticket_number").alias("ticket_id")
    )
    return by_ticket.agg(
        F.min("ss_customer_sk").alias("customer_id"),
        F.count("*").alias("line_count"),
        money_total("ss_net_paid").alias("paid_total"),
        F.sort_array(F.collect_list(line_struct)).alias("ticket_lines"),
    )


def build_receipt_pages(issued: DataFrame) -> DataFrame:
    """Serialize each request's `issued` tickets as a JSON receipt; the inverse of `parse_receipt_entries`.

    The number of sales per request is unbounded, so receipts are paginated: a new page starts at each
    ticket number that is a multiple of `TICKETS_PER_PAGE`.
    """
    entries = F.sort_array(
        F.collect_list(F.struct("ticket_id", "customer_id", "create_new_customer"))
    )
    by_page = issued.groupBy(
        "request_id", F.expr(f"ticket_id div {TICKETS_PER_PAGE} AS page")
    )
    return by_page.agg(
        F.min("ticket_id").alias("first_ticket"),
        F.to_json(entries).alias("receipt_json"),
    ).drop("page")


def parse_receipt_entries(requests: DataFrame) -> DataFrame:
    """Parse receipts into one typed row per entry. Malformed receipts yield no rows; malformed fields become null."""
    receipts = requests.select("request_id", "receipt_json").dropna().distinct()
    parsed = with_json_elements(
        receipts, "receipt_json", list(_ENTRY_FIELDS), "entries"
    )
    entries = parsed.select(
        "request_id", F.posexplode("entries").alias("entry_position", "entry")
    )
    fields = (
        parse_field("entry", name).alias(name)
        for name, parse_field in _ENTRY_FIELDS.items()
    )
    return entries.select("request_id", "entry_position", *fields)


def nest_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw sale lines into one nested record per ticket."""
    return nest_lines(Inputs(spark, data_dir).read(SRC_STORE_SALES))


def issue_receipts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process the pending sale requests and return their JSON receipts."""
    return build_receipt_pages(append_sales_batch(spark, data_dir, root))


def flatten_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON receipts of processed requests into one row per reported sale."""
    return parse_receipt_entries(Inputs(spark, data_dir).read(SALE_REQUESTS))
