import math
import shutil
from datetime import datetime

import pytest

from tests.support import Sql, bag, create_df, insert, write_input
from tillhouse import commands
from tillhouse.model.entities import CUSTOMER, SALES
from tillhouse.model.schemas import SALE_REQUESTS
from tillhouse.plans import sale_requests
from tillhouse.plans.sale_requests import (
    append_sales_batch,
    check_requests,
    generate_store_sales,
    issued_sales,
    next_key,
    register_new_customers,
    rejected_requests,
    process_requests,
    summarize_tickets,
)
from tillhouse.reports.receipts import (
    TICKETS_PER_PAGE,
    issue_receipts,
    parse_receipt_entries,
    build_receipt_pages,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse

# Randomly generated columns of a synthetic sale, keyed by their inclusive (min, max) range.
EXPECTED_RANGES = {
    (0, 10): ["ss_ext_discount_amt", "ss_coupon_amt"],
    (0, 20): ["ss_ext_tax"],
    (1, 10): ["ss_quantity"],
    (1, 50): ["ss_wholesale_cost", "ss_ext_wholesale_cost"],
    (1, 100): ["ss_list_price", "ss_sales_price"],
    (1, 300): [
        "ss_ext_sales_price",
        "ss_ext_list_price",
        "ss_net_paid",
        "ss_net_profit",
    ],
    (1, 320): ["ss_net_paid_inc_tax"],
    (1, 5000): [
        "ss_cdemo_sk",
        "ss_hdemo_sk",
        "ss_addr_sk",
        "ss_store_sk",
        "ss_promo_sk",
    ],
    (10_000, 99_999): ["ss_sold_date_sk", "ss_sold_time_sk"],
}


def make_request(request_id: int, **overrides) -> dict:
    return {
        "request_id": request_id,
        "requested_at": datetime(2024, 3, 10, 2, 30),
        "no_of_records": 1,
        **overrides,
    }


@pytest.mark.parametrize("inputs", ["data_dir", "awkward_dir"])
def test_tickets_are_numbered_in_request_order_and_stored(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    warehouse = Warehouse(spark)
    sql = Sql(input_dir)
    tickets_df = append_sales_batch(spark, input_dir, warehouse.root)
    sql.assert_equal(
        tickets_df,
        """
        SELECT ticket_id, request_id, create_new_customer, coalesce(customer_id, picked) AS customer_id
        FROM ${requested_sales}
        LEFT JOIN (
            SELECT ticket_id, customer_id AS picked FROM result SEMI JOIN src_customer ON c_customer_sk = customer_id
        ) USING (ticket_id)
        """,
    )

    log_df = warehouse.own_logs().read(SALES.log)
    assert bag(log_df.select("ss_ticket_number", "ss_customer_sk")) == bag(
        tickets_df.select("ticket_id", "customer_id")
    )
    sql.bind(log_df.select(*SALES.bronze.columns)).rows(
        "CREATE TABLE logged AS FROM result"
    )
    sql.assert_equal(
        warehouse.bronze(SALES).read(),
        "FROM ${bronze_store_sales} UNION ALL FROM logged",
    )
    sql.assert_equal(
        warehouse.bronze(CUSTOMER).read(),
        "FROM ${bronze_customer} UNION ALL FROM ${register_new_customers}",
    )


def test_generated_sales_are_uniform_and_use_request_timestamp(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    sql = Sql(input_dir).bind(generate_store_sales(spark, input_dir))
    count = sql.value("SELECT count(*) FROM ${requested_sales}")
    valid_count_query = """
        SELECT count(*) FROM result JOIN ${requested_sales} ON ticket_id = ss_ticket_number
        WHERE ss_sold_date = requested_at::DATE AND ss_sold_time = strftime(requested_at, '%H:%M:%S')
            AND ss_item_sk IN (SELECT i_item_sk FROM src_item)
    """
    assert sql.value(valid_count_query) == count
    assert sql.value("SELECT count(DISTINCT ss_item_sk) FROM result") > count / 3
    for column, low, high in (
        (column, *bounds)
        for bounds, columns in EXPECTED_RANGES.items()
        for column in columns
    ):
        in_range_count, mean = sql.row(
            f"SELECT count(*), avg({column}) FROM result WHERE {column} IN (FROM range({low}, {high + 1}))"
        )
        assert in_range_count == count
        assert abs(mean - (low + high) / 2) < 5 * (high - low + 1) / math.sqrt(
            12 * count
        )


def test_parsed_receipts_match_issued_tickets(spark, awkward_dir):
    warehouse = Warehouse(spark)
    entries_df = parse_receipt_entries(
        issue_receipts(spark, awkward_dir, warehouse.root)
    )
    issued_df = summarize_tickets(issued_sales(warehouse).read())
    assert (
        bag(entries_df.select(*issued_df.columns)) == bag(issued_df)
        and not issued_df.isEmpty()
    )


def test_large_receipt_is_paginated(spark):
    columns = (
        "id AS ticket_id",
        "1L AS request_id",
        "false AS create_new_customer",
        "nullif(id % 7, 0) AS customer_id",
    )
    issued_df = spark.range(5, 2 * TICKETS_PER_PAGE + 1).selectExpr(*columns)
    pages_df = build_receipt_pages(issued_df)
    assert sorted(page.first_ticket for page in pages_df.collect()) == [
        5,
        TICKETS_PER_PAGE,
        2 * TICKETS_PER_PAGE,
    ]
    assert bag(parse_receipt_entries(pages_df).select(*issued_df.columns)) == bag(
        issued_df
    )


def test_requests_are_processed_exactly_once_after_crash(
    spark, empty_dir, tmp_path, crash_before_commit
):
    input_dir = tmp_path / "inputs"
    warehouse = Warehouse(spark)
    shutil.copytree(empty_dir, input_dir)
    new_customer_request = make_request(
        3, create_new_customer=True, customer_id=-1, no_of_records=2
    )
    write_input(
        input_dir,
        SALE_REQUESTS,
        [make_request(1), make_request(2, customer_id=-1), new_customer_request],
    )
    first_batch_df = append_sales_batch(spark, str(input_dir), warehouse.root)
    assert sorted(first_batch_df.collect()) == [(1, 3, True, 1), (2, 3, True, 2)]

    write_input(input_dir, SALE_REQUESTS, [make_request(4, customer_id=2)])
    with crash_before_commit("/bronze/"), pytest.raises(OSError, match="power cut"):
        append_sales_batch(spark, str(input_dir), warehouse.root)
    write_input(input_dir, SALE_REQUESTS, [make_request(5, create_new_customer=True)])
    assert append_sales_batch(spark, str(input_dir), warehouse.root).collect() == [
        (4, 5, True, 3)
    ]

    stored_df = (
        warehouse.bronze(SALES).read().select("ss_ticket_number", "ss_customer_sk")
    )
    assert sorted(stored_df.collect()) == [(1, 1), (2, 2), (3, 2), (4, 3)]
    rejected_df = rejected_requests(warehouse).read().select("request_id", "reason")
    assert sorted(rejected_df.collect()) == [
        (1, "no_customers"),
        (2, "unknown_customer"),
    ]


def test_register_new_customers_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse(spark)
    assert not register_new_customers(spark, awkward_dir, warehouse.root).isEmpty()
    assert register_new_customers(spark, awkward_dir, warehouse.root).isEmpty()
    expected = "FROM ${bronze_customer} UNION ALL FROM ${register_new_customers}"
    Sql(awkward_dir).assert_equal(warehouse.bronze(CUSTOMER).read(), expected)


def test_sales_added_after_restore_into_recreated_warehouse_are_stored_once(spark):
    warehouse = Warehouse(spark)
    backup_dir = Warehouse(spark).root

    def issue_tickets(count: int) -> list[int]:
        return sorted(
            row.ticket_id
            for row in commands.add_sales(
                warehouse, count, new_customers=True
            ).collect()
        )

    commands.create(warehouse)
    issued_ids = issue_tickets(3)
    commands.backup(warehouse, backup_dir)
    commands.create(warehouse)
    commands.restore(warehouse, backup_dir)
    issued_ids += issue_tickets(2) + issue_tickets(1)
    stored_ids = sorted(
        row.ss_ticket_number for row in warehouse.bronze(SALES).read().collect()
    )
    assert issued_ids == stored_ids == [1, 2, 3, 4, 5, 6]


def setup_warehouse_with_tickets(
    spark, folder, bronze_ids, silver_ids, source_ids, log_ids
) -> tuple[Warehouse, Inputs]:
    warehouse = Warehouse(spark)
    warehouse.bronze(SALES).replace(
        create_df(
            spark, SALES.bronze, [{"ss_ticket_number": ticket} for ticket in bronze_ids]
        )
    )
    warehouse.silver(SALES).replace(
        create_df(
            spark, SALES.silver, [{"ticket_number": ticket} for ticket in silver_ids]
        )
    )
    write_input(
        folder, SALES.source, [{"ss_ticket_number": ticket} for ticket in source_ids]
    )
    write_input(
        folder,
        SALES.log,
        [insert(day, ss_ticket_number=ticket) for day, ticket in enumerate(log_ids, 1)],
    )
    return warehouse, Inputs(spark, str(folder))


@pytest.mark.parametrize(
    ("used", "expected"),
    [
        (([9, 9], [1], [2], [3, None]), 10),
        (([1], [9, None], [2], [3]), 10),
        (([1], [2], [9], [None]), 10),
        (([1], [2], [3], [9, 9]), 10),
        (([-3], [], [None], [-5]), -2),
        (([], [], [], []), 1),
    ],
)
def test_next_key_increments_max_ticket_across_all_tables(
    spark, tmp_path, used, expected
):
    warehouse, inputs = setup_warehouse_with_tickets(spark, tmp_path, *used)
    assert next_key(warehouse, SALES, inputs, inputs) == expected


def test_next_key_pushes_down_max_logged_ticket_filter(
    spark, tmp_path, monkeypatch, capsys
):
    warehouse, inputs = setup_warehouse_with_tickets(
        spark, tmp_path, [1], [1], [1], [7]
    )
    df_class = type(spark.range(0))
    original_first = df_class.first
    monkeypatch.setattr(
        df_class, "first", lambda df: df.explain("formatted") or original_first(df)
    )
    assert next_key(warehouse, SALES, inputs, inputs) == 8
    assert capsys.readouterr().out.count("ticket_number,7)") == 3


def test_requests_are_validated_against_materialized_customers(
    spark, tmp_path, monkeypatch
):
    warehouse, input_files = Warehouse(spark), []
    warehouse.bronze(CUSTOMER).replace(
        create_df(
            spark, CUSTOMER.bronze, [{"c_customer_sk": n} for n in (1, 2, 2, None)]
        )
    )
    deletion = insert(1, c_customer_sk=1) | {"change_action": "DELETE"}
    write_input(
        tmp_path,
        CUSTOMER.log,
        [deletion, deletion, insert(2, c_customer_sk=3), insert(3, c_customer_sk=None)],
    )

    def check_requests_spy(requests_df, customers_df):
        input_files.append(customers_df.inputFiles())
        return check_requests(requests_df, customers_df)

    monkeypatch.setattr(sale_requests, "check_requests", check_requests_spy)
    requests = [
        *(make_request(n, customer_id=n) for n in (1, 2, 3)),
        make_request(4, no_of_records=30),
    ]
    sales_df = process_requests(
        warehouse,
        create_df(spark, SALE_REQUESTS, requests),
        logs=Inputs(spark, str(tmp_path)),
    )
    assert input_files == [[]]
    assert set(bag(sales_df.select("request_id", "ss_customer_sk"))) == {
        (2, 2),
        (3, 3),
        (4, 2),
        (4, 3),
    }
    assert rejected_requests(warehouse).read().select(
        "request_id", "reason"
    ).collect() == [(1, "unknown_customer")]
