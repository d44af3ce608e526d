from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import clock
from tillhouse.functions.hashing import fingerprint, hash_fraction, uniform_int
from tillhouse.functions.json import parse_json_array
from tillhouse.model.entities import CUSTOMER
from tillhouse.model.schemas import SALE_REQUESTS
from tillhouse.plans.layers import to_silver
from tillhouse.reports.receipts import parse_receipt_entries


def test_customer_hashes_have_known_values(spark):
    # Synthetic customer data.
    values = ("Ann", "Lee", "ann@example.com", "Y", 1, 11, 1990, date(2001, 2, 3))
    rows = [
        {"c_customer_sk": 1, **dict(zip(CUSTOMER.tracked, values, strict=True))},
        {"c_customer_sk": 2},
    ]
    silver_df = to_silver(CUSTOMER, create_df(spark, CUSTOMER.bronze, rows))
    assert silver_df.select("email_address_hash", "attribute_hash").collect() == [
        ("257c57037d384ae37ea27a07e8a01665", "f707abee3d5aec1949e28e93c5662cb8"),
        (None, "d41d8cd98f00b204e9800998ecf8427e"),
    ]


def test_fingerprint_separator_prevents_concatenation_collisions(spark):
    df = create_df(spark, "day int, month int", [(1, 11), (11, 1)])
    distinct_counts = (
        F.count_distinct(fingerprint(df.columns, separator)) for separator in ("", "|")
    )
    assert df.agg(*distinct_counts).first() == (1, 2)


def test_hash_fraction_is_portable(spark):
    df = create_df(spark, "key bigint", [(7,), (None,)])
    assert df.select(hash_fraction("key", 25)).collect() == [
        (4037821272 / 2**32,),
        (None,),
    ]


def test_uniform_int_is_inclusive_uniform_and_independent(spark):
    samples_df = spark.range(90_000).select(
        *(uniform_int(1, 3, "id", 0, salt).alias(salt) for salt in "ab")
    )
    counts = {
        (a, b): count for a, b, count in samples_df.groupBy("a", "b").count().collect()
    }
    assert set(counts) == {(a, b) for a in (1, 2, 3) for b in (1, 2, 3)}
    assert all(abs(count - 10_000) < 500 for count in counts.values())


def test_only_valid_time_strings_parse_to_timestamps(spark):
    valid = {
        "9:5:7": (9, 5, 7),
        "09:05:07": (9, 5, 7),
        "2:30:0": (2, 30, 0),
        "23:59:59": (23, 59, 59),
    }
    invalid = [
        "24:00:00",
        "1:60:0",
        "1:1:60",
        "9:5",
        "9:5:7.1",
        " 9:5:7",
        "9:5:7\n",
        "9:5:7Z",
        "",
        None,
    ]
    df = create_df(
        spark,
        "day date, text string",
        [(date(2024, 3, 10), text) for text in (*valid, *invalid)],
    )
    expected = {
        text: datetime(2024, 3, 10, *parts) for text, parts in valid.items()
    } | dict.fromkeys(invalid)
    timestamp_col = clock.timestamp_at("day", clock.time_of_day("text"))
    assert dict(df.select("text", timestamp_col).collect()) == expected


def test_clock_functions_ignore_session_timezone_dst_gap(spark):
    df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2024, 3, 10, 2, 30, 5), datetime(2024, 3, 10, 3, 30))],
    )
    result_df = df.select(
        clock.truncate_to_hour("a"),
        clock.format_padded_time("a"),
        clock.date_to_int("a"),
        clock.seconds_between("a", "b"),
    )
    assert result_df.first() == (
        datetime(2024, 3, 10, 2),
        "02:30:05",
        20240310,
        Decimal(3595),
    )


def test_parse_json_array_requires_single_well_formed_array(spark):
    # Synthetic inputs that are deliberately not valid JSON arrays.
    invalid = [
        "[1] x",
        "[1]]",
        "[1],[2]",
        '[1],"x"]',
        "[1,]",
        "[1",
        "['a']",
        "{}",
        '"[1]"',
        "null",
        "",
        None,
    ]
    df = create_df(
        spark, "text string", [(text,) for text in (*invalid, " [1,\n null] ", "[]")]
    )
    sizes = dict(df.select("text", F.array_size(parse_json_array("text"))).collect())
    assert sizes == dict.fromkeys(invalid) | {" [1,\n null] ": 2, "[]": 0}


def test_receipt_fields_are_not_coerced(spark):
    # Synthetic receipt with deliberately incorrect field types.
    receipt = """[
        {"customer_id": -7, "ticket_id": "0042", "create_new_customer": true, "extra": {}},
        {"customer_id": 7.0, "ticket_id": "9223372036854775808", "create_new_customer": "true"},
        {"Customer_Id": 7, "ticket_id": 9223372036854775807, "create_new_customer": 0},
        "{\\"customer_id\\": 7}"
    ]"""
    entries_df = parse_receipt_entries(
        create_df(
            spark, SALE_REQUESTS, [{"request_id": 1, "receipt_json": receipt}] * 2
        )
    )
    assert sorted(entries_df.collect()) == [
        (1, 0, -7, 42, True),
        (1, 1, None, None, None),
        (1, 2, None, 2**63 - 1, None),
        (1, 3, None, None, None),
    ]


def test_receipt_is_parsed_when_extra_fields_exceed_parser_limits(spark):
    # Synthetic fields that are deliberately extreme but still valid JSON.
    extra_fields = [
        '"note": 1, "note": 2',
        f'"deep": {"[" * 50_000}{"]" * 50_000}',
        f'"long": {"9" * 5000}',
    ]
    template = '[7, {"customer_id": -3, "ticket_id": "0004", "create_new_customer": false, %s}, {"ticket_id": 1.0}]'
    receipts = [template % field for field in extra_fields]
    requests = [
        {"request_id": n, "receipt_json": text}
        for n, text in enumerate([*receipts, receipts[1][:-1]])
    ]
    expected_entries = [(0, None, None, None), (1, -3, 4, False), (2, None, None, None)]
    actual = parse_receipt_entries(create_df(spark, SALE_REQUESTS, requests)).collect()
    assert sorted(actual) == [
        (n, *entry) for n in range(len(extra_fields)) for entry in expected_entries
    ]
