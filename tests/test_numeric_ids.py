"""Numbers in string fields keep their original JSON text, so distinct IDs stay distinct."""

import pytest

from tests.support import shop
from tests.support.compare import collect_rows
from tests.support.tables import DAY, write_tables
from tillbook.operators.copies import extract_copy_summaries, split_range_pages
from tillbook.operators.webhooks import first_deliveries, parse_notices
from tillbook.plans import feed, raw_pages

NUMBERS = [
    "12",
    "12.0",
    "12.5",
    "12.50",
    "1.2e1",
    "12E+0",
    "0",
    "-0",
    "0.0000001",
    "9" * 38,
    "1" * 40,
    "1" * 39 + "2",
]


def order_text(number: str) -> str:
    line = r'{"item": {"code" : #}, "itemTitle": "{\"id\": 1.0}", "quantity": 2.0, "unitPrice": 1e2}'
    payment = '{"id":#\n, "approvedNo": #, "amount": 200.0}'
    return f'{{"orderId": #, "lineItems": [{line}], "payments": [{payment}]}}'.replace(
        "#", number
    )


def make_page(*orders: str, **columns) -> dict:
    return shop.page(response_body=f'{{"orders": [{", ".join(orders)}]}}', **columns)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("numbers"),
        merchants=[shop.merchant()],
        order_pages=[
            make_page(*map(order_text, NUMBERS), range_end=DAY),
            make_page(order_text("012.0")),
        ],
        order_webhooks=[
            {
                "delivery_id": index,
                "webhook_id": number,
                "merchant_id": 1,
                "payload": order_text(number),
            }
            for index, number in enumerate(NUMBERS)
        ],
    )


def test_order_lines_preserve_codes_and_parse_amounts(spark, folder):
    columns = "order_id", "item_code", "item_title", "line_total_amount"
    lines = feed.flatten_order_lines(spark, folder).select(*columns).collect()
    assert sorted(lines) == sorted(
        (number, number, '{"id": 1.0}', 200) for number in NUMBERS
    )


def test_payments_preserve_numeric_ids(spark, folder):
    payments = (
        feed.flatten_payments(spark, folder)
        .select("payment_id", "approved_no", "amount")
        .collect()
    )
    assert sorted(payments) == sorted((number, number, 200) for number in NUMBERS)


def test_webhook_events_preserve_numeric_ids(spark, folder):
    events = parse_notices(
        first_deliveries(spark.read.parquet(f"{folder}/order_webhooks.parquet"))
    )
    assert dict(events.select("webhook_id", "order_id").collect()) == {
        number: number for number in NUMBERS
    }


def test_range_page_split_preserves_numeric_ids(spark, folder):
    pages, merchants = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("order_pages", "merchants")
    )
    copies = collect_rows(extract_copy_summaries(split_range_pages(pages, merchants)))
    assert sorted(copy["order_id"] for copy in copies) == sorted(NUMBERS)


def test_key_drift_reports_numeric_ids_as_json_numbers(spark, folder):
    keys = feed.payload_key_drift(spark, folder).where("key_name = 'orderId'")
    assert keys.select("json_type", "objects_count").collect() == [
        ("number", len(NUMBERS))
    ]


def test_page_with_invalid_number_is_quarantined(spark, folder):
    assert [
        row["reason"]
        for row in collect_rows(raw_pages.payload_quarantine(spark, folder))
    ] == ["BAD_BODY"]
