"""Builders for valid merchant, order and page records, used in single-scenario tests."""

import json
from datetime import date, datetime
from itertools import count

from tests.support.tables import DAY

_ids = count(1)


def merchant(merchant_id: int = 1, **overrides) -> dict:
    return {"merchant_id": merchant_id, "merchant_name": "Corner Shop"} | overrides


def order(order_id: str, total: int | str = 5700, **overrides) -> dict:
    line = {
        "itemTitle": "Bread",
        "categoryTitle": "Bakery",
        "quantity": 1,
        "unitPrice": total,
    }
    payment = {
        "paymentId": f"pay-{order_id}",
        "state": "APPROVED",
        "paymentMethod": "CARD",
        "amount": total,
    }
    return {
        "orderId": order_id,
        "orderState": "COMPLETED",
        "totalAmount": total,
        "lineItems": [line],
        "payments": [payment],
    } | overrides


def page(*orders: dict, merchant_id: int = 1, day: date = DAY, **overrides) -> dict:
    """Build a complete single-page fetch. IDs increase with each call, so pages sort in creation order."""
    page_id = next(_ids)
    return {
        "page_id": page_id,
        "fetch_id": page_id,
        "merchant_id": merchant_id,
        "business_date": day,
        "request_params": '{"page": 1}',
        "response_body": json.dumps({"orders": orders, "hasNext": False}),
        "landed_at": datetime(2025, 4, 1),
    } | overrides
