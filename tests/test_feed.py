"""Tests for jobs that read the landed feed, checked against the row-by-row reference model."""

from collections import Counter
from datetime import UTC, date, timedelta

from tests.support.compare import assert_same_rows
from tests.support.model import (
    as_list,
    cancelled,
    completed,
    get_first_non_null,
    group,
    parse_json_as,
    get_periods,
    place,
)
from tillbook import defaults
from tillbook.plans import feed, quality

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def test_flatten_order_headers(spark, data_dir, model):
    expected = [
        copy
        | {"in_requested_states": copy["order_state"] in ("COMPLETED", "CANCELLED")}
        for copy in model.usable
    ]
    assert_same_rows(feed.flatten_order_headers(spark, data_dir), expected)


def test_flatten_order_lines(spark, data_dir, model):
    expected = [
        copy | line | {"line_pos": index}
        for copy in model.usable
        for index, line in enumerate(copy["lines"])
    ]
    assert_same_rows(feed.flatten_order_lines(spark, data_dir), expected)


def test_flatten_payments(spark, data_dir, model):
    expected = [
        copy | payment | {"payment_pos": index}
        for copy in model.usable
        for index, payment in enumerate(copy["payments"])
    ]
    assert_same_rows(feed.flatten_payments(spark, data_dir), expected)


def test_business_date_attribution(spark, data_dir, model):
    expected = []
    for copy in model.copies:
        hours = model.hours(copy["merchant_id"])
        if local_time := hours.order_time(copy["json"]):
            day = hours.trading_date(copy["json"])
            flags = {
                "in_window": local_time <= hours.closing(day) + timedelta(hours=1),
                "in_requested_dates": day in copy["page"]["dates"],
            }
            expected.append(
                copy | flags | {"local_time": local_time, "trading_date": day}
            )
    assert_same_rows(feed.business_date_attribution(spark, data_dir), expected)


def test_page_chain_audit(spark, data_dir, model):
    assert_same_rows(feed.page_chain_audit(spark, data_dir), model.fetches)


def test_feed_check(spark, data_dir, model):
    names = {key: row["merchant_name"] for key, row in model.merchants.items()}
    for profile in sorted(
        model.table("merchant_profiles"),
        key=lambda row: (row["fetched_at"], row["profile_id"]),
    ):
        body, key = (
            parse_json_as(profile["response_body"], dict),
            profile["merchant_id"],
        )
        if body is not None and key in names:
            payload = body["success"] if isinstance(body.get("success"), dict) else body
            candidates = [payload.get("name"), payload.get("displayName")]
            names[key] = next(
                (name for name in candidates if name and isinstance(name, str)),
                model.merchants[key]["merchant_name"],
            )

    expected = []
    daily_pages = (
        page
        for page in model.pages
        if page["range_end"] is None and page["merchant_id"] in model.active
    )
    for pages in group(daily_pages, "merchant_id", "business_date").values():
        latest_fetch = [
            page
            for page in reversed(pages)
            if page["fetch_id"] == pages[-1]["fetch_id"]
        ]
        first_page = min(latest_fetch, key=lambda page: page["number"] or 2**31)
        result_type = get_first_non_null(first_page["body"], "resultType")
        counts = {
            "pages_count": sum(page["is_good"] for page in latest_fetch),
            "orders_count": sum(len(page["orders"]) for page in latest_fetch),
        }
        text_fields = {
            "merchant_name": names[first_page["merchant_id"]],
            "result_type": result_type if isinstance(result_type, str) else None,
        }
        expected.append(first_page | counts | text_fields)
    assert_same_rows(feed.feed_check(spark, data_dir), expected)

    merchant_id, day = place(expected[0])
    assert_same_rows(feed.feed_check(spark, data_dir, day, merchant_id), expected[:1])


def test_first_transaction_dates(spark, data_dir, model):
    copies = group(model.in_range, "merchant_id")
    expected = []
    for key in model.active:
        start, end = date(2022, 1, 1), model.hours(key).local(
            defaults.AS_OF.replace(tzinfo=UTC)
        ).date() - timedelta(1)
        days = Counter(
            copy["business_date"]
            for copy in copies[key,]
            if start <= copy["business_date"] <= end
        )
        earliest = {
            "first_business_date": min(days, default=None),
            "first_day_copies": days[min(days, default=None)],
        }
        expected.append(
            {"merchant_id": key, "search_from": start, "search_to": end} | earliest
        )
    assert_same_rows(feed.first_transaction_dates(spark, data_dir), expected)


def test_transaction_probe(spark, data_dir, model):
    rows = [
        copy | {"period_type": period_type, "period": period}
        for copy in model.in_range
        for period_type, period in get_periods(copy["business_date"])
        if period_type in ("daily", "monthly")
    ]
    expected = [
        copies[0]
        | {
            "orders_count": len(copies),
            "trading_days": len({copy["business_date"] for copy in copies}),
        }
        | {
            "payments_count": sum(
                len(as_list(get_first_non_null(copy["json"], "payments")))
                for copy in copies
            )
        }
        for copies in group(rows, "merchant_id", "period").values()
    ]
    assert_same_rows(feed.transaction_probe(spark, data_dir), expected)


def test_payload_key_drift(spark, data_dir, model):
    object_counts, entries = Counter(), []
    for copy in model.copies:
        order = copy["json"]
        scopes = {
            "order": [order],
            "line": get_first_non_null(order, "lineItems|line_items|items"),
            "payment": get_first_non_null(order, "payments|paymentList"),
        }
        for scope, elements in scopes.items():
            for json_object in filter(
                lambda value: isinstance(value, dict), as_list(elements)
            ):
                object_counts[scope] += 1
                metadata = {
                    "scope": scope,
                    "merchant_id": copy["merchant_id"],
                    "at": copy["landed_at"],
                }
                entries += [
                    metadata
                    | {
                        "key_name": key,
                        "json_type": JSON_TYPES.get(type(value), "null"),
                    }
                    for key, value in json_object.items()
                ]
    expected = [
        rows[0]
        | {
            "objects_count": len(rows),
            "objects_share": len(rows) / object_counts[scope],
        }
        | {
            "merchants_count": len(group(rows, "merchant_id")),
            "first_seen": rows[0]["at"],
            "last_seen": rows[-1]["at"],
        }
        for (scope, *_), rows in group(
            entries, "scope", "key_name", "json_type"
        ).items()
    ]
    assert_same_rows(feed.payload_key_drift(spark, data_dir), expected)


def test_order_version_history(spark, data_dir, model):
    expected = []
    for versions in group(model.store().merge(model.usable), "order_id").values():
        for version_no, version in enumerate(versions, 1):
            is_current = version["is_accepted"] and not any(
                later["is_accepted"] for later in versions[version_no:]
            )
            written = len(version["payments"]) * version["is_accepted"]
            expected.append(
                version
                | {
                    "version_no": version_no,
                    "is_current": is_current,
                    "payments_written": written,
                }
            )
    assert_same_rows(feed.order_version_history(spark, data_dir), expected)


def test_merge_tally(spark, data_dir, model):
    expected = []
    for versions in group(
        model.store().merge(model.usable), "merchant_id", "business_date"
    ).values():
        accepted = [version for version in versions if version["is_accepted"]]
        counts = {
            "accepted_copies": len(accepted),
            "passed_over_copies": len(versions) - len(accepted),
        }
        counts |= {
            f"{name}_written": sum(len(version[name]) for version in accepted)
            for name in ("lines", "payments")
        }
        expected.append(
            versions[0]
            | counts
            | {"new_orders": sum(version["decision"] == "NEW" for version in versions)}
        )
    assert_same_rows(feed.merge_tally(spark, data_dir), expected)


def test_late_change_periods(spark, data_dir, model):
    store, changes = model.store(), []
    for copy in filter(
        lambda version: version["is_accepted"], model.store().merge(model.usable)
    ):
        rows = [
            copy,
            store.orders.get(copy["order_id"]),
            *(
                store.payments.get(payment["payment_id"])
                for payment in copy["payments"]
            ),
        ]
        for merchant_id, day in map(place, filter(None, rows)):
            change = {
                "merchant_id": merchant_id,
                "business_date": day,
                "order_id": copy["order_id"],
            }
            changes += [
                change | {"period_type": period_type, "period": period}
                for period_type, period in get_periods(day)
            ]
    expected = [
        rows[0]
        | {
            "touched_dates": len(group(rows, "business_date")),
            "changed_orders": len(group(rows, "order_id")),
        }
        | {"is_late": any(place(row) in model.loaded for row in rows)}
        for rows in group(changes, "merchant_id", "period").values()
    ]
    assert_same_rows(feed.late_change_periods(spark, data_dir), expected)


def test_sales_restatement(spark, data_dir, model):
    def compute_sales_metrics(orders: list[dict]) -> tuple[int, int, int]:
        gross = sum(order["total_amount"] for order in orders if completed(order))
        cancelled_amount = sum(
            order["total_amount"] for order in orders if cancelled(order["order_state"])
        )
        return gross, gross - cancelled_amount, sum(map(completed, orders))

    orders_before, orders_after = (
        group(store.orders.values(), "merchant_id", "business_date")
        for store in (model.store(), model.merged_store())
    )
    metric_columns = [
        f"{metric}_{suffix}"
        for suffix in ("before", "after")
        for metric in ("gross", "net", "orders")
    ]
    columns = ["merchant_id", "business_date", *metric_columns, "net_change"]
    expected = [
        dict(zip(columns, [*key, *before, *after, after[1] - before[1]], strict=True))
        for key in model.loaded
        if (before := compute_sales_metrics(orders_before[key]))
        != (after := compute_sales_metrics(orders_after[key]))
    ]
    assert_same_rows(feed.sales_restatement(spark, data_dir), expected)


def test_webhook_missed_orders(spark, data_dir, model):
    known_order_ids = {
        row["order_id"] for row in model.usable + model.table("pos_orders")
    }
    expected = [
        latest
        | {
            "notices_count": len(earlier) + 1,
            "refetch_date": model.hours(latest["merchant_id"]).trading_date(
                latest["json"]
            ),
        }
        for *earlier, latest in group(model.notices, "order_id").values()
        if latest["order_id"] not in known_order_ids
    ]
    assert_same_rows(feed.webhook_missed_orders(spark, data_dir), expected)


def test_reconcile_raw_to_store(spark, data_dir, model):
    stored_keys = {
        order["order_id"]: place(order) for order in model.table("pos_orders")
    }
    stored_counts = Counter(stored_keys.values())
    expected = []
    for key, copies in group(model.usable, "merchant_id", "business_date").items():
        counts_by_key = Counter(
            stored_keys.get(order_id) for (order_id,) in group(copies, "order_id")
        )
        raw = counts_by_key.total()
        matched = counts_by_key[key]
        expected.append(
            copies[0]
            | {
                "raw_orders": raw,
                "stored_orders": stored_counts[key],
                "matched_orders": matched,
            }
            | {
                "moved_orders": raw - matched - counts_by_key[None],
                "missing_orders": counts_by_key[None],
            }
            | {
                "extra_orders": stored_counts[key] - matched,
                "is_reconciled": raw == matched == stored_counts[key],
            }
        )
    assert_same_rows(quality.reconcile_raw_to_store(spark, data_dir), expected)


def test_missing_field_counts(spark, data_dir, model):
    checks = [
        ("order_id", copy["page"], copy["order_id"] is None) for copy in model.copies
    ]
    checks += [
        ("merchant", row, row["merchant_id"] not in model.merchants)
        for row in model.table("pos_orders")
    ]
    checks += [
        ("created_at", row, row["created_at"] is None)
        for row in model.table("pos_orders")
    ]
    checks += [
        ("item_title", row, row["item_title"] in ("", "UNKNOWN"))
        for row in model.table("pos_order_lines")
    ]
    checks += [
        ("payment_method", row, row["payment_method"] in ("", "UNDEFINED"))
        for row in model.table("pos_payments")
    ]
    rows = [
        {
            "merchant_id": row["merchant_id"],
            "period": f"{row['business_date']:%Y-%m}",
            "field_name": name,
            "is_missing": is_missing,
        }
        for name, row, is_missing in checks
    ]
    expected = []
    for group_rows in group(rows, "merchant_id", "period", "field_name").values():
        missing = sum(row["is_missing"] for row in group_rows)
        expected.append(
            group_rows[0]
            | {
                "rows_count": len(group_rows),
                "missing_count": missing,
                "missing_rate": missing / len(group_rows),
            }
        )
    assert_same_rows(quality.missing_field_counts(spark, data_dir), expected)
