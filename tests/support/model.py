"""Row-by-row Python reference implementation of the load rules, used to verify the set-based jobs."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import cache, cached_property, reduce
from zoneinfo import ZoneInfo, available_timezones

from tests.support.tables import read_rows

MALFORMED_ERROR_CODES = ("BAD_INTEGER", "BAD_TIME")

_TIMEZONES = available_timezones()


def group(rows: Iterable[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def place(row: dict) -> tuple[int, date]:
    return row["merchant_id"], row["business_date"]


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days) for days in range((end - start).days + 1)]


def get_periods(day: date) -> list[tuple[str, str]]:
    formats = {
        "daily": "%Y-%m-%d",
        "weekly": "%G-W%V",
        "monthly": "%Y-%m",
        "yearly": "%Y",
    }
    return [
        (period_type, day.strftime(pattern)) for period_type, pattern in formats.items()
    ]


def completed(order: dict) -> bool:
    return order["order_state"].upper() in ("COMPLETED", "DONE", "APPROVED", "PAID")


def cancelled(state: str) -> bool:
    return "CANCEL" in state.upper()


def parse_json_as(text: str | None, expected_type: type):
    """Parse JSON text, returning None if it is malformed or not of the expected type."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def get_first_non_null(value, paths: str, otherwise=None):
    """Return the first non-null value at the ``a|b.c`` style paths, defaulting to ``otherwise``."""

    def get_child(node, key):
        return node.get(key) if isinstance(node, dict) else None

    candidates = (
        reduce(get_child, path.split("."), value) for path in paths.split("|")
    )
    return next((item for item in candidates if item is not None), otherwise)


def as_list(value) -> list:
    return value if isinstance(value, list) else []


def as_text(value) -> str | None:
    is_null_or_string = value is None or isinstance(value, str)
    return (
        value
        if is_null_or_string
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def parse_timestamp(value) -> datetime | None:
    """Parse an ISO timestamp, preserving any UTC offset. Return None if it is invalid."""
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
        as_text(value) or "",
    ):
        try:
            return datetime.fromisoformat(value)
        except ValueError:
            pass
    return None


@dataclass(frozen=True)
class Hours:
    zone: ZoneInfo
    opens: timedelta
    closes: timedelta

    @classmethod
    def of(cls, merchant: dict) -> "Hours":
        def parse_time_of_day(text: str, default_hour: int) -> timedelta:
            match = re.fullmatch(r"([01]\d|2[0-3]):([0-5]\d)", text)
            return (
                timedelta(hours=int(match[1]), minutes=int(match[2]))
                if match
                else timedelta(hours=default_hour)
            )

        opens = parse_time_of_day(merchant.get("business_open_time", ""), 9)
        closes = parse_time_of_day(merchant.get("business_close_time", ""), 22)
        zone = ZoneInfo(
            merchant["timezone"]
            if merchant.get("timezone") in _TIMEZONES
            else "Asia/Seoul"
        )
        return cls(zone, opens, closes + timedelta(closes <= opens))

    def local(self, timestamp: datetime) -> datetime:
        return (
            timestamp.astimezone(self.zone).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )

    def utc(self, timestamp: datetime) -> datetime:
        return (
            timestamp.replace(tzinfo=timestamp.tzinfo or self.zone)
            .astimezone(UTC)
            .replace(tzinfo=None)
        )

    def closing(self, day: date) -> datetime:
        return datetime(day.year, day.month, day.day) + self.closes

    def order_time(self, order) -> datetime | None:
        candidates = (
            get_first_non_null(order, key)
            for key in ("createdAt", "created_at", "openedAt")
        )
        timestamp = parse_timestamp(
            next((value for value in candidates if value not in (None, "")), None)
        )
        return timestamp and self.local(timestamp)

    def trading_date(self, order) -> date | None:
        timestamp = self.order_time(order)
        return timestamp and (timestamp - self.opens).date()


class OrderParser:
    """Parses a single order and collects its validation error codes."""

    def __init__(
        self,
        convert: Callable[[datetime], datetime] = lambda timestamp: timestamp.replace(
            tzinfo=None
        ),
    ):
        self.convert, self.faults = convert, set()

    def integer(self, value) -> int:
        if value is None or value == "":
            return 0
        is_number = (
            type(value) in (int, float)
            or isinstance(value, str)
            and re.fullmatch(r"[+-]?[0-9]+", value)
        )
        if is_number and -(2**63) <= int(value) < 2**63:
            return int(value)
        self.faults.add("BAD_INTEGER")
        return 1

    def time(self, value) -> datetime | None:
        if timestamp := parse_timestamp(value):
            return self.convert(timestamp)
        if value is not None and value != "":
            self.faults.add("BAD_TIME")
        return None

    def fields(self, record, parse: Callable, names: str) -> dict:
        return {
            name: parse(get_first_non_null(record, f"{_to_camel_case(name)}|{name}"))
            for name in names.split()
        }

    def part(self, element, paths: str) -> int:
        value = get_first_non_null(element, paths)
        value = (
            get_first_non_null(value, "value|amount|priceValue")
            if isinstance(value, dict)
            else value
        )
        is_null_or_zero = value is None or type(value) in (int, float) and value == 0
        return self.integer(
            get_first_non_null(element, "amount.value") if is_null_or_zero else value
        )

    def line(self, line) -> dict:
        source_amounts = self.fields(
            line, self.integer, "option_amount line_discount_amount line_total_amount"
        )
        options, discounts = self.fields(
            line, as_list, "option_choices applied_discounts"
        ).values()
        option_amount = source_amounts["option_amount"] or sum(
            self.part(option, "priceValue|amount") for option in options
        )
        discount_amount = source_amounts["line_discount_amount"] or sum(
            self.part(discount, "discountAmount|amount") for discount in discounts
        )
        quantity = self.integer(get_first_non_null(line, "quantity|qty"))
        price = self.integer(
            get_first_non_null(line, "unitPrice|unit_price|itemPrice.priceValue")
        )
        category = get_first_non_null(
            line, "categoryTitle|category_title|category|item.category.title"
        )
        return self.fields(line, as_text, "dining_option") | {
            "item_title": as_text(
                get_first_non_null(line, "itemTitle|item_title|title|name|item.title")
            )
            or "UNKNOWN",
            "item_code": as_text(
                get_first_non_null(line, "itemCode|item_code|code|item.code")
            ),
            "category_title": as_text(
                category.get("title") if isinstance(category, dict) else category
            )
            or "UNKNOWN",
            "quantity": quantity,
            "unit_price": price,
            "option_amount": option_amount,
            "line_discount_amount": discount_amount,
            "line_total_amount": source_amounts["line_total_amount"]
            or max((price + option_amount) * quantity - discount_amount, 0),
        }

    def payment(self, payment, order_id: str) -> dict:
        return {
            "payment_id": as_text(
                get_first_non_null(
                    payment, "paymentId|payment_id|id", f"{order_id}-payment"
                )
            ),
            "state": as_text(
                get_first_non_null(payment, "state|paymentState", "UNKNOWN")
            ),
            "source_type": as_text(
                get_first_non_null(payment, "sourceType|source_type")
            )
            or "UNDEFINED",
            "payment_method": as_text(
                get_first_non_null(payment, "paymentMethod|payment_method|method")
            )
            or "UNDEFINED",
            "amount": self.integer(get_first_non_null(payment, "amount|paymentAmount")),
            **self.fields(
                payment, self.integer, "tax_amount supply_amount tax_exempt_amount"
            ),
            **self.fields(payment, as_text, "approved_no"),
            **self.fields(
                payment, self.time, "approved_at cancelled_at created_at updated_at"
            ),
        }

    def order(self, order) -> dict:
        order_id = as_text(get_first_non_null(order, "orderId|order_id|id"))
        order_id = None if order_id in ("", "None") else order_id
        amount_sources = {
            "inner": get_first_non_null(order, "amounts|amount|chargePrice"),
            "outer": order,
        }
        amount_fields = "list_price discount_amount tax_amount supply_amount tax_exempt_amount total_amount".split()
        row = {
            "order_id": order_id,
            "source": as_text(get_first_non_null(order, "source|channel")),
            "order_state": as_text(
                get_first_non_null(order, "orderState|order_state|state", "UNKNOWN")
            ),
            **self.fields(order, as_text, "order_number"),
            **self.fields(
                order, self.time, "created_at completed_at cancelled_at updated_at"
            ),
            **{
                n: self.integer(
                    get_first_non_null(
                        amount_sources,
                        f"inner.{_to_camel_case(n)}|inner.{n}|outer.{_to_camel_case(n)}",
                    )
                )
                for n in amount_fields
            },
            "lines": [
                self.line(line)
                for line in as_list(
                    get_first_non_null(order, "lineItems|line_items|items")
                )
            ],
            "payments": [
                self.payment(payment, order_id)
                for payment in as_list(
                    get_first_non_null(order, "payments|paymentList")
                )
            ],
        }
        return row | {
            "reason": "NO_ID" if order_id is None else min(self.faults, default=None)
        }


def _to_camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)


class InMemoryStore:
    """Dictionary-backed store of orders, order lines and payments."""

    def __init__(
        self,
        orders: Iterable[dict] = (),
        lines: Iterable[dict] = (),
        payments: Iterable[dict] = (),
    ):
        self.orders = {
            row["order_id"]: row | {"change_type": "UNCHANGED"} for row in orders
        }
        self.payments = {
            row["payment_id"]: row | {"change_type": "UNCHANGED"} for row in payments
        }
        self._lines = group((row | {"origin": "STORED"} for row in lines), "order_id")

    @property
    def lines(self) -> list[dict]:
        return [line for lines in self._lines.values() for line in lines]

    def merge(self, versions: Iterable[dict]) -> list[dict]:
        """Merge order versions sequentially and return each with its merge decision."""
        history = []
        for version in versions:
            existing = self.orders.get(version["order_id"])
            incoming_ts = version["updated_at"]
            existing_ts = existing and existing["updated_at"]
            if existing is None or None in (incoming_ts, existing_ts):
                decision = "UNTIMED" if existing else "NEW"
            else:
                decision = (
                    "NEWER"
                    if incoming_ts > existing_ts
                    else "TIED" if incoming_ts == existing_ts else "STALE"
                )
            is_accepted = decision not in ("TIED", "STALE")
            history.append(
                version
                | {
                    "decision": decision,
                    "held_updated_at": existing_ts,
                    "is_accepted": is_accepted,
                }
            )
            if is_accepted:
                order_keys = {
                    name: version.get(name)
                    for name in ("order_id", "merchant_id", "business_date")
                }
                _upsert(self.orders, version["order_id"], version)
                self._lines[version["order_id"],] = [
                    line | order_keys | {"origin": "FEED"} for line in version["lines"]
                ]
                for payment in version["payments"]:
                    _upsert(self.payments, payment["payment_id"], payment | order_keys)
        return history

    def order_contents(self) -> list[dict]:
        payments = group(self.payments.values(), "order_id")
        return [
            order
            | {
                "lines_count": len(self._lines[key,]),
                "payments_count": len(payments[key,]),
            }
            | {
                "lines_amount": sum(
                    line["line_total_amount"] for line in self._lines[key,]
                )
            }
            | {"payments_amount": sum(payment["amount"] for payment in payments[key,])}
            for key, order in self.orders.items()
        ]


def _upsert(table: dict, key: str, row: dict) -> None:
    is_new = table.get(key, {}).get("change_type", "INSERTED") == "INSERTED"
    table[key] = row | {"change_type": "INSERTED" if is_new else "UPDATED"}


class Model:
    """Reference model that derives expected results from the tables in a data directory."""

    def __init__(self, data_dir: str):
        self.table = cache(lambda name: read_rows(data_dir, name))
        self.merchants = {row["merchant_id"]: row for row in self.table("merchants")}
        self.active = [key for key, row in self.merchants.items() if row["is_active"]]
        self.hours = cache(
            lambda merchant_id: Hours.of(self.merchants.get(merchant_id, {}))
        )
        self.loaded = {
            place(run) for run in self.table("batch_runs") if run["status"] == "SUCCESS"
        }

    @classmethod
    @cache
    def of(cls, data_dir: str) -> "Model":
        return cls(data_dir)

    def store(self) -> InMemoryStore:
        return InMemoryStore(
            *map(self.table, ("pos_orders", "pos_order_lines", "pos_payments"))
        )

    def merged_store(self) -> InMemoryStore:
        store = self.store()
        store.merge(self.usable)
        return store

    @cached_property
    def pages(self) -> list[dict]:
        """Parsed pages, deduplicated by page ID and sorted by arrival time."""
        pages_by_id = {page["page_id"]: page for page in self.table("order_pages")}
        return sorted(
            map(_parse_page, pages_by_id.values()),
            key=lambda page: (page["landed_at"], page["page_id"]),
        )

    @cached_property
    def copies(self) -> list[dict]:
        versions = []
        for page in self.pages:
            for position, order in enumerate(page["orders"]):
                trading_date = page["range_end"] and self.hours(
                    page["merchant_id"]
                ).trading_date(order)
                version = {
                    name: page[name] for name in ("page_id", "merchant_id", "landed_at")
                }
                version |= {
                    "page": page,
                    "order_pos": position,
                    "json": order,
                    "business_date": trading_date or page["business_date"],
                }
                version |= OrderParser().order(order)
                versions.append(
                    version
                    if version["business_date"] in page["dates"]
                    else version | {"reason": "OUT_OF_RANGE"}
                )
        return versions

    @cached_property
    def usable(self) -> list[dict]:
        return [version for version in self.copies if not version["reason"]]

    @cached_property
    def in_range(self) -> list[dict]:
        return [
            version for version in self.copies if version["reason"] != "OUT_OF_RANGE"
        ]

    @cached_property
    def fetches(self) -> list[dict]:
        fetches = []
        for pages in group(
            self.pages, "fetch_id", "merchant_id", "business_date", "range_end"
        ).values():
            valid_pages = [page for page in pages if page["is_good"] and page["number"]]
            page_numbers = {page["number"] for page in valid_pages}
            final_pages = [page["number"] for page in valid_pages if page["is_final"]]
            missing_count = max(page_numbers, default=0) - len(page_numbers)
            if any(
                page_numbers.issuperset(range(1, final_page))
                for final_page in final_pages
            ):
                status = "COMPLETE"
            else:
                status = (
                    "GAP"
                    if missing_count
                    else "UNFINISHED" if page_numbers else "NO_PAGES"
                )
            fetch = {
                "pages_count": len(page_numbers),
                "last_page": max(page_numbers, default=0),
                "missing_pages": missing_count,
            }
            fetch |= {
                "final_page": min(final_pages, default=None),
                "orders_count": sum(len(page["orders"]) for page in valid_pages),
            }
            fetches.append(pages[0] | fetch | {"verdict": status})
        return fetches

    @cached_property
    def notices(self) -> list[dict]:
        """Valid webhook events in arrival order, using only the first delivery of each."""
        deliveries = sorted(
            self.table("order_webhooks"),
            key=lambda row: (row["received_at"], row["delivery_id"]),
        )
        events = []
        for (webhook_id,), (first_delivery, *_) in group(
            deliveries, "webhook_id"
        ).items():
            order = parse_json_as(first_delivery["payload"], dict)
            event = first_delivery | OrderParser().order(order) | {"json": order}
            if (
                webhook_id is not None
                and first_delivery["merchant_id"] is not None
                and not event["reason"]
            ):
                events.append(event)
        return events

    def load(
        self, merchant_dates: Iterable[tuple[int, date]]
    ) -> tuple[InMemoryStore, list[dict]]:
        """Load the given (merchant ID, business date) pairs and return the store and a result for each pair."""
        merchant_dates = set(merchant_dates)
        complete_fetches = (
            fetch for fetch in self.fetches if fetch["verdict"] == "COMPLETE"
        )
        fetched_keys = {
            (fetch["merchant_id"], day)
            for fetch in complete_fetches
            for day in fetch["dates"]
        }
        loadable_keys = merchant_dates & fetched_keys - {
            place(version)
            for version in self.copies
            if version["reason"] in MALFORMED_ERROR_CODES
        }
        store = self.store()
        store.merge(
            version for version in self.usable if place(version) in loadable_keys
        )
        orders, lines, payments = (
            group(
                (row for row in rows if place(row) in loadable_keys),
                "merchant_id",
                "business_date",
            )
            for rows in (store.orders.values(), store.lines, store.payments.values())
        )
        return store, [
            {
                "merchant_id": key[0],
                "business_date": key[1],
                "status": "SUCCESS" if key in loadable_keys else "FAILED",
            }
            | {
                "orders_count": len(orders[key]),
                "lines_count": len(lines[key]),
                "payments_count": len(payments[key]),
            }
            | {"total_amount": sum(order["total_amount"] for order in orders[key])}
            for key in merchant_dates
        ]


def _parse_page(page: dict) -> dict:
    body = parse_json_as(page["response_body"], dict)
    is_valid = page["http_status"] == 200 and body is not None
    page_number = get_first_non_null(
        parse_json_as(page["request_params"], dict), "page"
    )
    page_number = (
        int(page_number)
        if type(page_number) in (int, float)
        and page_number % 1 == 0
        and 0 < page_number < 2**31
        else None
    )
    keys = ["orders", "content", "items", "data"]
    candidates = (
        get_first_non_null(body, path)
        for path in ["success", *(f"success.{key}" for key in keys), *keys]
    )
    orders = next(
        (value for value in candidates if is_valid and isinstance(value, list)), []
    )
    pagination = (
        body["success"]
        if isinstance(get_first_non_null(body, "success"), dict)
        else body
    )
    total_pages = get_first_non_null(pagination, "totalPages")
    is_final = (
        not orders
        or get_first_non_null(pagination, "hasNext") is False
        or type(total_pages) in (int, float)
        and 0 < total_pages <= (page_number or 0)
    )
    dates = date_range(
        page["business_date"], page["range_end"] or page["business_date"]
    )
    return page | {
        "body": body,
        "is_good": is_valid,
        "number": page_number,
        "orders": orders,
        "is_final": is_final,
        "dates": dates,
    }
