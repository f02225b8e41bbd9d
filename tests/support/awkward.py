"""Generate small input tables that consist mostly of edge cases.

All data is synthetic, including the card numbers, approval numbers and malformed JSON. IDs and timestamps
have low cardinality to produce version conflicts, timestamp ties and payment IDs shared across orders.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.tables import write_tables

MERCHANTS = [
    (1, " A/B  Café! ", "Asia/Seoul", "09:00", "22:00", True),
    (2, "한 가게", "Europe/Berlin", "18:00", "01:30", True),
    (3, "!!!", "America/New_York", "02:30", "02:30", True),
    (4, 'It\'s "Ours", 100%', "Mars/Olympus", "9:00", "24:00", True),
    (5, "Closed", "UTC", "00:00", "23:59", False),
    (6, "Newcomer", "Australia/Sydney", "06:30", "15:00", True),
    (7, "No Orders", "+09:00", "", "22:00 ", True),
]
TRANSACTION_MERCHANT_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 99]
DATES = [
    date(2024, 12, 29) + timedelta(days)
    for days in (0, 1, 2, 3, 61, 69, 70, 77, 84, 85, 90, 91, 92, 93)
]
TITLES = [
    "Bread",
    "bread",
    "Tea",
    'Pie, 12"',
    "Soup\n(hot)",
    "Jam\r\n",
    " 국수 ",
    "🌶",
    "\uffee",
    "",
    "UNKNOWN",
]
CATEGORIES = ["Food", "Drink", "", "UNKNOWN"]
ORDER_STATES = ["COMPLETED"] * 4 + [
    "done",
    "Paid",
    "APPROVED",
    " PAID",
    "",
    "OPENED",
    "CANCELLED",
    "Partial_Canceled",
]
PAYMENT_STATES = ["APPROVED"] * 3 + ["", "READY", "cancelled", 'a "b",\r\nc\r']
METHODS = ["CARD", "card", "CASH", "", "UNDEFINED", " \\N "]


class EdgeCaseGenerator(random.Random):
    def one(self, *choices):
        return self.choice(choices)

    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def money(self) -> int:
        return self.one(0, 0, -500, 100, 1000, 1000, 2500, 5700, 90_000)

    def time(self, day: date) -> datetime:
        start = datetime(day.year, day.month, day.day)
        return start + timedelta(
            minutes=30 * self.randrange(54), microseconds=self.one(0, 0, 1, 999_999)
        )

    def version_time(self) -> datetime | None:
        return self.maybe(datetime(2025, 3, 30, self.randrange(5), 30), 0.8)

    def time_text(self, timestamp: datetime | None) -> str | None:
        if self.random() < 0.004:
            return self.one(
                "pending",
                "2025-02-30T10:00:00",
                "2025-03-01",
                "2025-03-01T10:00:00+0900",
                17,
                "2025-03-01T10:00:00\n",
            )
        if timestamp is None:
            return self.one(None, "")
        nano_digits = "789" if timestamp.microsecond else ""
        return (
            timestamp.isoformat(self.one("T", " "))
            + nano_digits
            + self.one("", "Z", "+09:00", "-00:30", "+02:00")
        )

    def number(self):
        if self.random() < 0.003:
            return self.one("12.5", "1,200", " 7", True, {"value": 1}, [], 2**63, "1e3")
        return self.one(
            self.money(), self.money(), 2, "12", "-3", "+4", "", None, 12.9, -0.9, 1e3
        )

    def keyed(self, **fields) -> dict:
        """Key each field by one of its ``__``-separated aliases, sometimes adding earlier nulls or a later decoy."""
        result = {}
        for aliases, value in fields.items():
            keys = aliases.split("__")
            key_index = self.randrange(len(keys))
            result |= {key: None for key in keys[:key_index] if self.random() < 0.2}
            if self.random() < 0.95:
                result[keys[key_index]] = value
                if value is not None and keys[key_index + 1 :] and self.random() < 0.2:
                    result[keys[-1]] = "decoy"
        return result

    def parts(self, key: str):
        variants = [
            {key: self.number()},
            {key: 0, "amount": {"value": 7}},
            {key: "0", "amount": {"value": 7}},
        ]
        variants += [
            {"amount": {"priceValue": 5}},
            {key: {"amount": 3}},
            {key: {}},
            {"amount": 9},
            "text",
            None,
        ]
        return self.one(
            self.sample(variants, self.randrange(4)),
            self.sample(variants, 2),
            None,
            {"amount": 1},
        )

    def line(self):
        category = self.one(*CATEGORIES, {"title": "Nested"}, {"name": "x"}, None)
        nested = {
            "item": {"title": "Inner", "code": 77, "category": {"title": "Deep"}},
            "itemPrice": {"priceValue": 40},
        }
        return self.keyed(
            itemTitle__item_title__title__name=self.one(*TITLES, None, 5, False),
            itemCode__item_code__code=self.one("K1", "", None),
            categoryTitle__category_title__category=category,
            diningOption__dining_option=self.maybe("DINE_IN"),
            quantity__qty=self.number(),
            unitPrice__unit_price=self.number(),
            optionAmount__option_amount=self.one(0, None, self.number()),
            optionChoices__option_choices=self.parts("priceValue"),
            lineDiscountAmount__line_discount_amount=self.one(0, "", self.number()),
            appliedDiscounts__applied_discounts=self.parts("discountAmount"),
            lineTotalAmount__line_total_amount=self.one(0, None, self.number()),
        ) | self.one({}, nested, {"item": "flat"})

    def payment(self, day: date) -> dict:
        return self.keyed(
            paymentId__payment_id__id=self.maybe(
                self.one(f"p{self.randrange(400)}", f"p{self.randrange(400)}", 7)
            ),
            state__paymentState=self.maybe(self.choice(PAYMENT_STATES)),
            sourceType__source_type=self.one("POS", "", None),
            paymentMethod__payment_method__method=self.maybe(self.choice(METHODS)),
            amount__paymentAmount=self.number(),
            taxAmount__tax_amount=self.number(),
            approvedNo__approved_no=self.one(
                "00001111", "12", "", None, 123456789012345678901234567890, '🌶"\\\n🌶🌶'
            ),
            cardNo__card_no=self.one("0000-1111-2222-3333", None, 4321, True),
            approvedAt__approved_at=self.time_text(self.maybe(self.time(day))),
            updatedAt__updated_at=self.time_text(None),
        )

    def order(self, day: date):
        if self.random() < 0.03:
            return self.one(None, 5, "order", [], {})
        amounts = self.keyed(
            listPrice__list_price=self.number(), totalAmount__total_amount=self.number()
        )
        lines = [
            self.line() if self.random() < 0.95 else self.one(None, 3)
            for _ in range(self.randrange(4))
        ]
        payments = [
            self.payment(day) if self.random() < 0.95 else "cash"
            for _ in range(self.randrange(3))
        ]
        order_id = self.one(
            *[f"o{self.randrange(260, 340)}"] * 9,
            self.randrange(3),
            self.one("", "None", None),
        )
        return self.keyed(
            orderId__order_id__id=order_id,
            source__channel=self.one("POS", "", None, {"a": [1, "b"]}),
            orderState__order_state__state=self.maybe(self.choice(ORDER_STATES)),
            orderNumber__order_number=self.one("001", 2, None),
            createdAt__created_at=self.time_text(self.maybe(self.time(day))),
            openedAt=self.time_text(self.maybe(self.time(day), 0.3)),
            cancelledAt__cancelled_at=self.time_text(self.maybe(self.time(day), 0.2)),
            updatedAt__updated_at=self.time_text(self.version_time()),
            amounts__amount__chargePrice=self.one(amounts, amounts, amounts, 5, None),
            totalAmount=self.number(),
            discount_amount="ignored",
            lineItems__line_items__items=self.one(lines, lines, lines, {}, None),
            payments__paymentList=self.one(payments, payments, payments, "none", None),
            memo=self.one(
                'says "cardNo": "1234567"',
                {'x"cardNo': "1234567", "deep": [{"card_no": "7654321"}]},
            ),
        )

    def body(self, orders: list, is_last: bool, page_number: int) -> str:
        pagination = self.one(
            {"hasNext": not is_last}, {"totalPages": page_number + (not is_last)}
        )
        if self.random() < 0.06:
            pagination = self.one(
                {"hasNext": "false"},
                {"hasNext": 0},
                {"totalPages": "1"},
                {"totalPages": 0},
            )
        payload = (
            {"orders": {"count": 1}}
            | {self.one("orders", "content", "items", "data"): orders}
            | pagination
        )
        envelope = self.one(
            payload,
            {"success": payload, "hasNext": False},
            {"success": orders, "data": [1]} | pagination,
        )
        extra = self.one({}, {"resultType": "SUCCESS"}, {"resultType": 1})
        return json.dumps(
            envelope | extra,
            ensure_ascii=self.one(True, False),
            indent=self.one(None, 1),
        )

    def pages(self) -> list[dict]:
        pages = []
        for fetch_index in range(150):
            day, page_count = self.choice(DATES), self.one(1, 1, 2, 3)
            range_days = self.one(None, None, None, 0, 1, 3, -1)
            fetch_fields = {
                "fetch_id": fetch_index // 2,
                "merchant_id": self.choice(TRANSACTION_MERCHANT_IDS),
                "business_date": day,
            }
            fetch_fields["range_end"] = (
                None if range_days is None else day + timedelta(range_days)
            )
            for page_number in range(1, page_count + 1):
                orders = [
                    self.order(day + timedelta(self.randrange(2)))
                    for _ in range(self.one(0, 1, 2, 3, 4))
                ]
                body = self.body(orders, page_number == page_count, page_number)
                responses = [(200, body)] * (self.random() < 0.93)
                for _ in range(self.one(0, 0, 0, 0, 0, 1, 4)):
                    malformed_body = self.one(
                        None,
                        "",
                        "<html>" + "🌶" * 600,
                        body[:-9],
                        body + " x",
                        body + body,
                        "[]",
                        "null",
                    )
                    responses.append(
                        self.one(
                            (200, malformed_body),
                            (
                                self.one(302, 400, 401, 429, 503),
                                self.one(body, malformed_body),
                            ),
                        )
                    )
                for status, text in responses:
                    requested_page = self.one(
                        *[page_number] * 20,
                        float(page_number),
                        self.one(str(page_number), 1.5, 0, 2**31, None),
                    )
                    landed_at = datetime(2025, 3, 1) + timedelta(
                        seconds=20 * self.randrange(-6, 9),
                        microseconds=self.one(0, 0, 7),
                    )
                    page = {
                        "page_id": self.randrange(10**12),
                        "request_params": json.dumps({"page": requested_page}),
                    }
                    page |= {
                        "http_status": status,
                        "response_body": text,
                        "event_id": self.maybe("ev"),
                        "landed_at": landed_at,
                    }
                    pages += [fetch_fields | page] * self.one(1, 1, 1, 1, 2)
        return pages

    def store(self) -> dict[str, list[dict]]:
        orders, lines, payments = [], [], []
        for index in range(300):
            day = self.choice(DATES)
            order_keys = {
                "order_id": f"o{index}",
                "merchant_id": self.choice(TRANSACTION_MERCHANT_IDS),
                "business_date": day,
            }
            total = self.money()
            if self.random() < 0.95:
                amounts = {
                    "list_price": self.money(),
                    "discount_amount": self.one(0, 0, 150, -150),
                    "total_amount": total,
                }
                timestamps = {
                    "created_at": self.maybe(self.time(day)),
                    "updated_at": self.version_time(),
                }
                orders.append(
                    order_keys
                    | amounts
                    | timestamps
                    | {
                        "order_state": self.choice(ORDER_STATES),
                        "tax_amount": total // 10,
                    }
                )
            order_keys |= self.one(
                {}, {}, {}, {"merchant_id": 2, "business_date": self.choice(DATES)}
            )
            for _ in range(self.one(0, 1, 2, 3, 12)):
                item = {
                    "item_title": self.choice(TITLES),
                    "item_code": self.one("K", None),
                    "category_title": self.choice(CATEGORIES),
                }
                amounts = {
                    "quantity": self.one(-1, 0, 1, 7, 10),
                    "line_total_amount": self.money(),
                }
                for _ in range(self.one(1, 1, 1, 2)):
                    lines.append(
                        order_keys
                        | item
                        | amounts
                        | {
                            "line_id": len(lines),
                            "line_discount_amount": self.one(0, 0, 5, -5),
                        }
                    )
            for _ in range(self.one(0, 1, 1, 2)):
                string_fields = {
                    "state": self.choice(PAYMENT_STATES),
                    "payment_method": self.choice(METHODS),
                }
                string_fields |= {
                    "payment_id": f"p{len(payments)}",
                    "approved_no": self.one(None, "", "1234", "00001111", '🌶🌶🌶,\n"'),
                }
                amounts = {
                    "amount": self.one(total, total, 100),
                    "tax_amount": self.one(total // 10, total // 10, 1),
                }
                payments.append(
                    order_keys
                    | string_fields
                    | amounts
                    | {"approved_at": self.maybe(self.time(day))}
                )
        return {
            "pos_orders": orders,
            "pos_order_lines": lines,
            "pos_payments": payments,
        }

    def webhook(self, delivery_id: int) -> dict:
        day = self.choice(DATES[-3:])
        payload = json.dumps(self.order(day))
        return {
            "delivery_id": delivery_id,
            "webhook_id": self.maybe(
                self.one(*[f"w{self.randrange(200)}"] * 20, ""), 0.95
            ),
            "merchant_id": self.maybe(self.choice(TRANSACTION_MERCHANT_IDS[:5]), 0.95),
            "event_type": self.maybe(
                self.one(
                    "ORDER_OPENED",
                    "ORDER_COMPLETED",
                    "ORDER_COMPLETED",
                    "ORDER_UPDATED",
                )
            ),
            "occurred_at": self.maybe(
                datetime(2025, 3, 9, 1)
                + timedelta(minutes=self.one(0, 59, 60, 61, 90, 119, 240))
            ),
            "received_at": datetime(2025, 4, 1)
            + timedelta(seconds=20 * self.randrange(12)),
            "payload": self.one(*[payload] * 20, payload[:-1], None),
        }

    def run(self, index: int) -> dict:
        merchant_id = self.one(1, 1, 2, 3, 4, 5, 99)
        day = self.choice(DATES[:-1])
        return {
            "run_id": f"r{index}",
            "merchant_id": merchant_id,
            "business_date": min(day, DATES[8]) if merchant_id == 3 else day,
            "status": self.one(
                "SUCCESS", "SUCCESS", "FAILED", "RUNNING", "PARTIAL_SUCCESS", "success"
            ),
            "started_at": datetime(2025, 4, 1, self.randrange(2)),
            "finished_at": self.maybe(
                self.one(self.time(day), datetime(2025, 4, 1, 5))
            ),
            "orders_count": self.randrange(4),
            "payments_count": self.randrange(4),
        }

    def report(self) -> tuple[dict, bytes | None]:
        period_type = self.one("daily", "weekly", "monthly", "yearly", "hourly")
        metadata = {
            "report_type": f"{period_type}_all_payments",
            "file_name": self.one("a.csv", "a.csv", "한 b.csv.gz", "", "x/y"),
        }
        bom = b"\xef\xbb\xbf"
        content = self.one(
            None,
            b"",
            bom,
            b"h\n",
            bom + b'h\n"a\nb"\n1',
            bom + b'h\n"open\n',
            b"\xff\n",
            b'h\n\n""\n',
        )
        return (
            metadata
            | {"merchant_id": self.one(1, 2, 99), "run_id": f"r{self.randrange(9)}"},
            content,
        )

    def files_and_uploads(self) -> dict[str, list[dict]]:
        files, uploads = [], {}
        for index in range(160):
            file, content = self.report()
            file |= {
                "file_id": index,
                "file_bytes": content,
                "target_folder_id": self.one("f1", "f2", None),
            }
            file |= {
                "period_type": file["report_type"].split("_")[0],
                "period_start": self.choice(DATES[1:4:2]),
            }
            files.append(
                file | {"exported_at": datetime(2025, 4, 1, self.randrange(3))}
            )

            upload, content = self.report()
            upload |= {
                "upload_id": f"u{index}",
                "business_date": self.choice(DATES[1:4:2]),
                "file_size_bytes": index,
            }
            upload |= {
                "checksum": hashlib.sha256(content or b"?").hexdigest(),
                "drive_folder_id": self.one("f1", "f2"),
            }
            upload |= {
                "drive_file_id": self.one(
                    "doc",
                    "disabled:a",
                    "uploads/a",
                    "/app/uploads/a",
                    " uploads/",
                    "Uploads/",
                )
            }
            upload |= {
                "status": self.one("SUCCESS", "SUCCESS", "FAILED"),
                "uploaded_at": datetime(2025, 4, 1, self.one(4, 5, 6)),
            }
            uploads[
                upload["merchant_id"],
                upload["business_date"],
                upload["report_type"],
                upload["checksum"],
            ] = upload
        return {"report_files": files, "report_uploads": list(uploads.values())}

    def config(self, config_id: int) -> dict:
        def generate_entry():
            valid = {
                "merchant_id": self.randrange(1, 12),
                "merchant_name": self.one("Shop", ""),
            }
            invalid_overrides = [
                {"merchant_id": value} for value in ("1", 1.0, True, None, 2**63)
            ]
            invalid_overrides += [
                {"merchant_name": None},
                {"merchant_name": 5},
                {"timeZone": "UTC"},
                {"is_active": "true"},
                {"timezone": 9},
            ]
            valid_overrides = [
                {"timezone": ""},
                {"is_active": False},
                {"drive_folder_id": None, "business_open_time": "late"},
            ]
            return self.one(
                valid,
                valid | self.choice(valid_overrides),
                valid | self.choice(invalid_overrides),
                self.one(None, 3, []),
            )

        text = json.dumps([generate_entry() for _ in range(self.randrange(8))])
        text = self.one(*[text] * 8, text[:-1], text + "]", None, "", "{}")
        return {
            "config_id": config_id,
            "loaded_at": datetime(2025, 3, self.one(1, 2)),
            "merchants_json": text,
        }

    def profile(self, profile_id: int) -> dict:
        names = {
            "name": self.one(f"Name {profile_id}", "", None, 5),
            "displayName": self.one(" Shown ", "", None),
        }
        body = json.dumps(
            self.one(
                names,
                {"success": names, "name": "Outer"},
                {"success": []} | names,
                [names],
            )
        )
        fetched_at = datetime(2025, 3, self.one(1, 2))
        return {
            "profile_id": profile_id,
            "merchant_id": self.randrange(1, 7),
            "fetched_at": fetched_at,
            "response_body": self.one(body, body, body[:-1]),
        }


def write_edge_case_tables(folder: Path, seed: int) -> str:
    generator = EdgeCaseGenerator(seed)
    columns = [
        "merchant_id",
        "merchant_name",
        "timezone",
        "business_open_time",
        "business_close_time",
        "is_active",
    ]
    return write_tables(
        folder,
        merchants=[dict(zip(columns, merchant, strict=True)) for merchant in MERCHANTS],
        merchant_configs=[generator.config(index) for index in range(20)],
        merchant_profiles=[generator.profile(index) for index in range(14)],
        order_pages=generator.pages(),
        order_webhooks=[generator.webhook(index) for index in range(400)],
        batch_runs=[generator.run(index) for index in range(110)],
        **generator.store(),
        **generator.files_and_uploads(),
    )
