"""Parse order JSON into typed columns with nested lines and payments, resolving key aliases.

Malformed input never raises. Invalid integers become null and invalid timestamps become a sentinel
value; ``with_order_fields`` reports both as a ``fault`` on the whole order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import clock_reading
from tillbook.functions.evaluation import once, with_computed_columns
from tillbook.functions.json_values import Json, coalesce_variants, build_struct_type
from tillbook.functions.states import UNDEFINED, UNKNOWN
from tillbook.functions.text import non_empty, default_if_empty

type TimeReader = Callable[[Column], Column]

# The feed's key aliases in priority order. Fields not listed use their camelCase key, then their snake_case name.
KEY_ALIASES = {
    "order_id": ("orderId", "order_id", "id"),
    "source": ("source", "channel"),
    "order_state": ("orderState", "order_state", "state"),
    "order_time": ("createdAt", "created_at", "openedAt"),
    "amounts": ("amounts", "amount", "chargePrice"),
    "lines": ("lineItems", "line_items", "items"),
    "item_title": ("itemTitle", "item_title", "title", "name", "item.title"),
    "item_code": ("itemCode", "item_code", "code", "item.code"),
    "category_title": (
        "categoryTitle",
        "category_title",
        "category",
        "item.category.title",
    ),
    "quantity": ("quantity", "qty"),
    "unit_price": ("unitPrice", "unit_price", "itemPrice.priceValue"),
    "option_price": ("priceValue", "amount"),
    "applied_discount": ("discountAmount", "amount"),
    "wrapped_amount": ("value", "amount", "priceValue"),
    "payments": ("payments", "paymentList"),
    "payment_id": ("paymentId", "payment_id", "id"),
    "state": ("state", "paymentState"),
    "payment_method": ("paymentMethod", "payment_method", "method"),
    "amount": ("amount", "paymentAmount"),
}

ORDER_STRING_FIELDS = ("order_id", "source", "order_state", "order_number")
ORDER_AMOUNT_FIELDS = (
    "list_price",
    "discount_amount",
    "tax_amount",
    "supply_amount",
    "tax_exempt_amount",
    "total_amount",
)
ORDER_TIMESTAMP_FIELDS = ("created_at", "completed_at", "cancelled_at", "updated_at")
LINE_STRING_FIELDS = ("item_title", "item_code", "dining_option")
LINE_AMOUNT_FIELDS = (
    "quantity",
    "unit_price",
    "option_amount",
    "line_discount_amount",
    "line_total_amount",
)
PAYMENT_STRING_FIELDS = (
    "payment_id",
    "state",
    "source_type",
    "payment_method",
    "approved_no",
)
PAYMENT_AMOUNT_FIELDS = ("amount", "tax_amount", "supply_amount", "tax_exempt_amount")
PAYMENT_TIMESTAMP_FIELDS = ("approved_at", "cancelled_at", "created_at", "updated_at")

# No valid timestamp falls in year 0, so it can mark a value that is present but unparseable.
_INVALID_TIMESTAMP_SENTINEL = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def get_key_aliases(name: str) -> tuple[str, ...]:
    first, *rest = name.split("_")
    camel_case = first + "".join(word.title() for word in rest)
    return KEY_ALIASES.get(name, (camel_case, name))


def get_text_keys() -> list[str]:
    """Return the JSON keys of string fields. Numbers under these keys must keep their original text when parsed."""
    field_names = (
        *ORDER_STRING_FIELDS,
        *LINE_STRING_FIELDS,
        "category_title",
        *PAYMENT_STRING_FIELDS,
    )
    return sorted(
        {
            path.rpartition(".")[2]
            for name in field_names
            for path in get_key_aliases(name)
        }
    )


def order_summary_schema() -> str:
    """Return the schema to cast an order to before passing it to ``outline``."""
    string_fields = dict.fromkeys(
        get_key_aliases("order_id") + get_key_aliases("order_time"), "string"
    )
    return build_struct_type(string_fields | {"payments": "array<struct<>>"})


def outline(keys: Column) -> Column:
    """Extract an order's ID, order time and listed payment count without validating the order."""
    order = _Fields(keys)
    payment_count = F.array_size(keys["payments"])
    return _named_struct(
        {
            "order_id": _valid_id(order),
            "order_time": _order_time(order),
            "payments_listed": payment_count,
        }
    )


def get_order_array(order: Json, name: str) -> Column:
    """Return an order's raw ``lines`` or ``payments`` array, or null if it has no such array."""
    return Json(
        coalesce_variants(*(order.get(key, "variant") for key in get_key_aliases(name)))
    ).get("", "array<variant>")


def with_order_fields(
    rows: DataFrame, read_time: TimeReader = clock_reading
) -> DataFrame:
    """Parse the VARIANT column ``order`` into header columns, ``lines``, ``payments`` and ``fault``.

    ``fault`` is null for a valid order, otherwise NO_ID, BAD_INTEGER or BAD_TIME. For an invalid order,
    only the ID is reliable.
    """
    return with_computed_columns(rows, _parse_and_validate_order(read_time))


def _build_struct_schema(texts: Sequence[str] = (), values: Sequence[str] = ()) -> str:
    """Build a struct schema covering every alias of the given fields: ``texts`` as STRING, ``values`` as VARIANT."""
    field_types = dict.fromkeys(texts, "string") | dict.fromkeys(values, "variant")
    return build_struct_type(
        {
            path: data_type
            for name, data_type in field_types.items()
            for path in get_key_aliases(name)
        }
    )


@dataclass(frozen=True)
class _Fields:
    """Accessor for a JSON object cast to a ``_build_struct_schema`` type. Fields resolve to their first non-null alias."""

    keys: Column

    def text(self, name: str) -> Column:
        return F.coalesce(*self.spellings(name))

    def value(self, name: str) -> Json:
        return Json(coalesce_variants(*self.spellings(name)))

    def elements(
        self,
        name: str,
        element_schema: str,
        parse_element: Callable[["_Fields"], Column],
    ) -> Column:
        """Parse each element of an array field. Non-array values and non-object elements are treated as empty."""
        elements = F.transform(
            self.value(name).get("", f"array<{element_schema}>"),
            lambda keys: parse_element(_Fields(keys)),
        )
        return F.coalesce(elements, F.array())

    def time(self, name: str, read_time: TimeReader) -> Column:
        text = self.text(name)
        return F.when(
            text != "", F.coalesce(read_time(text), F.expr(_INVALID_TIMESTAMP_SENTINEL))
        )

    def spellings(self, name: str) -> list[Column]:
        return [
            reduce(lambda column, key: column[key], path.split("."), self.keys)
            for path in get_key_aliases(name)
        ]


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _order_time(order: _Fields) -> Column:
    """Return the raw timestamp string that determines the business date. Empty strings fall back to the next alias."""
    return F.coalesce(*map(non_empty, order.spellings("order_time")))


def _valid_id(order: _Fields) -> Column:
    order_id = order.text("order_id")
    return F.when(~order_id.isin("", "None"), order_id)


@cache
def _parse_and_validate_order(read_time: TimeReader) -> Column:
    order_schema = _build_struct_schema(
        texts=[*ORDER_STRING_FIELDS, "order_time", *ORDER_TIMESTAMP_FIELDS],
        values=["amounts", *ORDER_AMOUNT_FIELDS, "lines", "payments"],
    )

    def parse_fields(order: Column) -> Column:
        amounts = (
            _Fields(order)
            .value("amounts")
            .get("", _build_struct_schema(values=ORDER_AMOUNT_FIELDS))
        )
        return once(
            amounts, lambda keys: _parse_order(_Fields(order), _Fields(keys), read_time)
        )

    parsed_order = once(Json(F.col("order")).get("", order_schema), parse_fields)
    return once(
        parsed_order,
        lambda order: order.withField("fault", _order_rejection_reason(order)),
    )


def _parse_order(order: _Fields, amounts: _Fields, read_time: TimeReader) -> Column:
    order_id = _valid_id(order)

    def parse_amount(name: str) -> Column:
        return Json(
            F.coalesce(
                amounts.value(name).variant, order.keys[get_key_aliases(name)[0]]
            )
        ).integer()

    line_schema = _build_struct_schema(
        texts=LINE_STRING_FIELDS,
        values=[
            "category_title",
            *LINE_AMOUNT_FIELDS,
            "option_choices",
            "applied_discounts",
        ],
    )
    payment_schema = _build_struct_schema(
        texts=[*PAYMENT_STRING_FIELDS, *PAYMENT_TIMESTAMP_FIELDS],
        values=PAYMENT_AMOUNT_FIELDS,
    )
    return _named_struct(
        {
            "order_id": order_id,
            "source": order.text("source"),
            "order_state": F.coalesce(order.text("order_state"), F.lit(UNKNOWN)),
            "order_number": order.text("order_number"),
            "order_time": _order_time(order),
            **{name: order.time(name, read_time) for name in ORDER_TIMESTAMP_FIELDS},
            **{name: parse_amount(name) for name in ORDER_AMOUNT_FIELDS},
            "lines": F.transform(
                order.elements("lines", line_schema, _parse_line), _with_derived_total
            ),
            "payments": order.elements(
                "payments",
                payment_schema,
                lambda payment: _payment(payment, order_id, read_time),
            ),
        }
    )


def _parse_line(line: _Fields) -> Column:
    def resolve_adjustment_total(
        total_field: str, array_field: str, amount_field: str
    ) -> Column:
        reported_total = line.value(total_field).integer()
        adjustments = line.elements(
            array_field,
            _build_struct_schema(values=[amount_field]),
            lambda adjustment: _unwrap_adjustment(adjustment, amount_field),
        )
        derived_total = F.aggregate(
            adjustments,
            F.lit(0).cast("long"),
            lambda acc, adjustment: F.try_add(acc, _adjustment_amount(adjustment)),
        )
        return F.when(reported_total == 0, derived_total).otherwise(reported_total)

    category = line.value("category_title")
    category_title = F.when(category.is_object(), category.text("title")).otherwise(
        category.text()
    )
    return _named_struct(
        {
            "item_title": default_if_empty(line.text("item_title"), UNKNOWN),
            "item_code": line.text("item_code"),
            "category_title": default_if_empty(category_title, UNKNOWN),
            "dining_option": line.text("dining_option"),
            "quantity": line.value("quantity").integer(),
            "unit_price": line.value("unit_price").integer(),
            "option_amount": resolve_adjustment_total(
                "option_amount", "option_choices", "option_price"
            ),
            "line_discount_amount": resolve_adjustment_total(
                "line_discount_amount", "applied_discounts", "applied_discount"
            ),
            "line_total_amount": line.value("line_total_amount").integer(),
        }
    )


def _unwrap_adjustment(adjustment: _Fields, name: str) -> Column:
    """Return a struct of an option or discount's value, unwrapped if nested in an object, and its raw ``amount``."""
    raw_value = adjustment.value(name)
    wrapper = _Fields(
        raw_value.get("", _build_struct_schema(values=["wrapped_amount"]))
    )
    value = F.when(
        raw_value.is_object(), wrapper.value("wrapped_amount").variant
    ).otherwise(raw_value.variant)
    return _named_struct({"value": value, "amount": adjustment.keys["amount"]})


def _adjustment_amount(adjustment: Column) -> Column:
    """A missing value, or the number 0, gives way to ``amount.value``."""
    value = adjustment["value"]
    is_null_or_zero = value.isNull() | (Json(value).number("") == 0)
    return Json(
        F.when(
            is_null_or_zero, Json(adjustment["amount"]).get("value", "variant")
        ).otherwise(value)
    ).integer()


def _with_derived_total(line: Column) -> Column:
    gross = F.try_multiply(
        F.try_add(line["unit_price"], line["option_amount"]), line["quantity"]
    )
    net = F.try_subtract(gross, line["line_discount_amount"])
    reported_total = line["line_total_amount"]
    derived_total = F.when(net < 0, 0).otherwise(net)
    return line.withField(
        "line_total_amount",
        F.when(reported_total == 0, derived_total).otherwise(reported_total),
    )


def _payment(payment: _Fields, order_id: Column, read_time: TimeReader) -> Column:
    return _named_struct(
        {
            "payment_id": F.coalesce(
                payment.text("payment_id"), F.concat(order_id, F.lit("-payment"))
            ),
            "state": F.coalesce(payment.text("state"), F.lit(UNKNOWN)),
            "source_type": default_if_empty(payment.text("source_type"), UNDEFINED),
            "payment_method": default_if_empty(
                payment.text("payment_method"), UNDEFINED
            ),
            **{name: payment.value(name).integer() for name in PAYMENT_AMOUNT_FIELDS},
            "approved_no": payment.text("approved_no"),
            **{
                name: payment.time(name, read_time) for name in PAYMENT_TIMESTAMP_FIELDS
            },
        }
    )


def _order_rejection_reason(order: Column) -> Column:
    def has_invalid_integer(record: Column, field_names: tuple[str, ...]) -> Column:
        return F.greatest(*(record[name].isNull() for name in field_names))

    def has_invalid_timestamp(record: Column, field_names: tuple[str, ...]) -> Column:
        return F.least(*(record[name] for name in field_names)) == F.expr(
            _INVALID_TIMESTAMP_SENTINEL
        )

    any_invalid_integer = (
        has_invalid_integer(order, ORDER_AMOUNT_FIELDS)
        | F.exists(
            order["lines"], lambda line: has_invalid_integer(line, LINE_AMOUNT_FIELDS)
        )
        | F.exists(
            order["payments"],
            lambda payment: has_invalid_integer(payment, PAYMENT_AMOUNT_FIELDS),
        )
    )
    any_invalid_payment_timestamp = F.exists(
        order["payments"],
        lambda payment: has_invalid_timestamp(payment, PAYMENT_TIMESTAMP_FIELDS),
    )
    return (
        F.when(order["order_id"].isNull(), "NO_ID")
        .when(any_invalid_integer, "BAD_INTEGER")
        .when(
            has_invalid_timestamp(order, ORDER_TIMESTAMP_FIELDS)
            | any_invalid_payment_timestamp,
            "BAD_TIME",
        )
    )
