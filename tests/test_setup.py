"""Tests for warehouse initialization and merchant configuration sync."""

from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.model import group, parse_json_as
from tests.support.tables import write_tables
from tillbook.plans import setup
from tillbook.sources.schemas import (
    CORE_TABLES,
    MERCHANTS,
    ORDER_LINES,
    ORDER_PAGES,
    ORDERS,
    REJECTED_CONFIGS,
)
from tillbook.sources.warehouse import Upsert, Warehouse, read_table


def test_init_loads_all_rows_and_is_idempotent(spark, data_dir, model, warehouse_dir):
    rows_by_table = {
        table: model.pages if table is ORDER_PAGES else model.table(table.name)
        for table in CORE_TABLES
    }
    grouping_keys = [
        {
            "table_name": table.name,
            "period": str(row.get("business_date", "all"))[:7],
            "merchant_id": row["merchant_id"],
        }
        for table, rows in rows_by_table.items()
        for row in rows
    ]
    expected = [
        rows[0]
        | {"rows_count": len(rows), "merchants_count": len(group(rows, "merchant_id"))}
        for rows in group(grouping_keys, "table_name", "period").values()
    ]
    for _ in range(2):
        assert_same_rows(setup.store_init(spark, data_dir, warehouse_dir), expected)
    for table, rows in rows_by_table.items():
        assert_same_rows(read_table(spark, warehouse_dir, table), rows)


def test_init_does_not_restore_deleted_rows(spark, tmp_path, warehouse_dir):
    data_dir = write_tables(tmp_path / "data", pos_order_lines=[{"line_id": 1}])
    setup.store_init(spark, data_dir, warehouse_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    warehouse.commit(
        Upsert(
            ORDER_LINES,
            warehouse.empty(ORDER_LINES),
            warehouse.read(ORDER_LINES).select("order_id"),
        )
    )
    assert setup.store_init(spark, data_dir, warehouse_dir).isEmpty()


def test_init_without_data_creates_empty_tables(spark, tmp_path, warehouse_dir):
    assert setup.store_init(spark, str(tmp_path), warehouse_dir).isEmpty()
    for table in CORE_TABLES:
        assert read_table(spark, warehouse_dir, table).schema == table.schema
        assert (
            spark.read.parquet(f"{warehouse_dir}/{table.name}").drop("write").schema
            == table.schema
        )


@pytest.mark.parametrize(
    ("orders", "complaint"),
    [
        ([{"order_id": "a"}, {"order_id": "a"}], "occurs 2 times"),
        ([{"order_id": "a", "order_state": None}], "null order_state"),
    ],
)
def test_init_writes_nothing_if_a_row_is_invalid(
    spark, tmp_path, warehouse_dir, orders, complaint
):
    with pytest.raises(setup.InvalidTableError, match=complaint):
        setup.store_init(
            spark, write_tables(tmp_path / "data", pos_orders=orders), warehouse_dir
        )
    assert not Path(warehouse_dir).exists()


def test_schema_validation_rejects_missing_columns_and_wrong_types(spark, tmp_path):
    orders = Warehouse.open(spark, str(tmp_path)).empty(ORDERS)
    with pytest.raises(setup.InvalidTableError, match="source.*total_amount"):
        setup.validate_schema(
            ORDERS,
            orders.drop("source").withColumn(
                "total_amount", orders.total_amount.cast("double")
            ),
        )


def test_merchant_config_sync(spark, data_dir, model, warehouse_dir):
    defaults = {
        "merchant_id": 0,
        "merchant_name": "",
        "business_number": "",
        "timezone": "Asia/Seoul",
        "is_active": True,
    }
    defaults |= {
        "business_open_time": "09:00",
        "business_close_time": "22:00",
        "drive_folder_id": "local-root",
    }

    merchants = dict(model.merchants)
    rejected_count = 0
    for config in sorted(
        model.table("merchant_configs"),
        key=lambda row: (row["loaded_at"], row["config_id"]),
    ):
        entries = parse_json_as(config["merchants_json"], list)
        for entry in [None] if entries is None else entries:
            has_known_keys = isinstance(entry, dict) and entry.keys() <= defaults.keys()
            overrides = (
                {key: value for key, value in entry.items() if value is not None}
                if has_known_keys
                else {}
            )
            has_valid_types = all(
                type(value) is type(defaults[key]) for key, value in overrides.items()
            )
            if (
                has_valid_types
                and "merchant_name" in overrides
                and abs(overrides.get("merchant_id", 2**63)) < 2**63
            ):
                merchants[overrides["merchant_id"]] = defaults | overrides
            else:
                rejected_count += 1

    def get_change_type(merchant_id: int) -> str:
        return (
            "INSERTED"
            if merchant_id not in model.merchants
            else (
                "UNCHANGED"
                if merchants[merchant_id] == model.merchants[merchant_id]
                else "UPDATED"
            )
        )

    expected = [
        row | {"change_type": get_change_type(merchant_id)}
        for merchant_id, row in merchants.items()
    ]
    assert_same_rows(
        setup.merchant_config_sync(spark, data_dir, warehouse_dir), expected
    )
    assert {
        row["change_type"]
        for row in collect_rows(
            setup.merchant_config_sync(spark, data_dir, warehouse_dir)
        )
    } == {"UNCHANGED"}
    assert_same_rows(read_table(spark, warehouse_dir, MERCHANTS), expected)
    assert read_table(spark, warehouse_dir, REJECTED_CONFIGS).count() == rejected_count
