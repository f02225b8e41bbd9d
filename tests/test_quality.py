"""Tests for the data written by the data quality jobs. Their return values are checked against reference SQL."""

from tests.support.compare import assert_same_rows
from tillbook.plans import quality
from tillbook.sources.schemas import ORDER_LINES, ORDERS
from tillbook.sources.warehouse import read_table


def test_discount_sign_repair_changes_only_signs(spark, data_dir, model, warehouse_dir):
    quality.discount_sign_repair(spark, data_dir, warehouse_dir)
    for table, column in [
        (ORDERS, "discount_amount"),
        (ORDER_LINES, "line_discount_amount"),
    ]:
        expected = [row | {column: abs(row[column])} for row in model.table(table.name)]
        assert_same_rows(read_table(spark, warehouse_dir, table), expected)
    assert quality.discount_sign_repair(spark, warehouse_dir).isEmpty()


def test_warnings_are_written_with_a_header(spark, data_dir, tmp_path):
    warnings = quality.data_quality_warnings(
        spark, data_dir, str(tmp_path / "warnings")
    )
    headers = {
        path.read_text().splitlines()[0] for path in tmp_path.glob("warnings/*.csv")
    }
    assert headers == {",".join(warnings.columns)}
