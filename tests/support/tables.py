"""Helpers for building small Parquet input tables from row dictionaries."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.sources import schemas

INPUT_TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table) and table.is_input
}

DAY = date(2025, 3, 31)
NOON = datetime(2025, 3, 31, 3)

# Maps each SQL type to its Arrow type and the default used when a row omits a NOT NULL column.
_TYPES_AND_DEFAULTS = {
    "BIGINT": (pa.int64(), 0),
    "INT": (pa.int32(), 0),
    "STRING": (pa.string(), ""),
    "BOOLEAN": (pa.bool_(), True),
    "BINARY": (pa.binary(), b""),
    "DATE": (pa.date32(), DAY),
    "TIMESTAMP_NTZ": (pa.timestamp("us"), NOON),
}
_COLUMN_DEFAULTS = {
    "merchant_id": 1,
    "http_status": 200,
    "order_state": "COMPLETED",
    "status": "SUCCESS",
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    columns = {}
    for column, sql_type, required in re.findall(
        r"(\w+) ([A-Z_]+)( NOT NULL)?", INPUT_TABLES[name].ddl
    ):
        arrow_type, type_default = _TYPES_AND_DEFAULTS[sql_type]
        default = _COLUMN_DEFAULTS.get(column, type_default) if required else None
        columns[column] = pa.array(
            [row.get(column, default) for row in rows], arrow_type
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, rows_by_table.pop(name, []))
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
