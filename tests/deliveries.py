"""Spark-free reference implementation of loading a delivery into the raw tables."""

from datetime import datetime

from staycast.definitions import load_sql_definition
from staycast.sources.schemas import INTEGER, RAW_TABLES, TEXT, TIMESTAMP
from tests.support import group_rows_by, run_sql

PARSERS = {TEXT: str, INTEGER: int, TIMESTAMP: datetime.fromisoformat}


def read_delivery_rows(data_dir: str) -> dict[str, list[dict]]:
    """Return a delivery's typed rows, keyed by table name."""
    records_by_table = group_rows_by(
        run_sql(load_sql_definition("loaded_records"), data_dir), "target_table"
    )
    rows_by_table = {}
    for table in RAW_TABLES:
        rows_by_table[table.name] = [
            {
                field.name: None if text is None else PARSERS[field.type](text)
                for field, text in zip(table.fields, record["fields"], strict=True)
            }
            for record in records_by_table.get(table.name, [])
        ]
    return rows_by_table


def upsert_delivery(
    raw_tables: dict[str, list[dict]], delivery_tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Return the raw tables with delivered rows upserted by primary key, or appended if the table has no key."""
    tables = {}
    for table in RAW_TABLES:
        rows = raw_tables[table.name] + delivery_tables[table.name]
        tables[table.name] = (
            list({row[table.key]: row for row in rows}.values()) if table.key else rows
        )
    return tables
