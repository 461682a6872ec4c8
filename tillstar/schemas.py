"""Schemas for all warehouse inputs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A daily CSV feed: its name and its columns, in file order, with their SQL types."""

    name: str
    columns: dict[str, str]

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def table(self) -> str:
        return f"raw_{self.name}"


SALES = Feed(
    "sales",
    {
        "transaction_id": "string",
        "store_id": "string",
        "sku": "string",
        "qty": "bigint",
        "unit_price": "double",
        "discount": "double",
        "sold_at": "timestamp",
    },
)
INVENTORY = Feed(
    "inventory",
    {
        "store_id": "string",
        "sku": "string",
        "units_on_hand": "bigint",
        "units_in_transit": "bigint",
        "snapshot_date": "date",
    },
)
PRODUCT_MASTER = Feed(
    "product_master",
    {
        "sku": "string",
        "product_name": "string",
        "brand": "string",
        "category": "string",
        "pack_size": "bigint",
    },
)
FEEDS = {feed.name: feed for feed in (SALES, INVENTORY, PRODUCT_MASTER)}

POS_EVENT = {
    "transaction_id": "string",
    "store_id": "string",
    "sku": "string",
    "qty": "bigint",
    "price": "double",
    "event_ts": "timestamp",
}
POS_MESSAGE = {"message_id": "bigint", "publish_ts": "timestamp", "payload": "binary"}
LANDING_LINE = {
    "line_id": "bigint",
    "feed": "string",
    "file_date": "date",
    "delivery": "int",
    "line_text": "string",
}
SHELF_AUDIT = {
    "audit_id": "bigint",
    "store_id": "string",
    "sku": "string",
    "audit_date": "date",
    "units_found": "bigint",
}

RAW_TABLES = {
    **{feed.table: {**feed.columns, "load_date": "date"} for feed in FEEDS.values()},
    "raw_stream_pos": POS_EVENT,
}
INPUT_TABLES = {
    **RAW_TABLES,
    "pos_messages": POS_MESSAGE,
    "landing_lines": LANDING_LINE,
    "shelf_audits": SHELF_AUDIT,
}

# The product categories that the business recognises.
ACCEPTED_CATEGORIES = ("oral_care", "home_care", "personal_care")


def quoted(name: str) -> str:
    """Quote a column or table name as a Spark SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
