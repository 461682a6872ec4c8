"""Edge-case input rows. All data is synthetic, including the malformed records."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import timestamp_at, count, days_on, event, payload, product, sale
from tillstar.schemas import INVENTORY, SALES

LIVE_DAY = date(2026, 4, 8)

_SALES_ROWS = [
    # Ties are broken by each remaining column in order, with nulls last and strings compared by code point.
    sale("tie-1", store=None),
    sale("tie-1", store="\U0001f33f"),
    sale("tie-1", store="\uff21"),
    sale("tie-2", "b"),
    sale("tie-2", " C"),
    sale("tie-3", qty=None),
    sale("tie-3", qty=7),
    sale("tie-4", price=1.0000000001, discount=0.5),
    sale("tie-4", price=1.0000000002, discount=0.25),
    sale("untimed", time=None),
    sale("untimed", "B", time=timestamp_at("09:00")),
    sale("never-timed", time=None),
    # Null, blank and similar but distinct keys.
    sale(None),
    sale("no-sku", None, store="only-in-a-dropped-row"),
    sale("", "\u3000\t", store=""),
    sale("Tie-1 ", "\u00a0é\u2028", store="s1 "),
    sale("corrected", "A", store="only-in-a-superseded-row"),
    sale(
        "corrected",
        "B",
        time=timestamp_at("23:00", date(2026, 4, 4)),
        loaded=date(2026, 4, 4),
    ),
    sale("very-late", loaded=date(2026, 4, 5)),
    # Amounts at the precision limits of nine decimal places.
    sale("half-up", qty=3, price=1.1234567885, discount=-0.0000000005),
    sale("large", qty=7, price=12345678901.125),
    sale("free", qty=0, price=0.0, discount=None),
    sale("return", qty=-2),
    # Boundaries of the calendar's date range.
    sale("before", time=datetime(2023, 12, 31, 23, 59, 59)),
    sale("first", time=datetime(2024, 1, 1)),
    sale("last", time=datetime(2027, 12, 31, 23, 59, 59)),
    sale("after", time=datetime(2028, 1, 1)),
    sale("as-version-opens", time=timestamp_at("00:00", days_on(1))),
    *[sale(f"five-{i}", sku) for i in range(10) for sku in "VWXYZ"],
    *[sale(f"wide-{i}", f"W{sku}") for i in range(3) for sku in range(i, 140)],
]

_EVENT_ROWS = [
    event("tie-2", "c"),
    event("tie-3", qty=None),
    event("return", "B"),
    event("free", qty=0, price=None),
    event("pop-up", store="only-in-the-stream", time=None),
    event("half-up", qty=3, price=1.123456789, time=timestamp_at("10:05")),
    event("large", time=timestamp_at("09:54:59.999999")),
    event("first", time=datetime(2023, 12, 31, 23, 56)),
]

_INVENTORY_ROWS = [
    count(25),
    count(25, in_transit=None),
    count(None, in_transit=-1),
    count(0, days_on(1), in_transit=12),
    count(-3, days_on(2), in_transit=None),
    count(0, days_on(4), sku=" a "),
    count(None, days_on(5)),
    count(19, days_on(6)),
    count(20, days_on(30)),
    count(0, date(2026, 3, 31), sku="MONTH-END"),
    count(8, date(2026, 3, 31), sku="MONTH-END", in_transit=99),
    count(8, date(2026, 4, 1), sku="MONTH-END"),
    count(0, date(2026, 2, 28), sku="MONTH-END"),
    count(5, None),
    count(4, None),
    count(7, date(2000, 1, 1)),
    count(0, store="depot", sku=""),
    count(1, store=None),
    count(1, sku=None),
]

_PRODUCT_ROWS = [
    product("A"),
    product(" a", days_on(1), category=" HOME_CARE\u00a0"),
    product("A", days_on(1), name=None),
    product("A", days_on(3)),
    product("B", name=None, brand=None, category=None, pack=None),
    product("B", days_on(1), name=None, brand=None, category=None, pack=None),
    product("B", days_on(2), name=" ", brand=None, category="", pack=0),
    product(
        "é",
        name='two\nlines, "quoted" \\',
        brand="carriage\rreturn\r\n",
        category="CRÈME",
    ),
    product("#C", name="null", brand='"', category='""'),
    product(None, name=None, brand=None, category=None, pack=None),
]


def _live_timestamp(time_of_day: str) -> datetime:
    return timestamp_at(time_of_day, LIVE_DAY)


_MESSAGES = [
    # A redelivery, and retries on both sides of a minute boundary.
    (
        1,
        _live_timestamp("10:00:59.999999"),
        payload("edge", time=_live_timestamp("10:00")),
    ),
    (
        1,
        _live_timestamp("10:00:59.999999"),
        payload("edge", time=_live_timestamp("10:00")),
    ),
    (2, _live_timestamp("10:01"), payload("edge", " a", time=_live_timestamp("10:00"))),
    (3, _live_timestamp("10:00"), payload("edge", qty="many")),
    # Session gaps of exactly 30 minutes and just over, and a session that spans midnight.
    (
        4,
        _live_timestamp("10:30"),
        payload("gap-1", qty=-1, time=_live_timestamp("10:30")),
    ),
    (
        5,
        _live_timestamp("11:01"),
        payload("gap-2", time=_live_timestamp("11:00:00.000001")),
    ),
    (
        6,
        _live_timestamp("00:10"),
        payload("night-1", store="S2", time=timestamp_at("23:50", date(2026, 4, 7))),
    ),
    (
        7,
        _live_timestamp("00:10"),
        payload("night-2", store="S2", time=_live_timestamp("00:10")),
    ),
    # Event times at and just beyond the late and early arrival thresholds.
    (8, _live_timestamp("15:00"), payload("lag-1", time=_live_timestamp("14:00"))),
    (
        9,
        _live_timestamp("15:00"),
        payload("lag-2", time=_live_timestamp("13:59:59.999999")),
    ),
    (10, _live_timestamp("15:00"), payload("lead-1", time=_live_timestamp("15:05"))),
    (
        11,
        _live_timestamp("15:00"),
        payload("lead-2", time=_live_timestamp("15:05:00.000001")),
    ),
    (12, _live_timestamp("15:00"), payload("untimed", "", time=None)),
    (13, _live_timestamp("15:00"), b""),
    (13, _live_timestamp("15:00"), b""),
    (14, _live_timestamp("15:00"), b"\xff\xfe\x00"),
]

_LATEST_DATE = date(2026, 4, 12)
_FILES = {
    ("sales", _LATEST_DATE, 1): [
        '"t,1"," S1 ","say ""a""",+1,.5,1e-2,2026-04-12T00:00:00',
        ',"",,,"",,',
        "t2,S1,A, 1,NaN,0,2026-04-12T00:00:00",
        "t3,S1,A,1,1,0,2026-02-30T00:00:00",
        "t4,S1,two\nlines,1,1,0,2026-04-12T00:00:00",
        't5,S1,5" nail,1,1,0,2026-04-12T00:00:00',
        " ",
    ],
    # A correction file with no parsable rows, for a date already in the raw table.
    ("sales", date(2026, 3, 20), 2): [SALES.header, "", "too,few"],
    ("inventory", date(2026, 4, 1), 10): [
        "\ufeffS1,A,1,2,2026-04-01",
        INVENTORY.header,
    ],
    ("inventory", date(2026, 4, 1), 9): ["S1,A,9223372036854775808,2,2026-04-01"],
    ("weather", date(2026, 4, 1), 1): ["sunny"],
}
_LINES = [(*file_key, line) for file_key, lines in _FILES.items() for line in lines]

EDGE_CASE_ROWS = {
    "raw_sales": _SALES_ROWS,
    "raw_stream_pos": _EVENT_ROWS,
    "raw_inventory": _INVENTORY_ROWS,
    "raw_product_master": _PRODUCT_ROWS,
    "pos_messages": _MESSAGES,
    "shelf_audits": [(10**15, None, None, None, 0)],
    "landing_lines": [(line_id, *line) for line_id, line in enumerate(_LINES, 10**15)],
}
