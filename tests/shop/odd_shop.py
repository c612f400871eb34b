"""Small shop dataset in which nearly every row is an edge case. All data is synthetic, including the malformed text."""

from __future__ import annotations

from tests.builders import (
    parse_utc,
    make_change,
    make_document,
    make_export_lines,
    with_batch_id,
    make_item,
    make_item_key,
    make_order_line,
    make_log_rows,
    order,
    policy,
    record,
)

OLD, PEAK, HELD, FAILED, LATE = (
    f"shop_orders-{day}" for day in (20240601, 20241115, 20241116, 20241117, 20250102)
)

ORDERS = [
    order("SO-1", "2024-05-01T23:59:59.999999"),
    order("so-1", "2024-10-01T09:45", "-5.00", status="closed"),
    order("SO-1 ", "2024-10-01T09:45:00.000001", "0.00"),
    order("SO-4", "2024-11-14", "9999999999999.99"),
    order("SO-5", "2024-11-14T12:00", currency="EUR", status="CANCELLED"),
    order("SO-6", "2024-11-15"),
    order("SO-7", "2024-11-03T08:30", customer_id="C-gone"),
    order("SO-8", "2025-03-01", customer_id="C-700"),
    order("SO-500", "2025-03-09T10:00"),
    order("SO-\U0001f600", "2025-04-02"),
    order("SO-Ａ", "2025-04-02T01:00"),
    order("SO-open", None, status="CLOSED"),
]
LINES = [
    *(make_order_line(n, "SO-500", quantity=2**31 - 1) for n in range(100, 112)),
    *(make_order_line(n, "SO-5", quantity=-1) for n in range(200, 205)),
    make_order_line(1, "SO-1", sku=""),
    make_order_line(2, "SO-4"),
    make_order_line(3, "SO-nowhere"),
]
PURGED_ORDER = order("SO-purged", "2024-02-29T12:00")

NESTED_ATTRIBUTE = {
    "L": [
        {"M": {}},
        {"L": []},
        {"NULL": True},
        {"S": 5},
        {"X": "?"},
        {"M": {"a/b": {"BOOL": False}}},
    ]
}
FULL_EXPORT = [
    {
        "Item": make_item(
            "K-1",
            closed="2024-11-14T23:30:00-02:00",
            scans=NESTED_ATTRIBUTE,
            tags={"SS": ["b", "a"]},
        )
    },
    {
        "Item": make_item(
            "K-2",
            closed="2024-11-14T00:00:00Z",
            amount={"N": "1.005e0"},
            coupon={"NULL": True},
        )
    },
    {"Item": make_item("K-2", updated=None, closed="2024-11-14T00:00:00Z")},
    {
        "Item": make_item(
            "K-3",
            updated=None,
            closed="2024-11-01T00:00:00Z",
            amount={"S": "1"},
            Status={"S": "x"},
        )
    },
    {
        "Item": make_item(
            "K-4",
            closed="2024-02-30T00:00:00Z",
            weights={"NS": ["1", "x"]},
            receipt={"B": "abc"},
        )
    },
    {
        "Item": make_item(
            "K-5",
            closed="2024-11-02T00:00:00Z",
            status={"NULL": True},
            seals={"BS": ["YQ==", "!"]},
        )
    },
    {"Item": make_item("K-6", closed="2024-11-02T00:00:00Z")},
    {"Item": {"order_id": {"S": "no-key"}}},
    {"Item": []},
    '{"Item": {"order_id": {"S": "cut',
    '{"Item": {}} trailing',
    "",
    "null",
]
INCREMENTAL_RECORDS = [
    {
        "Keys": make_item_key("K-1"),
        "NewImage": make_item("K-1", "2025-03-02T00:00:00Z", "2025-03-02T00:00:00Z"),
    },
    {
        "Keys": make_item_key("K-6"),
        "OldImage": make_item("K-6", closed="2024-11-02T00:00:00Z"),
    },
    {
        "Keys": make_item_key("K-7"),
        "NewImage": make_item("K-7"),
        "OldImage": make_item("K-7", amount={"N": "3"}),
    },
]

COLD_TIMESTAMP = "2024-10-01T00:00:00Z"
DOCUMENT_LINES = [
    {"sku": "a", "quantity": 2, "unit_price": {"$numberDecimal": "1.5"}},
    None,
    {"quantity": "2"},
]
DOCUMENTS = [
    record(
        1,
        "snapshot",
        make_document(
            {"$oid": "a"}, COLD_TIMESTAMP, lines=DOCUMENT_LINES, customer={"id": "C-1"}
        ),
    ),
    record(
        2,
        "snapshot",
        make_document(
            "a", {"$numberLong": "1700000000000"}, renews={"$oid": "a"}, amount=1.5
        ),
    ),
    record(
        3,
        "snapshot",
        make_document(
            {"$numberLong": "7"},
            COLD_TIMESTAMP,
            signature={"$binary": {"base64": "YQ=="}},
        ),
    ),
    record(4, "snapshot", make_document("changed", COLD_TIMESTAMP)),
    *[record(5, "delete", {"_id": {"$numberLong": "7"}})] * 4,
    record(
        6,
        "replace",
        make_document("changed", renews="a", customer="C-1", closed_at=None),
    ),
    record(7, "insert", make_document("loop:1", COLD_TIMESTAMP, renews="loop:1")),
    record(8, "insert", make_document("dangling", renews={"$numberLong": "7"})),
    record(9, "insert", {"status": "CLOSED"}),
    record(10, "insert", '{"_id": "cut'),
]


def _make_file_record(path, size_bytes, batch_id=PEAK, **overrides):
    metadata = {
        "file_path": path,
        "archive_batch_id": batch_id,
        "size_bytes": size_bytes,
        "modified_at": parse_utc("2025-01-01"),
    }
    return {**metadata, "row_count": 1, **overrides}


DAY_PARTITION_PATH = "curated/shop_orders/year=2024/month=05/day=01"
WINDOW = {
    "low_watermark": parse_utc("2024-11-14"),
    "high_watermark": parse_utc("2024-11-15"),
}

TABLES = {
    "shop_customers": [
        {
            "customer_id": customer_id,
            "full_name": name,
            "email": email,
            "country": country,
            "created_at_utc": parse_utc("2024-01-01"),
        }
        for customer_id, name, email, country in [
            ("C-1", " Zoë ", " ÀB@Example.com", "de"),
            ("C-700", " ", "", ""),
        ]
    ],
    "shop_orders": ORDERS,
    "shop_order_items": LINES,
    "landed_orders": [
        {**row, "load_file": "year=1999/a.parquet"}
        for row in (
            ORDERS[0],
            ORDERS[0],
            ORDERS[1],
            {**ORDERS[1], "status": "OPEN"},
            ORDERS[-1],
            PURGED_ORDER,
        )
    ],
    "archived_orders": [
        *with_batch_id(
            OLD,
            *[ORDERS[0]] * 4,
            PURGED_ORDER,
            {**PURGED_ORDER, "order_id": "SO-left", "customer_id": "C-gone"},
        ),
        *with_batch_id(PEAK, *ORDERS[3:6], order("SO-undated", None)),
        *with_batch_id(HELD, {**ORDERS[6], "closed_at_utc": parse_utc("2024-01-02")}),
        *with_batch_id(FAILED, ORDERS[4], ORDERS[7]),
        *with_batch_id(LATE, {**ORDERS[3], "closed_at_utc": parse_utc("2024-11-20")}),
    ],
    "archived_order_items": [
        *with_batch_id(
            OLD,
            make_order_line(1, "SO-1", sku=""),
            *[make_order_line(9, "SO-purged")] * 4,
            make_order_line(2, "SO-purged"),
        ),
        *with_batch_id(PEAK, *LINES[12:17], make_order_line(8, "SO-orphan")),
        *with_batch_id(FAILED, LINES[12]),
    ],
    "order_changes": [
        *(
            make_change(n, "U", order("SO-500", None, f"{n}.00"), landed="2025-01-21")
            for n in range(20, 30)
        ),
        *[
            make_change(
                1, "U", order("SO-1", "2024-05-02"), landed="2025-01-01T09:59:58.5"
            )
        ]
        * 3,
        make_change(2, "D", "SO-purged", made_by="purge"),
        make_change(3, "D", "SO-4", made_by=None),
        make_change(
            4, "I", order("SO-late", "2025-03-01"), committed="2024-11-03T09:30"
        ),
        make_change(5, "U", "SO-blank"),
        make_change(15, "D", "SO-500"),
    ],
    "kv_export_lines": [
        *make_export_lines("full", None, "2025-03-01", FULL_EXPORT),
        *make_export_lines(
            "next/1", "2025-02-28", "2025-03-05", INCREMENTAL_RECORDS, 100
        ),
        *make_export_lines(
            "repeat", "2025-02-28", "2025-03-05", INCREMENTAL_RECORDS, 200
        ),
        *make_export_lines(
            "after gap", "2025-03-06", "2025-03-07", INCREMENTAL_RECORDS[1:2], 300
        ),
    ],
    "order_documents": DOCUMENTS,
    "archive_files": [
        *(
            _make_file_record(f"{DAY_PARTITION_PATH}/{n}.parquet", size)
            for n, size in enumerate([0, 5, 5, 8, 9, 2**31])
        ),
        _make_file_record(
            f"{DAY_PARTITION_PATH}/held.parquet",
            7,
            HELD,
            storage_class="deep",
            max_event_at=parse_utc("2024-05-02"),
        ),
        _make_file_record(
            f"{DAY_PARTITION_PATH}/unread.parquet", 7, None, row_count=None
        ),
        _make_file_record(f"{DAY_PARTITION_PATH}/_SUCCESS", 0),
        _make_file_record(
            "curated/other/year=2025/month=06/day=30/a.parquet",
            1,
            "unlogged",
            storage_class="deep",
        ),
        _make_file_record("curated/shop_orders/year=2024/month=02/day=30/a.parquet", 1),
        _make_file_record("landing", 1),
    ],
    "batch_log": make_log_rows(
        (OLD, "PLANNED"),
        (OLD, "INGESTED", {"schema_version": 2}),
        (
            OLD,
            "PUBLISHED",
            {
                "high_watermark": parse_utc("2024-06-01"),
                "source_record_count": 1,
                "archive_record_count": 2,
            },
        ),
        (OLD, "PURGING", {"purged_record_count": 1}),
        (PEAK, "PUBLISHED", {**WINDOW, "legal_hold": True}),
        (PEAK, "GRACE_PERIOD"),
        (HELD, "PUBLISHED", {**WINDOW, "legal_hold": True}),
        (FAILED, "PURGING", {"legal_hold": True}),
        (FAILED, "FAILED", {"high_watermark": parse_utc("2025-04-01")}),
        (
            LATE,
            "PUBLISHED",
            {
                "high_watermark": parse_utc("2025-03-01"),
                "logged_at": parse_utc("2025-06-30T02:00"),
            },
        ),
        ("other-1", "ingested", {"feed": "other"}),
    ),
    "retention_policies": [
        policy(grace_period_days=45, archive_retention_years=1),
        policy("new", bootstrap_cutoff=parse_utc("2024-10-01T09:45")),
        policy("never"),
        policy("kv_orders", ingest_mode="incremental-export"),
    ],
}
