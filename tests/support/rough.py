"""Copy the sample tables and inject edge-case values. All edge-case strings are synthetic."""

import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

EXTREME_IDS = {0: -(2**63), 1: 2**63 - 1, 2: -1, 3: 2**53 + 1}
# Tables with at-least-once delivery. Each is padded so that a third of it duplicates one row.
FEEDS = ("baskets", "basket_scans", "profile_changes")
EDGE_CASE_TIMES = [
    datetime(*parts, tzinfo=timezone.utc)
    for parts in [
        (1969, 12, 31, 23, 59),
        (2025, 2, 28, 23, 59, 59),
        (2025, 3, 1),
        (2200, 1, 1),
    ]
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    " ",
    "a|b",
    None,
    "\N{GRINNING FACE}",
    "\N{HALFWIDTH WHITE CIRCLE}",
]
EDGE_CASE_VALUES = {
    "bought_at": EDGE_CASE_TIMES,
    "changed_at": EDGE_CASE_TIMES,
    "received_at": EDGE_CASE_TIMES,
    "scanned_at": EDGE_CASE_TIMES,
    "event_type": EDGE_CASE_NAMES,
    "p_name": EDGE_CASE_NAMES,
    "p_brand": [
        "Brand#0",
        "Brand#007",
        "Brand#1\n",
        "Brand#9999999999",
        "brand#1",
        None,
    ],
    "line": [
        "\N{BYTE ORDER MARK}1 2",
        "1\r2",
        "1 2\r",
        "\x00",
        "1\n2",
        "1 2\x7f",
        "+",
        "1 2\x1c",
    ],
    "confidence": [-0.0, 0.0, 1.0, 5e-324, float("inf"), float("nan")],
}


def write_edge_case_dataset(source_dir, target_dir):
    for path in source_dir.glob("*.parquet"):
        table = pq.read_table(path)
        rows = [_inject_edge_cases(row) for row in table.to_pylist()]
        if path.stem in FEEDS:
            rows += rows[:1] * (len(rows) // 2)
        random.Random(1).shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, table.schema), target_dir / path.name)


def _inject_edge_cases(row):
    # Seed from the row contents so that duplicate rows stay identical.
    rng = random.Random(repr(row))
    for column, value in row.items():
        if column in EDGE_CASE_VALUES and rng.random() < 0.1:
            row[column] = rng.choice(EDGE_CASE_VALUES[column])
        elif column in ("item_ids", "antecedent") and value:
            row[column] = [EXTREME_IDS.get(item, item) for item in value]
        elif column in ("item_id", "consequent", "user_id"):
            row[column] = EXTREME_IDS.get(value, value)
        elif (
            column in ("basket_id", "rule_id", "store_id") and value and value % 3 == 0
        ):
            row[column] = -value
        elif column == "weight" and value:
            row[column] = value * 10**12
    return row
