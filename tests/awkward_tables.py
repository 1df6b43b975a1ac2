"""A small test dataset of edge cases. All rows, valid or malformed, are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from basketloom.sources.inputs import SCHEMAS, table_path
from tests import brute_force as bf
from tests.helpers import create_arrow_table

# Groups of items often bought together. The codes are edge cases for casts, sorting and regexes.
ITEM_GROUPS = [
    ["7", "007", "+7", "10"],
    ["9", "-3", "0", "NULL"],
    ["a[2]", '"q",', "dep", "DEP"],
    [
        "\N{BYTE ORDER MARK}a",
        "b\N{LINE SEPARATOR}",
        "c\N{NO-BREAK SPACE}d",
        "\N{RED APPLE}",
    ],
    ["\N{FULLWIDTH TILDE}", "9223372036854775808", "2147483648", "1.0"],
]
COMMON_ITEMS = [item for group in ITEM_GROUPS for item in group]
RARE_ITEMS = [f"r{number}" for number in range(12)]
RARE_ITEMS += [
    "x" * 300,
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{ARABIC-INDIC DIGIT THREE}",
]


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Those missing from ``tables`` are left empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def generate_edge_case_tables(seed=0):
    """Generate rows for every table, in random order."""
    rng = random.Random(seed)
    scans, checkouts = _generate_till_rows(rng)
    tables = {
        "transaction_lines": [
            (3 * n - 100, _generate_line(rng, 3)) for n in range(260)
        ],
        "user_lines": [
            (7 * n - 30, _generate_line(rng, 2, share=0.4)) for n in range(90)
        ],
        "user_picks": [
            (7 * rng.randrange(95) - 30, _value_or_none(rng, rng.choice(COMMON_ITEMS)))
            for _ in range(300)
        ],
        "transaction_changes": _generate_changes(rng),
        "basket_scans": scans,
        "basket_checkouts": checkouts,
        "item_catalog": [
            (
                item,
                "name",
                _value_or_none(rng, f"aisle {n // 3}"),
                rng.choice([True, True, False, None]),
            )
            for n, item in enumerate(COMMON_ITEMS[1:] + RARE_ITEMS[:5])
        ],
        "watched_itemsets": list(
            enumerate(
                [
                    "7 007",
                    "007  7 7",
                    "unknown",
                    *(_generate_line(rng, 1) for _ in range(20)),
                ]
            )
        ),
        "lineitem": [
            (rng.randrange(-50, 150), _value_or_none(rng, rng.randrange(-20, 20)))
            for _ in range(500)
        ],
        **_generate_saved_model(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _value_or_none(rng, value, keep_probability=0.93):
    return value if rng.random() < keep_probability else None


def _items(rng, max_groups, share=0.75):
    groups = rng.sample(ITEM_GROUPS, rng.randint(1, max_groups))
    items = [item for group in groups for item in group if rng.random() < share]
    if "7" in items and share > 0.5:
        items.append("007")
    if rng.random() < 0.3:
        start = 2 * rng.randrange(len(RARE_ITEMS) // 2)
        items += RARE_ITEMS[start : start + 2]
    return rng.sample(items, len(items))


def _generate_line(rng, max_groups, share=0.75):
    if rng.random() < 0.12:
        return rng.choice(["", "  ", "\t\x1a"])
    line = rng.choice([" ", " ", "  ", "\t", "\x0b\x0c"]).join(
        _items(rng, max_groups, share)
    )
    prefix = rng.choice(["", "", " ", "\x00", "5\x01 "])
    return prefix + line + rng.choice(["", "", "\x1a", " \x85"])


def _generate_changes(rng):
    changes = []
    for change_id in range(120):
        operation = rng.choice(
            ["upsert"] * 5 + ["delete"] * 3 + ["DELETE", "upsert ", None]
        )
        line = None
        if operation != "delete":
            line = _value_or_none(
                rng, _generate_line(rng, 2) + rng.choice(["", " new 9 0"])
            )
        changed_at = _value_or_none(
            rng, datetime(2025, 3, 1) + timedelta(days=rng.randrange(4))
        )
        txn_id = _value_or_none(rng, 3 * rng.randrange(200, 300) - 100)
        changes.append((change_id, txn_id, operation, line, changed_at))
    return changes + rng.sample(changes, 15)


def _generate_till_rows(rng):
    # March has no baskets, and baskets started late on a month's last day cross the month boundary.
    start_times = [datetime(2024, 12, 31, 23, 50), datetime(2025, 1, 31, 23, 50)]
    start_times += [datetime(2025, 2, 9, 23, 55)]
    start_times += [
        datetime(2025, 4, 2, 9),
        datetime(2025, 5, 20, 9),
        datetime(2025, 6, 2, 9),
    ]
    scans, checkouts = [], []
    for basket_id in range(-5, 330):
        started_at = rng.choice(start_times) + timedelta(minutes=rng.randrange(9))
        store_id = rng.choice([1, 1, 2, 3])
        items = _items(rng, 2)
        if basket_id in (40, 41):
            items += [f"bulk{number}" for number in range(basket_id * 7)]
        for item in items:
            scanned_at = started_at + timedelta(minutes=rng.randrange(8))
            upload_delay = timedelta(
                hours=rng.choice([-1, 0, 0, 0, 0, 0, 1, 2, 24 * 130])
            )
            scans.append(
                (
                    len(scans) * 1_000,
                    _value_or_none(rng, basket_id, 0.98),
                    _value_or_none(rng, store_id if rng.random() < 0.98 else 4),
                    _value_or_none(rng, item, 0.98),
                    rng.choice([1, 2, 0, -1, None]),
                    _value_or_none(rng, rng.randrange(-50, 900)),
                    _value_or_none(rng, scanned_at, 0.98),
                    scanned_at + upload_delay,
                )
            )
        shopper_id = _value_or_none(
            rng, 0 if basket_id % 3 == 0 else rng.randrange(120)
        )
        paid_at = _value_or_none(
            rng, started_at + timedelta(minutes=rng.choice([0, 5, 10, 34, 200]))
        )
        checkouts.append(
            (basket_id + (1_000 if basket_id % 29 == 0 else 0), shopper_id, paid_at)
        )
    return scans + rng.sample(scans, 80), checkouts


def _generate_saved_model(rng):
    model = bf.itemsets([bf.tokens(_generate_line(rng, 3)) for _ in range(200)])
    itemset_lines = [
        " ".join(rng.sample(items, len(items)))
        + f"[{model[frozenset(items)] * rng.choice([1] * 9 + [3])}]"
        for items in sorted(map(sorted, model))
        if rng.random() < 0.93
    ]
    bad_lines = [
        "",
        "7 007",
        "7 9 12",
        "7 9[0]",
        "7 9[-1]",
        "7 9[1x]",
        "7 9[3] ",
        f"7 9[{'1' * 19}]",
    ]
    bad_lines += [
        "7  9[4]",
        "9 9 10[05]",
        "7 stranger[8]",
        "[9]",
        "007 7[1]",
        "7 9[3]\x85",
    ]
    rank_lines = [f"{item} {rank}" for item, rank in bf.ranks(model).items()]
    rank_lines += [
        "7 40",
        "9",
        "9  3",
        "9 x",
        "9 1234567890",
        "unlisted 2",
        "10 4\x85",
        "",
    ]
    return {
        "saved_itemsets": list(
            enumerate(
                rng.sample(itemset_lines + bad_lines, len(itemset_lines + bad_lines))
            )
        ),
        "saved_item_ranks": list(enumerate(rank_lines)),
        "saved_item_list": list(
            enumerate([*bf.ranks(model), "7", " 9", "", "unranked"])
        ),
    }
