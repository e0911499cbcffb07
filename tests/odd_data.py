"""Generate a small snapshot covering the edge cases that the schemas allow.

All data is synthetic, and the malformed strings are intentional. It includes null and orphaned keys, tied
and invalid timestamps, zero and negative prices, duplicate rows, and skewed keys: one account, order,
product and seller each appear in about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

CITIES = [
    " são paulo\t",
    "MOGI-GUAÇU",
    "olho d'água",
    "\xa0Rio  Claro\u3000",
    " ",
    "",
    "NA",
    " NA ",
    None,
    'say "hi", c:\\dir\\',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "3rd street",
    "🙂 town",
    "long " * 8000,
]
STATES = ["SP", "SP", "SP", "RJ", " rj", "mg\t", "", "n/a", None, "É", "\uffee", "🙂"]
CATEGORIES = [
    "toys",
    "TOYS ",
    "Beauty & Health",
    "home\xa0appliances",
    "auto-parts",
    "Eletrônicos",
    "Office 2",
    " ",
    "123",
    "bokos",
    "boys",
    "unknown",
    "null",
    None,
    "x" * 400,
]
NUMBERS = [
    "15",
    "15.0",
    "15.00",
    " 7.25 ",
    "1e3",
    "-0",
    "0",
    ".5",
    "5.",
    "+2",
    "15,5",
    "12d",
    "inf",
    "1e999",
    "NaN",
    None,
]
WHOLE_NUMBERS = [
    "1",
    "01",
    "1.0",
    "2",
    " 2 ",
    "-3",
    "+4.0",
    "1.00",
    "1.5",
    "12-3",
    "9" * 25,
    "None",
    None,
]
PRICES = [
    "10",
    "10.0",
    "10,00",
    "R$ 1.234,56",
    "R$\xa039,7",
    "1,234.56",
    "R$ 1.234",
    "0.005",
    "0.004",
    "2.675",
    "1e2",
    "0",
    "R$ -5,00",
    "7,5,0",
    "r$ 5",
    "R$",
    "nan",
    "10000000000000000",
    None,
]
TIME_TEXTS = [
    "2025-03-09 02:30:00",
    "2025-3-4T5:6",
    "2025-01-31",
    "2024-02-29 23:59:59.999999",
    " 2025-06-01 00:00:00\t",
    "03/04/2025 05:06",
    "3/4/2025 5:06",
    "03/04/2025",
    "13/04/2025",
    "04/13/2025 10:00",
    "03/04/2025 05:06:07",
    "31/02/2025 10:00",
    "2025-02-29",
    "0000-01-01",
    "2025-01-01 24:00",
    "2025-01-01 10:00:00Z",
    "05:06",
    "#N/A",
    None,
]
STATUSES = ["delivered"] * 14 + [
    "shipped",
    "processing",
    "canceled",
    "unavailable",
    "Delivered",
    "delivered ",
]
START = datetime(2024, 1, 31)


class _RandomDataGenerator(random.Random):
    def key(self, prefix: str, num_keys: int) -> str:
        """Return a random foreign key. Index 0 is the hot key, and the last two indices have no parent row."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(num_keys + 2)}"

    def sometimes(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def time(self) -> datetime:
        day_offset = self.choice([*range(0, 200, 10), *range(330, 560, 10)])
        return START + timedelta(
            days=day_offset, microseconds=self.choice([0, 0, 0, 1, 9_000_000_000])
        )

    def order_times(self) -> list[datetime | None]:
        purchased_at = self.time()
        delays = [
            0,
            *(self.randrange(-4, limit) * 6 for limit in (8, 30, 80)),
            self.randrange(-4, 80) * 6,
        ]
        return [
            self.sometimes(purchased_at + timedelta(hours=hours)) for hours in delays
        ]

    def price(self) -> Decimal:
        return Decimal(
            self.choice([0, -250, 1, 5, 999, 1000, 1000, 1001, 5000, 123_456_789])
        ).scaleb(-2)

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        self.shuffle(rows)
        return rows


def make_edge_case_export(sound_keys: bool, seed: int = 1) -> dict[str, list]:
    """Generate the five raw tables. With ``sound_keys``, the cleaned rows meet key constraints and can be loaded."""
    rng = _RandomDataGenerator(seed)
    choice = rng.choice

    def make_ids(prefix: str, count: int) -> list:
        invalid_ids = [] if sound_keys else [None, "NULL", f"{prefix}0", f"{prefix}1"]
        return [f"{prefix}{index}" for index in range(count)] + invalid_ids

    def make_seller_id() -> str | None:
        return rng.sometimes(f"s{rng.randrange(8)}" if sound_keys else rng.key("s", 8))

    customers = [
        (
            key,
            rng.sometimes(f"u{rng.randrange(25)}"),
            CITIES[n % len(CITIES)],
            choice(STATES),
            choice(WHOLE_NUMBERS),
        )
        for n, key in enumerate(make_ids("c", 40))
    ]
    product_ids = make_ids("p", 30) + make_ids("p", 6)
    rng.shuffle(product_ids)
    orders = [
        (
            key,
            rng.sometimes(rng.key("c", 40)),
            rng.sometimes(choice(STATUSES)),
            *rng.choices(TIME_TEXTS, k=5),
        )
        for key in make_ids("o", 120)
    ]
    items = [
        (
            rng.sometimes(rng.key("o", 120)),
            choice(WHOLE_NUMBERS),
            rng.sometimes(rng.key("p", 30)),
            make_seller_id(),
            choice(PRICES),
            choice(NUMBERS),
        )
        for _ in range(600)
    ]
    format_variants = [
        (*item[:4], choice(PRICES[:3]), choice(NUMBERS[:3]))
        for item in items[:40]
        for _ in range(3)
    ]
    return {
        "customers_raw": rng.with_repeats(customers),
        "sellers_raw": rng.with_repeats(
            [(key, choice(CITIES), choice(STATES)) for key in make_ids("s", 8)]
        ),
        "products_raw": [
            (997 - 7 * n, key, choice(CATEGORIES), choice(NUMBERS))
            for n, key in enumerate(product_ids)
        ],
        "orders_raw": rng.with_repeats(orders) + [(None,) * 8] * 2,
        "order_items_raw": rng.with_repeats(items + format_variants),
    }


def make_next_edge_case_export(
    export: dict[str, list], updates: dict[str, list]
) -> dict[str, list]:
    """Build the next export: replace IDs ending in 1 or 2 with rows from ``updates`` and delete IDs ending in 7."""

    def filter_by_suffix(
        rows: list, key_index: int, suffixes: str, include: bool
    ) -> list:
        return [
            row
            for row in rows
            if (row[key_index] or "").endswith(tuple(suffixes)) == include
        ]

    key_indices = {
        "customers_raw": 0,
        "products_raw": 1,
        "orders_raw": 0,
        "order_items_raw": 0,
    }
    next_export = {
        f"{name}_next": filter_by_suffix(export[name], i, "127", False)
        + filter_by_suffix(updates[name], i, "12", True)
        for name, i in key_indices.items()
    }
    return next_export | {
        "products_raw_next": [
            (n, *row[1:]) for n, row in enumerate(next_export["products_raw_next"])
        ]
    }


def make_edge_case_warehouse(seed: int = 2) -> dict[str, list]:
    """Generate the five typed warehouse tables and the two feeds."""
    rng = _RandomDataGenerator(seed)
    choice, or_null = rng.choice, rng.sometimes

    def make_line_item(line_id: int, num_orders: int) -> tuple:
        freight = choice([0.0, 1.5, 20.0, rng.random(), None])
        seller_id = or_null(rng.key("s", 8))
        order_id = rng.key("o", num_orders)
        order_item_id = or_null(rng.randrange(3))
        return (
            line_id,
            order_id,
            order_item_id,
            rng.key("p", 30),
            seller_id,
            rng.price(),
            freight,
        )

    def make_feed_timestamps() -> tuple[datetime, datetime]:
        event_time = START + timedelta(days=300 + 10 * rng.randrange(12))
        return event_time, event_time + timedelta(
            hours=choice([0, 24, 24, 25, 2000]), microseconds=rng.randrange(2)
        )

    def make_order_change(change_id: int) -> tuple:
        header = (
            rng.key("o", 340),
            or_null(rng.key("c", 90)),
            or_null(choice(STATUSES[10:])),
        )
        return change_id, *header, *rng.order_times(), *make_feed_timestamps()

    categories = ["toys", "toys", "home_appliances", "unknown", "", 'a,"b"\n', "é"]
    orders = [
        (
            f"o{n}",
            rng.key("c", 90),
            choice(STATUSES) if n else "delivered",
            *rng.order_times(),
        )
        for n in range(300)
    ]
    changes = [make_order_change(n) for n in range(400)]
    new_lines = [
        (
            *row[:3],
            or_null(row[3]),
            row[4],
            or_null(row[5]),
            row[6],
            *make_feed_timestamps(),
        )
        for row in (make_line_item(n, 340) for n in range(650, 900))
    ]
    return {
        "wh_customers": [
            (
                f"c{n}",
                or_null(f"u{rng.randrange(70)}"),
                choice(CITIES),
                choice(STATES),
                or_null(n),
            )
            for n in range(90)
        ],
        "wh_sellers": [
            (f"s{n}", choice(CITIES), choice(STATES)) for n in (*range(8), 99)
        ],
        "wh_products": [
            (f"p{n}", choice(categories), choice([None, -5.0, 0.0, 250.0, 9000.5]))
            for n in range(30)
        ],
        "wh_orders": orders,
        "wh_order_items": [make_line_item(n, 300) for n in range(700)],
        "order_feed": rng.with_repeats(changes),
        "order_item_feed": rng.with_repeats(new_lines),
    }
