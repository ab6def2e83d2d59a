"""Generate small source tables with many edge cases that commonly break analytics code.

All data is synthetic, including the malformed values and files. A third of the rows share one
hot key, every column has nulls, prices fall on half cents, and messages have duplicates and ties.
"""

import csv
import io
import random
from datetime import date, timedelta

from pyspark.sql.types import StructType

from shelfcast.schemas import DEMAND, INVENTORY, PRICING
from shelfcast.sources.extracts import DEMAND_EXTRACT
from tests.support import utc_timestamp

PRODUCTS = [-3, 0, 1, 2, 5, 8, 13, 2_000_000_000_021, 2**63 - 1]
STORES = [0, 10, 11, 12]
PRICES = [
    0.0,
    -1.5,
    0.005,
    1.005,
    1.6,
    1.61,
    2.675,
    3.2,
    8.0,
    8.01,
    12.345678,
    19.99,
    99999.99,
]
QUANTITIES = [-3, -1, 0, 1, 1, 2, 2, 3, 3, 4, 5, 7, 60, 1_000_000]
EDGE_CASE_DATES = [
    date.fromisoformat(text)
    for text in (
        "1970-01-01 2023-01-01 2023-01-02 2023-12-31 2024-01-01 2024-02-29 2024-12-30 2024-12-31 "
        "2025-01-01 2025-01-26 2025-01-27 2099-12-31"
    ).split()
]
EDGE_CASE_LABELS = ["", " ", "stable", "Unknown", 'a,"b"', "x.y`z"]
EDGE_CASE_LABELS += ["two\nlines", "cr\r\nlf", "大雪", "😀", "ｚ"]
LABELS = {
    "seasonality_factors": ["Holiday", "Festival"],
    "external_factors": ["Weather", "Economy"],
    "demand_trend": ["Stable", "Increasing"],
    "customer_segments": ["Budget", "Premium"],
}
EDGE_CASE_NUMBERS = [
    *(
        "12.0",
        "+7",
        "007",
        " 5 ",
        "1e2",
        "1.5E1",
        "120e-1",
        "5.",
        ".5",
        "3.5",
        "-0",
        "0.0",
    ),
    *(
        "1,200",
        "7d",
        "2f",
        "inf",
        "Infinity",
        "$4",
        "0x1F",
        "1_000",
        "١٢",
        "5\n",
        "\t5",
    ),
    *("--1", "e5", "9007199254740993.0", "9223372036854775808", "1e999"),
]
EDGE_CASE_CELLS = {
    "bigint": EDGE_CASE_NUMBERS,
    "double": [text for text in EDGE_CASE_NUMBERS if len(text) < 10],
    "date": [
        *(
            "2024-3-5",
            " 2024-03-05 ",
            "2024-03-05 17:45:09",
            "2024-03-05 7:5:9",
            "2024-02-30",
        ),
        *("2024-03", "05/03/2024", "2024-03-05 approx"),
        *("2024-03-05 25:00:00", "2024-03-05T10:00:00"),
    ],
    "boolean": ["yes", "Y", "TRUE", "No ", "1"],
    "string": ["none", " NA", "#1"],
}
MISSING_VALUES = [None, "", "None", "N/A", "#N/A", "NaN"]


class _EdgeCaseGenerator(random.Random):
    def with_nulls(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.06 else value for name, value in row.items()
        }

    def pair(self) -> dict:
        if self.random() < 0.35:
            return {"product_id": 1, "store_id": 10}
        return {"product_id": self.choice(PRODUCTS), "store_id": self.choice(STORES)}

    def day(self) -> date:
        recent_date = date(2025, 1, 26) - timedelta(days=self.randrange(40))
        historical_date = date(2023, 1, 2) + timedelta(days=self.randrange(756))
        return self.choice(
            [
                self.choice(EDGE_CASE_DATES),
                recent_date,
                recent_date,
                historical_date,
                historical_date,
            ]
        )

    def sale(self) -> dict:
        labels = {
            name: self.choice(
                EDGE_CASE_LABELS if self.random() < 0.1 else standard_labels
            )
            for name, standard_labels in LABELS.items()
        }
        orphan_key = {"product_id": 77} if self.random() < 0.03 else {}
        return self.with_nulls(
            {
                **self.pair(),
                **orphan_key,
                "sales_date": self.day(),
                "sales_quantity": self.choice(QUANTITIES),
                "price": self.choice(PRICES),
                "promotions": self.random() < 0.3,
                **labels,
            }
        )

    def stock(self) -> dict:
        counts = {name: self.randint(-3, 25) for name in INVENTORY.names}
        expiry = self.choice(
            [self.day(), date(2025, 1, 26) + timedelta(days=self.randrange(90))]
        )
        return self.with_nulls({**counts, **self.pair(), "expiry_date": expiry})

    def price(self, prices: list[float] = PRICES) -> dict:
        amounts = {name: self.choice(prices) for name in PRICING.names}
        counts = {
            "sales_volume": self.randint(-1, 9),
            "customer_reviews": self.randint(1, 5),
        }
        return self.with_nulls({**amounts, **counts, **self.pair()})

    def terms(self) -> dict:
        amounts = {
            name: self.choice(PRICES)
            for name in ("order_cost", "unit_cost", "unit_margin")
        }
        period = self.choice([0, 7, 30])
        return self.with_nulls(
            {**amounts, "storage_period_days": period, **self.pair()}
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 15
        return self.sample(with_duplicates, len(with_duplicates))

    def as_cells(self, row: dict, schema: StructType) -> dict:
        def to_raw_value(value, data_type: str) -> str | None:
            if value is None:
                return self.choice(MISSING_VALUES)
            if self.random() < 0.12:
                return self.choice(EDGE_CASE_CELLS[data_type])
            return ("Yes" if value else "No") if data_type == "boolean" else str(value)

        return {
            col.name: to_raw_value(row[col.name], col.dataType.simpleString())
            for col in schema
        }

    def feed(self, rows: list[dict], time_column: str | None = None) -> list[dict]:
        def generate_timestamp():
            offset = self.choice(
                [0, 0, -1, 1, 200_000_000, 700_000_000, 45_000_000_000]
            )
            return utc_timestamp("2025-01-10") + timedelta(
                days=self.randrange(20), microseconds=offset
            )

        timestamp_columns = ["sent_at", time_column] if time_column else ["sent_at"]
        return self.with_copies(
            [
                {
                    "message_id": message_id,
                    **{name: generate_timestamp() for name in timestamp_columns},
                    **row,
                }
                for message_id, row in enumerate(rows)
            ]
        )

    def upload(self) -> str:
        headers = dict(zip(DEMAND.names, DEMAND_EXTRACT.header_names))
        columns = self.sample(DEMAND.names, self.choice([8, 10, 10, 10]))
        columns += self.choice([[], [], ["note"], ["price"]])
        format_header = self.choice([str, str.upper, " {} ".format])
        lines = [
            [
                format_header(headers.get(name, 'Note, "free" (text)'))
                for name in columns
            ]
        ]
        for _ in range(self.randrange(12)):
            raw_row = self.as_cells(self.sale(), DEMAND)
            line = [
                " ".join((raw_row.get(name) or "").splitlines()) for name in columns
            ]
            lines.append(
                self.choice([line, line, line, line[:4], [*line, "surplus"], []])
            )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"])).writerows(lines)
        suffix = self.choice(["", "", '1,"never closed,2', "1,2"])
        return (
            self.choice(["", "", "", "\N{ZERO WIDTH NO-BREAK SPACE}"])
            + buffer.getvalue()
            + suffix
        )


def generate_edge_case_tables(seed: int, num_sales: int = 900) -> dict[str, list[dict]]:
    """Generate all source tables, with about ``num_sales`` demand rows."""
    gen = _EdgeCaseGenerator(seed)

    def make_rows(row_factory, fraction: float) -> list[dict]:
        return [row_factory() for _ in range(max(int(num_sales * fraction), 1))]

    def make_raw_rows(row_factory, fraction: float, schema: StructType) -> list[dict]:
        return gen.with_copies(
            [gen.as_cells(row, schema) for row in make_rows(row_factory, fraction)]
        )

    csv_texts = ["", "\r\n1,2", *make_rows(gen.upload, 0.05)]
    return {
        "demand": gen.with_copies(make_rows(gen.sale, 1)),
        "inventory": gen.with_copies(make_rows(gen.stock, 0.08)),
        "pricing": gen.with_copies(make_rows(gen.price, 0.06)),
        "demand_raw": make_raw_rows(gen.sale, 0.6, DEMAND),
        "inventory_raw": make_raw_rows(gen.stock, 0.1, INVENTORY),
        "pricing_raw": make_raw_rows(gen.price, 0.1, PRICING),
        "demand_files": [
            {"file_id": file_id, "file_name": "sales.csv", "csv_text": text}
            for file_id, text in enumerate(csv_texts)
        ],
        "demand_feed": gen.feed(make_rows(gen.sale, 0.2)),
        "inventory_feed": gen.feed(make_rows(gen.stock, 0.4), "counted_at"),
        "pricing_feed": gen.feed(
            make_rows(lambda: gen.price([1.5] * 7 + [2.0]), 0.4), "effective_at"
        ),
        "demand_plan": [
            {"plan_id": plan_id, **row}
            for plan_id, row in enumerate(make_rows(gen.sale, 0.1))
        ],
        "supply_terms": gen.with_copies(make_rows(gen.terms, 0.1)),
        "product_shelf_life": [
            {
                "product_id": product_id,
                "shelf_life_days": gen.choice([None, -1, 0, 3, 400]),
            }
            for product_id in PRODUCTS[1:]
        ],
    }
