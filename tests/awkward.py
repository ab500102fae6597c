"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted lines and literals. The tables satisfy
their key and not-null constraints but make no other guarantees.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from varve.layout import CUSTOMERS
from varve.sources import tables
from varve.sources.tables import InputTable

SIMILAR_IDS = [
    "",
    " ",
    "c1 ",
    "C1",
    "\u00e9",
    "e\u0301",
    "～",
    "\U0001f600",
    "x" * 3000,
]
DELIMITER_IDS = [
    'a"b',
    '"',
    "a,b",
    "#a",
    "\\N",
    "NULL",
    "a\nb",
    "a\r\nb",
    "a\r",
    "\0a",
    "\ufeffa",
]
IDS = [*SIMILAR_IDS, *DELIMITER_IDS, *(f"c{n}" for n in range(45))]
SKEWED_ID = "c0"
TEXTS = [
    None,
    None,
    "",
    "9",
    "10",
    "a",
    "B",
    "a ",
    "～",
    "\U0001f600",
    'say "hi", twice',
]
LABELS = [*CUSTOMERS.bands.labels * 4, None, None, "Star", "", "good "]
FLAGS = [True, True, True, False, False, None]
MEASURES = [
    *map(
        Decimal,
        ["0", "-0.0000001", "0.0000001", "10", "10.0000001", "15", "15.0000001", "20"],
    ),
    *map(Decimal, ["20.0000001", "-3.5", "12.25", "17", "25", "9999999999999.9999999"]),
    Decimal("-9999999999999.9999999"),
    None,
    None,
]
YEARS = [1994, 1995, 1996, 1997, 1998, 2008, *range(2016, 2025)]
OUT_OF_RANGE_YEARS = [-5, 0, 9999, 202112]
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(1995, 12, 31, 23, 59, 59, 999999),
    datetime(1996, 1, 1),
    datetime(2019, 3, 10, 2, 30),
    datetime(2020, 2, 29, 12),
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 11, 30),
    datetime(2022, 12, 31, 23),
]
OFFSETS = [
    *(timedelta(microseconds=n) for n in (0, 0, 1)),
    *(timedelta(minutes=n) for n in (1, 20, 59, 60, 61)),
    *(timedelta(days=n) for n in (-1, 1, 24, 25, 90, 180)),
    timedelta(days=90, microseconds=1),
]
NUMERIC_STRINGS = ["", "0", "-0", "007", "2020", "123456789", "-999999999"] * 6 + [
    *(
        "1.5",
        "1.",
        ".5",
        "1e3",
        "+1",
        " 1",
        "1\n",
        "١٢",
        "1234567890",
        "1.12345678",
        "-",
        "NaN",
    ),
    *("9999999999999.9999999", "12345678901234"),
]


def generate_edge_case_tables(seed: int) -> dict[InputTable, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        tables.FACTS: generator.repeated([generator.fact() for _ in range(700)]),
        tables.FACT_CHANGES: generator.repeated(generator.changes()),
        tables.FACT_FILE_LINES: generator.lines(),
        tables.SNAPSHOTS: generator.snapshots(),
        tables.INCOMING_SNAPSHOTS: generator.incoming_snapshots(),
        tables.HISTORY_DUMP: generator.repeated(generator.literals()),
        tables.DIMENSION: generator.versions(),
        tables.BAND_CORRECTIONS: generator.corrections(),
        tables.BAND_SCHEMES: generator.schemes(),
        tables.MERGES: generator.merges(),
        tables.POSTINGS: generator.repeated(generator.postings()),
        tables.ORDERS: generator.orders(),
    }


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.usual_state = {customer: self.any_state() for customer in IDS}

    def rarely(self, rare_value, default, probability=0.06):
        return rare_value if self.random() < probability else default

    def some(self, values: list, fraction: float) -> list:
        return [value for value in values if self.random() < fraction]

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 40
        return self.sample(rows, len(rows))

    def customer(self) -> str | None:
        return self.rarely(None, self.rarely(SKEWED_ID, self.choice(IDS), 0.33))

    def year(self) -> int | None:
        return self.rarely(self.choice([None, *OUT_OF_RANGE_YEARS]), self.choice(YEARS))

    def moment(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + self.choice(OFFSETS)

    def any_state(self) -> dict:
        return {
            CUSTOMERS.band: self.choice(LABELS),
            CUSTOMERS.active: self.choice(FLAGS),
        }

    def state(self, customer: str) -> dict:
        random_state = self.any_state()
        base_state = self.usual_state[customer]
        return {
            name: self.rarely(random_state[name], base_state[name], 0.35)
            for name in base_state
        }

    def metrics(self) -> dict:
        measures = {f"measure_{n}": self.choice(MEASURES) for n in (1, 2, 3)}
        return {"total_count": self.choice([None, 0, -1, 7, 2**31 - 1]), **measures}

    def attributes(self) -> dict:
        return {name: self.choice(TEXTS) for name in CUSTOMERS.attributes}

    def fact(self) -> dict:
        key = {"customer_id": self.customer(), "fiscal_period": self.year()}
        return {**key, **self.metrics(), **self.attributes()}

    def changes(self) -> list[dict]:
        change_types = ["upsert"] * 10 + ["delete"] * 6 + ["UPSERT", "", None]
        hot_key = {"customer_id": "c1", "fiscal_period": 2020}
        return [
            {
                "change_id": change_id,
                "changed_at": self.moment(),
                "change_type": self.choice(change_types),
                **self.fact(),
                **self.rarely(hot_key, {}, 0.3),
            }
            for change_id in range(-5, 500)
        ]

    def snapshots(self) -> list[dict]:
        rows = []
        for customer in self.some(IDS, 0.9):
            history = []
            for year in sorted(
                self.some(YEARS, 0.8) + self.some(OUT_OF_RANGE_YEARS, 0.05)
            ):
                element = {
                    "fiscal_year": self.rarely(self.year(), year, 0.2),
                    **self.metrics(),
                }
                history = self.rarely(history[1:], history, 0.1) + self.some(
                    [element], 0.7
                )
                history = history + self.some([None, {}, element], 0.06)
                rows.append(
                    {
                        "customer_id": customer,
                        "current_fiscal_year": year,
                        "fiscal_data": self.rarely(
                            self.choice([None, []]), history, 0.12
                        ),
                        "years_since_last_activity": self.choice(
                            [None, -1, 0, 0, 0, 1, 2, 5, 9]
                        ),
                        **self.state(customer),
                        **self.attributes(),
                    }
                )
        return self.sample(rows, len(rows))

    def incoming_snapshots(self) -> list[dict]:
        return [
            {
                "customer_id": customer,
                "current_fiscal_year": year,
                "delivered_at": self.rarely(None, self.moment()),
                **self.state(customer),
            }
            for customer in self.some(IDS, 0.9)
            for year in self.some(list(range(2021, 2027)), 0.8)
        ]

    def versions(self) -> list[dict]:
        rows = []
        for customer in self.some(IDS, 0.85):
            for start in self.some(YEARS, 0.4) + self.some(OUT_OF_RANGE_YEARS, 0.05):
                edge_case_end = self.choice(
                    [None, start - 2, 2022, 2023, 9999, 2**31 - 1]
                )
                end = self.choice([start, start, start + 1, 2021])
                rows.append(
                    {
                        "customer_id": customer,
                        "start_fiscal_year": start,
                        "end_fiscal_year": self.rarely(edge_case_end, end, 0.2),
                        "current_fiscal_year": self.rarely(
                            self.choice([None, 2020]), 2021, 0.1
                        ),
                        **self.state(customer),
                    }
                )
        return self.sample(rows, len(rows))

    def corrections(self) -> list[dict]:
        return [
            {
                "correction_id": correction_id,
                "customer_id": self.customer(),
                "from_year": self.year(),
                "to_year": self.year(),
                "performance_category": self.choice(LABELS),
            }
            for correction_id in self.sample(range(-9, 300), 300)
        ]

    def schemes(self) -> list[dict]:
        bounds = {
            "usual": (20, 15, 10),
            "equal": (15, 15, 15),
            "upside down": (0, 12, 20),
        }
        return [
            dict(
                zip(
                    tables.BAND_SCHEMES.schema.names,
                    [name, *map(Decimal, values)],
                    strict=True,
                )
            )
            for name, values in bounds.items()
        ]

    def merges(self) -> list[dict]:
        edges = [(self.customer(), self.customer()) for _ in range(50)]
        edges += [(f"link{n}", f"link{n + 1}") for n in range(9)] + [("c7", "link0")]
        edges += [(f"ring{n}", f"ring{(n + 1) % 4}") for n in range(4)] + [
            ("c8", "ring0")
        ]
        edges += [(f"leaf{n}", "c7") for n in range(40)]
        return [
            {"merge_id": merge_id, "customer_id": source, "merged_into": target}
            for merge_id, (source, target) in enumerate(self.sample(edges, len(edges)))
        ]

    def postings(self) -> list[dict]:
        return [
            {
                "posting_id": posting_id,
                "customer_id": self.customer(),
                "posted_at": self.rarely(None, self.moment()),
                "received_at": self.moment(),
                "amount": self.choice(MEASURES),
                **self.attributes(),
                "country_of_origin": self.choice([None, "", "a", "a", "a", "B"]),
            }
            for posting_id in range(-5, 900)
        ]

    def orders(self) -> list[dict]:
        prices = [
            None,
            float("nan"),
            float("inf"),
            -1.0,
            2e5,
            200000.01,
            3e5,
            4e5,
            400000.01,
        ]
        return [
            {
                "o_custkey": self.rarely(None, self.randrange(-2, 30)),
                "o_totalprice": self.choice(prices),
                "o_orderdate": self.rarely(
                    None, datetime(self.randrange(1993, 2004), 12, 31)
                ),
            }
            for _ in range(250)
        ]

    def corrupted(self, text: str) -> str:
        pos = self.randrange(len(text) + 1)
        extra_char = self.choice(['"', ",", " ", "\n", "\r", ")", "\\"])
        corruptions = [
            text[:pos],
            text[:pos] + extra_char + text[pos:],
            text + extra_char,
            "",
        ]
        return self.rarely(self.choice(corruptions), text, 0.25)

    def lines(self) -> list[dict]:
        csv_lines = [",".join(tables.FACTS.schema.names)] * 6 + [
            'a,1,,,,,"' + '""x' * 9000 + '",,,,,'
        ]
        for _ in range(400):
            numeric_fields = self.choices(NUMERIC_STRINGS, k=5)
            values = [self.customer(), *numeric_fields, *self.attributes().values()]
            csv_lines.append(",".join(map(self.csv_field, values)))
        return [
            {
                "line_id": n,
                "file_name": f"{n % 3}.csv",
                "line_number": n // 4,
                "line_text": text,
            }
            for n, text in enumerate(map(self.corrupted, csv_lines))
        ]

    def csv_field(self, value: str | None) -> str:
        quoted = '"' + (value or "").replace('"', '""') + '"'
        return (
            quoted
            if set(value or "") & set('",')
            else self.rarely(quoted, value or "", 0.2)
        )

    def literals(self) -> list[dict]:
        def make_element() -> str:
            fields = [
                self.rarely(text, "12", 0.4)
                for text in self.choices(NUMERIC_STRINGS, k=5)
            ]
            return self.rarely(
                self.choice(["NULL", '"(,,,,)"']), f'"({",".join(fields)})"', 0.3
            )

        return [
            {
                "customer_id": customer,
                "current_fiscal_year": year,
                "history_text": self.rarely(
                    None,
                    self.corrupted(
                        "{" + ",".join(make_element() for _ in range(length)) + "}"
                    ),
                ),
            }
            for customer in IDS
            for year, length in enumerate(range(4), start=2019)
        ]
