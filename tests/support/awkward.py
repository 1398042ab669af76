"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the contact details and the deliberately corrupted text.
Low-cardinality ids and values cause key collisions within and across batches. Batch numbers have gaps,
load timestamps are tied or out of order, and load ids are uncorrelated with either.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillhouse.model.feeds import CUSTOMERS, FEEDS, ORDER_LINES, ORDERS, PRODUCTS

# The second batch falls in Madrid's spring DST gap; all timestamps of the third batch precede it.
BATCH_TIMES = {
    -3: datetime(2026, 2, 27, 2, 30),
    2: datetime(2026, 3, 29, 2, 30),
    3: datetime(2026, 3, 1),
    20260601: datetime(2026, 6, 1),
}
LONG_AGO = datetime(2024, 1, 1)

_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-4",
    "1.5",
    "1e3",
    "7.",
    "\t7",
    "7\n",
    "٧",
    "NaN",
    "9223372036854775808",
]
_EDGE_CASE_CATEGORIES = [None, "", " ", "Té", " " * 100 + "Pad", "c" * 101]
_INVALID_AMOUNTS = [
    None,
    "",
    "-0.005",
    "1,50",
    "$2",
    "1e3",
    "NaN",
    ".5",
    "5.",
    "10000000000.00",
]


class _DataGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.12):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def id_text(self, max_id):
        number = 1 if self.random() < 0.2 else self.randint(1, max_id)
        return self.mostly(
            [f"{number}", f"00{number}", f" +{number} ", f"{number}.00"],
            _INVALID_NUMBERS,
            0.06,
        )

    def record(self, feed):
        if feed is CUSTOMERS:
            return [
                self.id_text(30),
                self.mostly(
                    ["Ana", " ana "],
                    [None, "", " ", "Ana\t", "Straße", "n" * 100, "n" * 101],
                ),
                self.mostly(
                    ["Ruiz"],
                    ["ñu", "\N{NO-BREAK SPACE}", 'O"Neil, Jr.', "two\nlines", "\\N"],
                ),
                self.mostly(
                    ["a@example.com", "A@example.com"], [None, "", "n/a", "e" * 201]
                ),
                self.mostly(
                    ["555-0100"], [None, "", "ext", "EXT", "5" * 51, "5" * 101]
                ),
                self.mostly(
                    ["Lima", "lima ", "Cusco"], [None, "", "\N{IDEOGRAPHIC SPACE}Lima"]
                ),
                self.mostly(["Peru", "Chile"], ["", "\N{GRINNING FACE}" * 100]),
                self.mostly(
                    [None, "Retail"],
                    ["", " ", "a/b", "a\\b", "unknown", "50%=é: ", "s" * 51],
                    0.3,
                ),
            ]
        if feed is PRODUCTS:
            return [
                self.id_text(16),
                self.mostly(
                    ["Saw", " SAW"],
                    [None, "", " ", '1/2" pipe', "a\r\nb", "#1", "p" * 201],
                ),
                self.mostly(
                    ["Tools", " toys", "TOYS", "Lost"], _EDGE_CASE_CATEGORIES, 0.3
                ),
                self.mostly(
                    ["10", "10.00", "9.995"],
                    [*_INVALID_AMOUNTS, "-0.004", "99999999.994", "99999999.995"],
                ),
                self.mostly(["0", "5"], ["-1", "2147483647", "2147483648", None]),
            ]
        if feed is ORDERS:
            return [
                self.id_text(45),
                self.id_text(34),
                self.mostly(
                    [
                        "2023-01-01",
                        " 2024-02-29 ",
                        "2026-03-29",
                        "2026-06-01",
                        "2026-12-31",
                    ],
                    [
                        None,
                        "",
                        "2022-12-31",
                        "2027-01-01",
                        "2023-02-29",
                        "0000-01-01",
                        "0001-01-01",
                        "9999-12-31",
                    ]
                    + [
                        "2024-1-5",
                        "03/04/2024",
                        "4/13/2024",
                        "2024-01-05 24:00:00",
                        "\t2024-01-05 1:2:3",
                        "2024",
                    ]
                    + ["2024-05-05" + " " * 41],
                    0.3,
                ),
                self.mostly(
                    ["Pending", " shipped ", "CANCELLED"],
                    [None, "", "lost", "Delivered\t", "s" * 51],
                ),
            ]
        return [
            self.id_text(50),
            self.id_text(18),
            self.mostly(
                ["1", "3"],
                ["0", "8", "2147483647", "2147483648", " 3\N{NO-BREAK SPACE}", None],
            ),
            self.mostly(
                ["10", "10.004", "0.20"],
                [*_INVALID_AMOUNTS, "0", "9999999999.99", "9999999999.99"],
            ),
            self.mostly([None], ["3.335", "", "-1", "x", "100000000"], 0.3),
        ]

    def feed(self, feed, count):
        rows = []
        for load_id in self.sample(range(-(10**15), 10**15), count):
            batch_no = self.choice(list(BATCH_TIMES))
            offset = self.mostly(
                [timedelta(0), timedelta(seconds=1)],
                [timedelta(days=-30), timedelta(days=-9900)],
            )
            metadata = {
                "load_id": load_id,
                "batch_no": batch_no,
                "loaded_at": BATCH_TIMES[batch_no] + offset,
            }
            rows.append(metadata | dict(zip(feed.columns, self.record(feed))))
        return rows

    def csv_bytes(self, feed):
        indices = self.sample(
            range(len(feed.fields)), len(feed.fields) - self.mostly([0], [1], 0.25)
        )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(
            [self.choice([feed.fields[i].name, feed.fields[i].header]) for i in indices]
            + ["note"]
        )
        for _ in range(self.mostly([25], [0])):
            record = self.record(feed)
            writer.writerow(
                self.mostly(
                    [[record[i] for i in indices] + ["x\\"]],
                    [[], record[:2], record * 2],
                    0.08,
                )
            )
        return self.choice([b"", b"\xef\xbb\xbf"]) + buffer.getvalue().encode()

    def csv_files(self):
        file_feeds = {feed.file_name: feed for feed in FEEDS} | {
            "Customers_2.csv": CUSTOMERS,
            "product_orders.csv": PRODUCTS,
            "more_order_details.csv": ORDER_LINES,
            "tills.csv": ORDERS,
            "old/orders.csv": ORDERS,
            "orders.CSV": ORDERS,
        }
        files = [
            (f"branch_{n}", name, self.csv_bytes(feed))
            for n in range(3)
            for name, feed in file_feeds.items()
        ]
        files += [
            ("lost", "orders.csv", None),
            ("latin", "orders.csv", b"a\n\xf1"),
            ("empty", "orders.csv", b""),
        ]
        ids = self.sample(range(-(10**18), 10**18), len(files))
        return [
            (file_id, folder, name, LONG_AGO, content)
            for file_id, (folder, name, content) in zip(ids, files)
        ]

    def api_record(self):
        def random_number():
            return self.mostly(
                [1, 2, 3, -4, "2", 3.0], [None, 1.5, "x", True, [1], 2**63]
            )

        def random_text(*common_values):
            return self.mostly(
                common_values, [None, 7, False, {"a": 1}, "", "é" * 501], 0.06
            )

        fields = {
            "id": self.choice([random_number(), self.randint(1, 40)]),
            self.choice(["userId", "user_id"]): random_number(),
            self.choice(["userId", "postId"]): random_number(),
            "post_id": random_number(),
            "email": random_text(
                "a@example.com", " A@example.com", "b@example.com", " "
            ),
            **{
                name: random_text("x", 'a "b"\n')
                for name in ("name", "username", "phone", "title", "body")
            },
        }
        fields.pop(self.mostly(["website"], list(fields)), None)
        return self.mostly([fields], [None, 5, "text", json.dumps(fields), [fields]])

    def api_responses(self):
        rows = []
        for request_id in range(50):
            endpoint = self.choice(
                ["/users", "/posts", "/comments", "/comments", "/Users", "comments"]
            )
            for attempt in self.sample(range(1, 5), self.randint(1, 3)):
                page = json.dumps(
                    [self.api_record() for _ in range(self.randint(0, 8))]
                )
                body = self.mostly(
                    [page],
                    [
                        None,
                        "",
                        "null",
                        "{}",
                        page[:-1],
                        page + "]",
                        page + " x",
                        "['a']",
                    ],
                    0.2,
                )
                status = self.mostly([200], [None, 206, 500], 0.3)
                rows += [
                    (request_id, endpoint, attempt, status, BATCH_TIMES[2], body)
                ] * self.randint(1, 2)
        return rows

    def sale(self, sale_key):
        keys = [
            self.randint(1, 8) * 3,
            self.randint(1, 6) * 5,
            self.choice([1, 7, 366, 425, 800, 1461]),
        ]
        measures = [
            self.randint(1, 3),
            Decimal("2.50"),
            self.choice([Decimal("0"), Decimal("5"), Decimal("-1.25")]),
        ]
        status = self.choice(["Pending", " cancelled"])
        order_id = self.randint(16, 18) if keys[-1] == 1461 else self.randint(1, 15)
        return (
            sale_key,
            *keys,
            self.choice([2, 9]),
            *measures,
            order_id,
            status,
            LONG_AGO,
        )


def generate_edge_case_tables(seed):
    """Return all input tables, keyed by name. Feed rows are dicts; all other rows are tuples."""
    generator = _DataGenerator(seed)
    emails = [
        "a@example.com",
        " A@EXAMPLE.COM",
        None,
        "N/A",
        "n/a",
        "555-0100",
        "",
        "z@example.com",
    ]
    phones = ["555-0100", "1", "1", "2", None, "", "2", "N/A"]
    return {
        **{
            feed.name: generator.feed(feed, count)
            for feed, count in zip(FEEDS, (160, 90, 220, 600))
        },
        "csv_files": generator.csv_files(),
        "api_responses": generator.api_responses(),
        "dw_categories": [
            (2, "TOOLS", None, LONG_AGO),
            (9, "KIDS' CORNER", "", LONG_AGO),
            (4, "UNSOLD", "", LONG_AGO),
        ],
        "dw_customers": [
            (
                n * 3,
                n,
                "ANA RUIZ",
                email,
                phone,
                "LIMA",
                [None, "PERU"][n % 2],
                "GENERAL",
            )
            + ([None, date(2023, 5, 1)][n % 3 > 0], n % 4 > 0, LONG_AGO)
            for n, (email, phone) in enumerate(zip(emails, phones), 1)
        ],
        "dw_products": [
            (
                n * 5,
                n,
                "SAW",
                ["TOOLS", "TÉ", "SIN CATEGORÍA"][n % 3],
                Decimal("10"),
                "RETIRADO",
                LONG_AGO,
            )
            for n in range(1, 8)
        ],
        "dw_sales": [generator.sale(sale_key) for sale_key in range(10, 190, 2)],
    }
