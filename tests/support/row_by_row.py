"""Naive reference implementation of the loads that processes batches sequentially, one row at a time."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

CENT = Decimal("0.01")
STATUSES = ["UNKNOWN", "PENDING", "SHIPPED", "DELIVERED", "CANCELLED"]
MAX_LENGTHS = {
    "email": 200,
    "product_name": 200,
    "segment": 50,
    "order_date": 50,
    "status": 50,
}


def parse_integer(text, bits=64):
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.0+)? *", text or "")
    return (
        int(match[1])
        if match and -(2 ** (bits - 1)) <= int(match[1]) < 2 ** (bits - 1)
        else None
    )


def amount(text, precision=10):
    if (
        not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text or "")
        or abs(Decimal(text)) > 10**precision
    ):
        return None
    value = Decimal(text).quantize(CENT, ROUND_HALF_UP)
    return value if abs(value) < 10 ** (precision - 2) else None


def day(text):
    match = re.fullmatch(r" *([0-9]{4})-([0-9]{2})-([0-9]{2}) *", text or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def valid(rows):
    """Yield the valid rows of any feed in arrival order, with numeric fields parsed."""
    for raw_row in sorted(
        rows, key=lambda row: (row["batch_no"], row["loaded_at"], row["load_id"])
    ):
        row, is_valid = dict(raw_row), True
        for name, text in raw_row.items():
            if name in ("customer_id", "product_id", "order_id", "quantity"):
                row[name] = parse_integer(text, 32 if name == "quantity" else 64)
                is_valid &= (row[name] or 0) > 0
            elif name in ("price", "total_price", "stock"):
                row[name] = (
                    parse_integer(text, 32)
                    if name == "stock"
                    else amount(text, 10 if name == "price" else 12)
                )
                is_valid &= row[name] is not None and row[name] >= 0
            elif name == "unit_price":
                row[name] = amount(text)
            elif name != "segment":
                is_valid &= bool(text) if name.endswith("_name") else text is not None
        if is_valid:
            yield row


def fits(row):
    return all(
        len(text) <= MAX_LENGTHS.get(name, 100)
        for name, text in row.items()
        if isinstance(text, str)
    )


def normalize_text(text):
    return (text or "").strip(" ").upper()


def per_unit(line):
    return (line["total_price"] / line["quantity"]).quantize(CENT, ROUND_HALF_UP)


class ReferenceWarehouse:
    """In-memory model of all loaded tables as dicts and lists, without surrogate keys."""

    def __init__(self, tables):
        self.tables = tables
        self.categories = {row[1]: row[3] for row in tables["dw_categories"]}
        self.customers = {row[1]: list(row[2:]) for row in tables["dw_customers"]}
        self.products = {row[1]: list(row[2:]) for row in tables["dw_products"]}
        product_ids = {row[0]: row[1] for row in tables["dw_products"]}
        self.sold = {(row[8], product_ids[row[2]]) for row in tables["dw_sales"]}
        self.sales, self.rejects = [], []
        self.orders = {}
        self.order_lines = []
        self.waiting = []
        self.seen_lines = set()
        self.history, self.mark = {}, datetime(2000, 1, 1)
        self.stored = {
            name: {}
            for name in (
                "customer_feed",
                "product_feed",
                "order_feed",
                "order_line_feed",
            )
        }
        self.spellings, self.refusals = {}, []

    def load(self, batch_no):
        batch = {
            name: list(valid(r for r in self.tables[name] if r["batch_no"] == batch_no))
            for name in self.stored
        }
        self._store(batch)
        customers, products, orders, lines = (
            list(filter(fits, rows)) for rows in batch.values()
        )
        self._merge_customers(customers)
        self._merge_products(products)
        self._version(customers)
        headers = {row["order_id"]: row for row in orders if day(row["order_date"])}
        self._sell(lines, headers, {row["order_id"] for row in orders})
        self._order(lines, headers, batch_no)

    def _merge_customers(self, rows):
        def comparison_key(values):
            return [value and value.upper() for value in values[:6]]

        for customer_id, row in {row["customer_id"]: row for row in rows}.items():
            values = [
                f"{normalize_text(row['first_name'])} {normalize_text(row['last_name'])}"
            ]
            values += [row[name].strip(" ") or "N/A" for name in ("email", "phone")]
            values += [
                normalize_text(row[name]) or "DESCONOCIDO"
                for name in ("city", "country")
            ]
            values += [normalize_text(row["segment"]) or "GENERAL"]
            current = self.customers.setdefault(
                customer_id, [*values, row["loaded_at"].date(), True, row["loaded_at"]]
            )
            if comparison_key(current) != comparison_key(values):
                current[:6], current[-1] = values, row["loaded_at"]

    def _merge_products(self, rows):
        for row in rows:
            if normalize_text(row["category"]):
                self.categories.setdefault(
                    normalize_text(row["category"]), row["loaded_at"]
                )
        for product_id, row in {row["product_id"]: row for row in rows}.items():
            values = [
                normalize_text(row["product_name"]),
                normalize_text(row["category"]) or "SIN CATEGORÍA",
                row["price"],
            ]
            current = self.products.setdefault(
                product_id, [*values, "ACTIVO", row["loaded_at"]]
            )
            if current[:3] != values:
                current[:3], current[-1] = values, row["loaded_at"]

    def _version(self, rows):
        new_rows = [row for row in rows if row["loaded_at"] > self.mark]
        for customer_id, row in {row["customer_id"]: row for row in new_rows}.items():
            columns = ("first_name", "last_name", "city", "country")
            tracked_values = [
                row[name].strip().upper() or "DESCONOCIDO" for name in columns
            ]
            tracked_values.insert(2, row["email"].strip() or "N/A")
            versions = self.history.setdefault(customer_id, [])
            if versions and versions[-1][:5] == tracked_values:
                continue
            if versions:
                versions[-1][-2:] = row["loaded_at"], False
            segment = (row["segment"] or "").strip().upper() or "GENERAL"
            versions.append(
                [
                    *tracked_values,
                    segment,
                    row["loaded_at"],
                    datetime(9999, 12, 31),
                    True,
                ]
            )
        self.mark = max([self.mark, *(row["loaded_at"] for row in new_rows)])

    def _sell(self, lines, headers, batch_order_ids):
        existing_keys = set(self.sold)
        for line in lines:
            line_key = (line["order_id"], line["product_id"])
            header = headers.get(line["order_id"])
            if not header:
                reason = (
                    "bad_date" if line["order_id"] in batch_order_ids else "no_header"
                )
            elif not 2023 <= day(header["order_date"]).year <= 2026:
                reason = "outside_calendar"
            elif header["customer_id"] not in self.customers:
                reason = "no_customer"
            elif line["product_id"] not in self.products:
                reason = "no_product"
            elif (
                category := self.products[line["product_id"]][1]
            ) not in self.categories:
                reason = "no_category"
            elif line_key in existing_keys:
                reason = "already_loaded"
            else:
                price = (
                    per_unit(line) if line["unit_price"] is None else line["unit_price"]
                )
                sale = (
                    header["customer_id"],
                    category,
                    day(header["order_date"]),
                    price,
                    header["status"],
                )
                self.sales.append((line["load_id"], *line_key, *sale))
                self.sold.add(line_key)
                continue
            self.rejects.append((line["load_id"], reason))

    def _order(self, lines, headers, batch_no):
        def dedup_key(line):
            return (
                line["order_id"],
                line["product_id"],
                line["quantity"],
                line["total_price"],
            )

        self.waiting += [
            line for line in lines if dedup_key(line) not in self.seen_lines
        ]
        self.seen_lines.update(map(dedup_key, lines))
        for order_id, row in headers.items():
            status = (
                STATUSES.index(normalize_text(row["status"])) + 1
                if normalize_text(row["status"]) in STATUSES
                else 1
            )
            total = sum(
                line["total_price"]
                for line in self.waiting
                if line["order_id"] == order_id
            )
            new_order = [
                row["customer_id"],
                day(row["order_date"]),
                status,
                total,
                batch_no,
                row["loaded_at"],
            ]
            current = self.orders.setdefault(order_id, new_order)
            if current[2] != status:
                current[2], current[-1] = status, row["loaded_at"]
        matched_lines = [
            line for line in self.waiting if line["order_id"] in self.orders
        ]
        self.order_lines += [
            (line["load_id"], per_unit(line), batch_no) for line in matched_lines
        ]
        self.waiting = [
            line for line in self.waiting if line["order_id"] not in self.orders
        ]

    def _store(self, batch):
        customers, products, orders, _ = self.stored.values()
        for row in batch["customer_feed"]:
            self._offer(
                "customer_feed",
                row,
                row["customer_id"],
                too_long=not fits(row) or len(row["phone"]) > 50,
            )
        for row in batch["product_feed"]:
            category = row["category"].strip(" ")
            if 0 < len(category) <= 100:
                self.spellings.setdefault(category.upper(), category)
            too_long = len(row["product_name"]) > 200 or len(category) > 100
            self._offer(
                "product_feed",
                row,
                row["product_id"],
                too_long=too_long,
                no_category=not category,
            )
        for row in batch["order_feed"]:
            errors = {
                "too_long": len(row["status"]) > 50,
                "bad_date": not day(row["order_date"]),
            }
            self._offer(
                "order_feed",
                row,
                row["order_id"],
                **errors,
                no_customer=row["customer_id"] not in customers,
            )
        for row in batch["order_line_feed"]:
            order_id, product_id = key = row["order_id"], row["product_id"]
            errors = {
                "out_of_range": per_unit(row) >= 10**8,
                "no_order": order_id not in orders,
            }
            self._offer(
                "order_line_feed",
                row,
                key,
                **errors,
                no_product=product_id not in products,
            )

    def _offer(self, feed, row, key, **errors):
        errors["duplicate"] = key in self.stored[feed]
        if reason := next((name for name, failed in errors.items() if failed), None):
            self.refusals.append((feed, row["load_id"], row["batch_no"], reason))
        else:
            self.stored[feed][key] = row["load_id"]
