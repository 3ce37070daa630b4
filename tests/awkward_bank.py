"""A small synthetic banking dataset covering every edge case allowed in the sources.

The data is skewed: one customer and one account each hold a third of the rows. IDs can be empty,
padded or outside the Basic Multilingual Plane; every nullable column has nulls; amounts reach
their type's limits; and timestamps fall on load boundaries and in a daylight saving gap. The
malformed CSV lines are also synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import (
    account,
    branch,
    customer,
    make_landing_lines,
    loan,
    product,
    transaction,
)

HOT_CUSTOMER, HOT_ACCOUNT = "C-hot", "A-hot"
EDGE_IDS = [
    "",
    " C1",
    "c1",
    'x,"y"\nz',
    "\U0001f3e6",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
NAMES = [
    " d'arvo-KEL 3rd",
    "\N{NO-BREAK SPACE}ÉLO  ñu\t",
    "иван ПЕТРОВ\n",
    'Quote "Q", back\\slash\\',
    "line\r\nbreak",
    "NA",
    "",
    " \t",
    "123",
    "ab" * 900,
    "ab" * 450 + "x" + "ab" * 450,
    *("Ann Roy", "ANN-ROY", "An Roy", "Ann Ray", "Ann Raye", "Nan Roy", "a", "b", "ab"),
]
SEGMENTS = ["retail", "retail", "premium", "business", "Retail", None]
EDGE_TIMES = [
    "2024-03-10 02:30:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01",
    "2025-06-24",
    "2025-07-01",
    "2025-09-30 23:59:59.999999",
    "2025-10-01",
    "2026-01-01",
]
EDGE_AMOUNTS = [None, 0, "0.01", "-0.50", "9999999999999999.99", "-9999999999999999.99"]
TRANSACTION_HEADER = (
    "transaction_id,account_id,branch_id,product_id,txn_date,amount,transaction_type,channel,"
    "is_fraud_flag"
)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    branch_ids = ["B1", "B2", "B3", "b1", ""]
    product_ids = ["P1", "P2", "P3", "P4", "P5", ""]
    customer_ids = [f"C{index}" for index in range(50)] + EDGE_IDS
    account_ids = [f"A{index}" for index in range(70)] + EDGE_IDS

    def random_date() -> date:
        return date(2024, 1, 1) + timedelta(days=rng.randrange(731))

    def random_posted_at(event_date: date) -> datetime:
        if rng.random() < 0.08:
            return datetime.fromisoformat(choice(EDGE_TIMES))
        delay = timedelta(
            days=choice([0, 0, 0, 1, 30, 31, 200]), microseconds=rng.randrange(10**10)
        )
        return datetime.fromisoformat(str(event_date)) + delay

    def random_foreign_key(ids: list[str], hot_key: str | None = None) -> str | None:
        if hot_key and rng.random() < 0.35:
            return hot_key
        return (
            choice([None, "nobody", f" {ids[1].lower()} "])
            if rng.random() < 0.1
            else choice(ids)
        )

    def random_amount() -> Decimal | str | None:
        if rng.random() < 0.1:
            return choice(EDGE_AMOUNTS)
        return Decimal(rng.randrange(-5_000, 20_000)) / 100

    def simulate_redelivery(rows: list[dict], *key_columns: str) -> list[dict]:
        unique_rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        with_duplicates = (
            unique_rows
            + rng.sample(unique_rows, len(unique_rows) // 8)
            + unique_rows[:1] * 12
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_customer_row(customer_id: str) -> dict:
        record_date = choice([random_date(), random_date(), date(2024, 5, 31)])
        return customer(
            customer_id,
            record_date,
            name=choice([*NAMES, None]),
            dob=choice(["1980-01-01", "1980-01-01", "0001-01-01", None]),
            segment=choice(SEGMENTS),
            city=choice(["Aby", "Aby", "Unknown", "", None]),
            province=choice(["XA", "XB", None]),
            signup_date=choice(["2020-02-29", None]),
            posted_at=random_posted_at(record_date),
        )

    def make_account_row(account_id: str) -> dict:
        open_date = random_date()
        return account(
            account_id,
            (
                HOT_CUSTOMER
                if account_id == HOT_ACCOUNT
                else random_foreign_key(customer_ids, HOT_CUSTOMER)
            ),
            branch_id=random_foreign_key(branch_ids),
            account_type=choice(["savings", "credit", "SAVINGS", None]),
            open_date=choice(
                [open_date] * 12 + [None, None, "1582-10-10", "9999-12-31"]
            ),
            status=choice(["active", "closed", "frozen", None]),
            posted_at=random_posted_at(open_date),
        )

    accounts = [
        make_account_row(id_)
        for id_ in account_ids + account_ids[:25] + [HOT_ACCOUNT] * 40
    ]

    def make_transaction_row(index: int) -> dict:
        txn_date = random_date()
        row = transaction(
            f"T{index}" if index else "",
            random_foreign_key(account_ids, HOT_ACCOUNT),
            txn_date,
            branch_id=random_foreign_key(branch_ids),
            product_id=random_foreign_key(product_ids),
            amount=random_amount(),
            transaction_type=choice(["deposit", "payment", "Payment", None]),
            channel=choice(["branch", "atm", "online", "mobile", " online", None]),
            is_fraud_flag=choice([True, False, False, None]),
            posted_at=random_posted_at(txn_date),
        )
        if rng.random() < 0.1:
            account_row = choice(accounts)
            lead_time = timedelta(
                hours=choice([0, 1, 168]), microseconds=choice([-1, 0, 1])
            )
            row.update(
                account_id=account_row["account_id"],
                posted_at=account_row["posted_at"] - lead_time,
            )
        return row

    def make_loan_row(index: int) -> dict:
        application_date = choice([random_date(), random_date(), date(2025, 3, 31)])
        return loan(
            f"L{index}",
            random_foreign_key(customer_ids, HOT_CUSTOMER),
            application_date,
            branch_id=random_foreign_key(branch_ids),
            product_id=random_foreign_key(product_ids),
            loan_amount=random_amount(),
            approved=choice([True, True, True, False, None]),
            defaulted=choice([True, False, False, None]),
            interest_rate=choice(["3.50", "7.25", "999.99", 0, None]),
            posted_at=random_posted_at(application_date),
        )

    branches = [
        branch("B1"),
        branch("B2", province="XB"),
        branch("B3", branch_name=None, city=None, province=None),
        branch("b1", branch_name=' The "Old", Mill\n'),
        branch("", branch_name="quay"),
        branch("idle", branch_name="Idle"),
    ]
    products = [
        *(
            product(id_, product_name=choice(["Saver", "Card", None]))
            for id_ in product_ids
        ),
        product("P2", product_category=None),
        product("unsold", product_category="lease"),
    ]
    customers = [
        make_customer_row(id_) for id_ in customer_ids * 2 + [HOT_CUSTOMER] * 90
    ]
    return {
        "raw_branches": simulate_redelivery(branches, "branch_id"),
        "raw_products": simulate_redelivery(products, "product_id"),
        "raw_customers": simulate_redelivery(customers, "customer_id", "posted_at"),
        "raw_accounts": simulate_redelivery(accounts, "account_id", "posted_at"),
        "raw_transactions": simulate_redelivery(
            [make_transaction_row(n) for n in range(1200)], "transaction_id"
        ),
        "raw_loan_applications": [make_loan_row(index) for index in range(200)],
        "landing_lines": _generate_landing_lines(rng),
    }


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    choice = rng.choice
    valid_fields = [
        "T1",
        "A1",
        "B1",
        "P1",
        "2024-02-29",
        "-12.5",
        "payment",
        "atm",
        "True",
    ]
    edge_case_fields = [
        *("", '""', " ", '"a,""b"""', 'a"b', '"open', '"shut"x', "x,y", "é" * 5000),
        *("2023-02-29", "2024-2-1", "0000-01-01", '"2024-01-31"', "2024-01-01 "),
        *(
            '"1,204.50"',
            "n/a",
            "1.234",
            "1.",
            "+1",
            "9" * 16,
            "9" * 17,
            "9" * 19,
            "yes",
            "fALSE",
        ),
    ]

    def random_line() -> str | None:
        fields = [
            choice(edge_case_fields) if rng.random() < 0.12 else field
            for field in valid_fields
        ]
        return choice(
            [",".join(fields)] * 12
            + [None, "", ";".join(valid_fields), TRANSACTION_HEADER]
        )

    quoted_header = ",".join(f'"{name}"' for name in TRANSACTION_HEADER.split(","))
    headers = [TRANSACTION_HEADER, quoted_header, TRANSACTION_HEADER.upper()]
    headers += [None, "", 'a,"b', "a,,a"]
    lines = []
    for index in range(40):
        lines += make_landing_lines(
            choice(headers + headers[:2] * 3),
            *(random_line() for _ in range(choice([0, 1, 2, 3, 40]))),
            feed=choice(
                ["transactions"] * 4 + ["customers", "loan_applications", "other"]
            ),
            file_name=f"file-{index}.csv",
            first_id=len(lines) + 1,
        )
    return [
        row for row in lines if (row["file_name"], row["line_no"]) != ("file-5.csv", 1)
    ]
