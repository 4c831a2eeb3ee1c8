"""Builders for small test datasets. All values, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sales.attributes import ATTRIBUTE_FEATURES, FEATURES
from shelfrank.sources.schemas import MONEY, SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    MONEY: pa.decimal128(38, 9),
}

# The last two sort differently as UTF-8 bytes than as UTF-16 code units.
EDGE_CASE_TEXTS = ["", " ", "null", "it's", "é", "é", "￮", "😀"]
EDGE_CASE_DESCRIPTIONS = [
    'a,"b"\\',
    "one\ntwo",
    "one\r\ntwo",
    "\r",
    " padded ",
    '""',
    "\\N",
    "#1\t\x00",
]

USERS = [*(f"u{n:02d}" for n in range(20)), "U01", "u01 ", *EDGE_CASE_TEXTS]
PRODUCTS = [*(f"p{n:02d}" for n in range(12)), *EDGE_CASE_TEXTS]
VALUES = ["a", "A", "b", "c", "", "it's", "😀"]


def utc(*parts: int) -> datetime:
    """Build a timezone-aware UTC datetime from its components."""
    return datetime(*parts, tzinfo=timezone.utc)


def to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema. Missing columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_shop(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every source table as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_sales_tables(
    purchases: Iterable[tuple[str, str, int]], created_at: datetime = utc(2025, 1, 1)
) -> dict[str, list]:
    """Build one invoice and one line item for each (user, product, quantity) purchase."""
    sales = [
        (f"{created_at:%F}-{index}", *purchase)
        for index, purchase in enumerate(purchases)
    ]
    return {
        "invoices": [
            {"invoice_id": i, "account_id": u, "date_created": created_at}
            for i, u, _, _ in sales
        ],
        "invoice_items": [
            {"invoice_id": i, "item_id": p, "quantity": q} for i, _, p, q in sales
        ],
    }


def stage_stream_files(
    source: str,
    target: Path,
    stream_tables: Sequence[str],
    chunks: Iterable[int],
    of: int,
) -> str:
    """Copy a dataset, shuffling each of `stream_tables` into `of` chunks and writing only `chunks`, one file each."""
    target.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        path = target / f"{name}.parquet"
        if name not in stream_tables:
            pq.write_table(table, path)
            continue
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        path.mkdir(exist_ok=True)
        for chunk in chunks:
            pq.write_table(
                table.take(shuffled_indices[chunk::of]), path / f"piece-{chunk}.parquet"
            )
    return str(target)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, hot keys, unknown IDs and boundary values."""
    gen = _RandomValueGenerator(seed)
    accounts = [
        _make_account(gen, user)
        for user in [*USERS[:-1], *gen.some(USERS[:10], 8), None, None]
    ]
    invoices = [
        _make_invoice(gen, f"i{n}")
        for n in [*range(60), *gen.some(range(60), 8), 0, 0, 0]
    ]
    invoices += [_make_invoice(gen, None), _make_invoice(gen, "")]
    lines = [_make_line(gen) for _ in range(260)]

    # Add an account that bought every product, one that bought most, and one with only a return.
    baskets = {
        "all": (PRODUCTS, 1),
        "most": (PRODUCTS[:-4], 2),
        "returns": (PRODUCTS[:1], -1),
    }
    for user, (products, quantity) in baskets.items():
        accounts.append(_make_account(gen, user))
        invoices.append({**_make_invoice(gen, user), "account_id": user})
        lines += [
            {**_make_line(gen), "invoice_id": user, "item_id": p, "quantity": quantity}
            for p in products
        ]
    lines.append({"item_id": "never counted", "invoice_id": "i1"})
    lines.append(
        {
            "item_id": "never counted",
            "invoice_id": "all",
            "quantity": 1,
            "product_name": "other",
        }
    )

    requests = [
        {
            "request_id": n,
            "account_id": gen.hot([*USERS, "all", "model only", "nobody"]),
            "item_id": gen.hot([*PRODUCTS, "model only", "nothing"]),
            "requested_at": gen.moment(),
        }
        for n in range(80)
    ]
    ratings = [
        {
            "rating_id": n,
            "account_id": gen.hot(USERS),
            "item_id": gen.hot(PRODUCTS),
            "stars": gen.one([0, 1, 2, 3, 4, 5, 6]),
            "rated_at": gen.one([utc(2025, 1, 1), utc(2025, 1, 2)]),
        }
        for n in range(200)
    ]
    return {
        "accounts": accounts + accounts[:3],
        "invoices": invoices + invoices[:4],
        "invoice_items": lines + lines[:10] + lines[:1] * 40,
        "account_feed": [
            _make_feed_record(gen, n) for n in gen.random.sample(range(500), 120)
        ],
        "product_ratings": ratings + ratings[:5],
        "list_requests": requests + requests[:10] + requests[:1] * 20,
        **_make_model_tables(gen),
    }


class _RandomValueGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one(self, choices: Sequence) -> object:
        return None if self.random.random() < 0.1 else self.random.choice(choices)

    def hot(self, choices: Sequence) -> object:
        return choices[0] if self.random.random() < 1 / 3 else self.one(choices)

    def some(self, choices: Sequence, count: int) -> list:
        return self.random.choices(choices, k=count)

    def moment(self) -> datetime | None:
        cutoffs = [
            utc(2025, 1, 1),
            utc(2025, 7, 1),
            utc(2025, 7, 31),
            utc(2025, 10, 1),
            utc(2025, 12, 1),
        ]
        return self.one(
            [
                cutoff - timedelta(microseconds=offset)
                for cutoff in cutoffs
                for offset in (0, 1)
            ]
        )

    def money(self) -> Decimal | None:
        return self.one(
            [
                Decimal(text)
                for text in ("0.005", "-0.005", "19.99", "12345678901.123456789")
            ]
        )

    def weight(self) -> float:
        return self.random.randint(-4, 4) / 4


def _make_account(gen: _RandomValueGenerator, account_id: str | None) -> dict:
    attributes = ("occupation", "loyalty_tier_id", "account_type", "membership_id")
    load_metadata = {
        "effective_load_time": gen.one([utc(2025, 1, 1)]),
        "load_id": gen.one([1, 2]),
    }
    return {
        "account_id": account_id,
        **{name: gen.one(VALUES) for name in attributes},
        **load_metadata,
    }


def _make_invoice(gen: _RandomValueGenerator, invoice_id: str | None) -> dict:
    created_at = gen.moment()
    return {
        "invoice_id": invoice_id,
        "account_id": gen.hot([*USERS[:14], *USERS[20:], "stranger"]),
        "date_created": created_at,
        "date_approved": created_at
        and gen.one([created_at + timedelta(seconds=s) for s in (300, 301)]),
        "effective_load_time": gen.moment(),
        "load_id": gen.one([0, 7, -7, 123456, -123456]),
        "total_amount": gen.money(),
        "tax_rate": gen.one([0.0, 1.0, 0.19, 0.04755, -0.1, 1.5, float("nan")]),
        **{
            name: gen.one(VALUES)
            for name in ("sales_channel", "ua_device", "occupation")
        },
        "credit_card_transaction_id": gen.one([None, "", "made-up"]),
        "paypal_transaction_id": gen.one([None, "made-up"]),
    }


def _make_line(gen: _RandomValueGenerator) -> dict:
    product = gen.hot(PRODUCTS)
    default_values = random.Random(product or "").choices(VALUES, k=5)
    attributes = zip(
        ("product_name", "category", "item_type", "finish", "print_size"),
        default_values,
    )
    return {
        "item_id": product,
        "invoice_id": gen.hot([*(f"i{n}" for n in range(55)), "", "orphan"]),
        "line_number": gen.one(["1", "2", "10"]),
        "quantity": gen.one([1, 1, 1, 2, 3, 0, -2, 50]),
        **{name: gen.one([value] * 6 + ["z"]) for name, value in attributes},
        "description": gen.one(EDGE_CASE_DESCRIPTIONS + EDGE_CASE_TEXTS),
        "total_amount": gen.money(),
        "is_item": gen.one([True, False]),
        "entry_date": gen.one(
            [date(2024, 12, 29), date(2024, 12, 30), date(2025, 1, 5), date(2025, 6, 1)]
        ),
        "effective_load_time": gen.moment(),
        "inserted_date_time": gen.one([datetime(2025, 3, 9, 2, 30, 0, 1)]),
    }


def _make_feed_record(gen: _RandomValueGenerator, record_id: int) -> dict:
    timestamps = [
        "2024-02-29 23:59:59",
        " 2025-03-09 02:30:00 UTC ",
        "0001-01-01 00:00:00",
        "",
        " ",
    ] * 12
    timestamps += [
        "2025-02-30 08:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "2025-1-1 0:00:00",
    ]
    timestamps += [
        "2025-01-01",
        "2025-01-01 00:00:00\n",
        "2025-01-01 00:00:00 utc",
        "0000-01-01 00:00:00",
    ]
    numbers = ["1", "-0", "007", " 2 ", "9" * 18] * 6 + [
        "9" * 19,
        "+1",
        "1.0",
        "٣",
        "\t1",
    ]
    return {
        "record_id": record_id,
        "account_id": gen.hot([*USERS[5:], " new ", "new", "\tnew"]),
        **{
            n: gen.one(timestamps)
            for n in SCHEMAS["account_feed"]
            if n.endswith("_date")
        },
        **{
            n: gen.one([*VALUES, " a "])
            for n in ("occupation", "loyalty_tier_id", "account_type")
        },
        "trial_pro_level_used": gen.one(
            ["true", "FALSE", " True "] * 6 + ["t", "yes", "1", "falſe"]
        ),
        "subscription_type": gen.one(numbers),
    }


def _make_model_tables(gen: _RandomValueGenerator) -> dict[str, list[dict]]:
    shared = [gen.weight() for _ in range(20)]

    def sample_factors() -> list[float]:
        independent = [gen.weight() for _ in range(20)]
        return gen.random.choice(
            [independent] * 4 + [shared, shared, [2 * x for x in shared], [0.0] * 20]
        )

    users = [*USERS[3:], USERS[0], "all", "most", "model only"]
    products = PRODUCTS[:-3] + PRODUCTS[-1:]
    values_by_feature = {
        "intercept": ["all"],
        "product_id": [*PRODUCTS[2:], "model only"],
    }
    values_by_feature.update(dict.fromkeys(ATTRIBUTE_FEATURES, VALUES[1:]))
    return {
        "mf_user_factors": [
            {"user_id": user, "factors": sample_factors()}
            for user in [*users, "stranger"]
        ],
        "mf_product_factors": [
            {"product_id": product, "factors": sample_factors()} for product in products
        ],
        "logistic_weights": [
            {"feature": feature, "feature_value": value, "weight": gen.weight()}
            for feature, values in values_by_feature.items()
            for value in values
        ],
        "logistic_user_weights": [
            {"user_id": user, "weight": gen.weight()} for user in users[2:]
        ],
        "logistic_means": [
            {"feature": feature, "mean_weight": gen.weight()} for feature in FEATURES
        ],
    }
