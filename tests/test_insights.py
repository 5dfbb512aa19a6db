"""Products bought together against SQL, and determining columns against a search of all sets."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, permutations
from pathlib import Path

import pyarrow as pa
import pytest
from conftest import assert_same_rows, duck_rows

from starloom.operators import partners
from starloom.operators.dependencies import determining_sets
from starloom.plans import insights
from starloom.plans.insights_sql import PRODUCTS_BOUGHT_TOGETHER_SQL
from starloom.plans.star import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from starloom.session import shared_dir


def all_sets(rows: list[tuple], columns: list[str], percent: int) -> set[tuple]:
    found: dict[tuple, int] = {}
    for size in range(1, len(columns)):
        for chosen in combinations(range(len(columns)), size):
            for other in set(range(len(columns))) - set(chosen):
                values = defaultdict(Counter)
                for row in rows:
                    values[tuple(row[i] for i in chosen)][row[other]] += 1
                exceptions = len(rows) - sum(max(v.values()) for v in values.values())
                smaller = any(d == other and set(s) < set(chosen) for s, d in found)
                if exceptions * 100 <= percent * len(rows) and not smaller:
                    found[chosen, other] = exceptions
    return {(", ".join(columns[i] for i in s), columns[d], n, n == 0) for (s, d), n in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_bought_together(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same_rows(insights.products_bought_together(spark, source), *duck_rows(source, PRODUCTS_BOUGHT_TOGETHER_SQL))


def best_of(groups: list[list], partners: int) -> set[tuple]:
    shared = Counter(pair for group in groups for pair in permutations(group, 2))
    ranked = defaultdict(list)
    for (item, partner), n in shared.items():
        ranked[item].append((-n, partner))
    return {(item, r, p, -n) for item, found in ranked.items() for r, (n, p) in enumerate(sorted(found)[:partners], 1)}


def stored_bytes(spark) -> int:
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return sum(f.stat().st_size for f in folder.rglob("part-*"))


def test_pairs_of_large_baskets_are_not_stored(spark):
    # Made-up sales: four baskets of up to 1,000 SKUs have over 800,000 different pairs.
    baskets = [[f"S{i:04d}" for i in range(0, 3000, step) if i % 7 != step][:1000] for step in (1, 2, 3, 5)]
    rows = [(f"C{n}", date(2024, 1, 1), sku, 1) for n, basket in enumerate(baskets) for sku in [*basket, basket[0]]]
    feed = spark.createDataFrame(rows, "customer_id string, transaction_date date, sku string, quantity int")
    shared_dir(spark)
    before = stored_bytes(spark)
    found = insights.bought_together(feed, partners=3).collect()
    assert {(r.sku, r.rank, r.partner_sku, r.shared_baskets) for r in found} == best_of(baskets, 3)
    assert stored_bytes(spark) - before < 2_000_000


def test_partners_counted_in_several_steps(monkeypatch):
    monkeypatch.setattr(partners, "_MEETINGS_AT_ONCE", 40)
    groups = [[i for i in range(30) if (i * step) % 5 < 2] for step in range(1, 12)] + [[3], [7, 29]]
    lists = pa.array(groups, pa.list_(pa.int32()))
    batches = [pa.RecordBatch.from_arrays([part, part], names=["items", "others"]) for part in (lists[:4], lists[4:], lists[:0])]
    found = [tuple(r.values()) for b in partners._count(4)(iter(batches)) for r in b.to_pylist()]
    assert len(found) == len(set(found))
    assert set(found) == {(item, partner, n) for item, _, partner, n in best_of(groups, 4)}


def test_attribute_relationships(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/store_transactions.parquet")
    want = set()
    for dimension, columns in (("product", PRODUCT_ATTRIBUTES), ("customer", CUSTOMER_ATTRIBUTES)):
        rows = [tuple(r) for r in feed.select(*columns).distinct().collect() if r[0] is not None]
        want |= {(dimension, *answer) for answer in all_sets(rows, columns, 5)}
    assert {tuple(r) for r in insights.discover_attribute_relationships(spark, odd_dir).collect()} == want != set()


def test_sets_of_several_columns_and_nulls(spark):
    rows = [(a, b, a ^ b, None if a else "x") for a in (0, 1) for b in (0, 1) for _ in range(5)] + [(0, 0, 1, None)]
    columns = ["a", "b", "c", "d"]
    df = spark.createDataFrame(rows, "a int, b int, c int, d string")
    for percent in (0, 5):
        assert {tuple(r) for r in determining_sets(df, columns, percent).collect()} == all_sets(rows, columns, percent)
    assert determining_sets(df.limit(0), columns).count() == 0
