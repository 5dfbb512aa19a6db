"""Customers registered more than once, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from starloom.operators.similar import similar_texts, text_keys
from starloom.plans.customers import clean_customers, read_customer_table
from starloom.plans.people import merge_customer_records


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def near(a: str, b: str, share: float) -> bool:
    most = int(max(len(a), len(b)) * share + 1e-9)
    return abs(len(a) - len(b)) <= most and edits(a, b) <= most


@pytest.mark.parametrize("share", [0.1, 0.15])
def test_similar_texts_equal_all_pairs(spark, share):
    pick, texts = random.Random(7), set()
    for _ in range(60):  # invented names, each with some typing errors
        name = "".join(pick.choices("abcé ", k=pick.randrange(1, 45)))
        for _ in range(6):
            texts.add(name)
            at = pick.randrange(len(name) + 1)
            name = name[:at] + pick.choice(["", "x", "b"]) + name[at + pick.randrange(2) :]
    rows = [(i % 2, t) for i in range(2) for t in texts] + [(None, "aaaaaaaaaaaa"), (1, None), (1, "a" * 40), (1, "a" * 42)]
    found = similar_texts(spark.createDataFrame(rows, "g int, t string"), "g", "t", share)
    want = {(g, a, b) for g in (0, 1) for x, a in rows if x == g and a for y, b in rows if y == g and b and a < b and near(a, b, share)}
    assert {tuple(r) for r in found.collect()} == want and len(want) > 100


def test_names_of_common_syllables_hardly_meet(spark):
    pick = random.Random(3)
    syllables = [a + b for a in "bdglmnrstv" for b in "aeiou"]
    # invented names that share nearly all grams of three letters with hundreds of others
    texts = {" ".join("".join(pick.choices(syllables, k=4)) for _ in range(words)) for words in (2, 3, 5) for _ in range(2000)}
    keys = text_keys(spark.createDataFrame([(1, t) for t in texts], "g int, t string"), "g", "t")
    met = [r["count"] for by in keys for r in by.groupBy("group", "key").count().where("count > 1").collect()]
    assert sum(n * (n - 1) // 2 for n in met) < len(texts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_equal_all_pairs(spark, data_root, scratch, folder):
    clean = clean_customers(read_customer_table(spark, f"{data_root}/{folder}")).collect()
    person = {r.customer_id: r.customer_id for r in clean if r.customer_id is not None}

    def root(i: int) -> int:
        while person[i] != i:
            i = person[i]
        return i

    cities: dict[str, dict[str, int]] = {}
    for r in clean:
        if r.customer_id is not None and "Nan" not in (r.city, r.name):
            first = cities.setdefault(r.city, {}).setdefault(r.name, r.customer_id)
            low, high = sorted((root(first), root(r.customer_id)))
            person[high] = low
    for names in cities.values():
        listed = sorted(names)
        for i, a in enumerate(listed):
            for b in listed[:i]:
                if abs(len(a) - len(b)) <= 4 and len(set(a) ^ set(b)) <= 8 and near(a, b, 0.1):
                    low, high = sorted((root(names[a]), root(names[b])))
                    person[high] = low
    roots = [root(i) for i in person]
    want = {(i, root(i), roots.count(root(i))) for i in person}
    assert {tuple(r) for r in merge_customer_records(spark, f"{data_root}/{folder}", scratch).collect()} == want
    assert folder != "odd" or any(records > 1 for _, _, records in want)
    assert spark.read.parquet(scratch).count() == len(clean)
