"""URL rules against a plain scan of all rules for every URL."""

from __future__ import annotations

import random

from starloom.llm import url_rules
from starloom.llm.url_rules import judge_urls, ship_rules


def expected(url: str | None, rules: list[tuple]) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_matches_plain_scan(spark):
    pick = random.Random(6)
    names = ["org", "com", "example.org", "a.example.org", "b.com", "É.com"]
    rules = list({(pick.choice(names), "/" + "".join(pick.choices("ab/", k=pick.randint(0, 4)))): None for _ in range(40)})
    rules = [(h, p, pick.choice(["allow", "block"])) for h, p in rules]
    urls: list[str | None] = [
        f"http://{pick.choice(['', 'WWW.', 'x.y.'])}{pick.choice(names)}/{''.join(pick.choices('abA/', k=5))}{pick.choice(['', '?q=/a', '#t'])}"
        for _ in range(300)
    ]
    urls += [None, "", "no scheme", "http://", "https://org", "http://org?x://y/", "http://notorg/a", "x://org/a\nb/", "http://org/" + "a" * 100_000]
    rows = [(i, u, "old") for i, u in enumerate(urls)]
    found = judge_urls(spark.createDataFrame(rows, "id long, url string, host string"), ship_rules(spark, rules)).collect()
    assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: expected(u, rules) for i, u, _ in rows}


def test_colliding_digests_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda data: 7)
    file = ship_rules(spark, [("org", "/a", "block"), ("com", "/b", "allow"), ("com", "/b", "block")])
    lookup = url_rules.RuleLookup(file, url_rules.SparkFiles.get(file.name))
    assert lookup.match(["x.org", "com", "org"], ["/ab", "/b", "/b"]) == (["org/a", "com/b", None], ["block", "block", None])


def test_no_rules_and_empty_table(spark):
    urls = spark.createDataFrame([("http://a.org/",)], "url string")
    none = ship_rules(spark, [])
    assert judge_urls(urls, none, otherwise="block").first().verdict == "block"
    assert judge_urls(urls.limit(0), none).count() == 0
