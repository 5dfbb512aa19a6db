"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host and the beginning of a path. The 64-bit xxHash digests of all rules are sorted
into one file that Spark ships to every executor; tasks map it into memory, so the workers of a
machine share one copy. The candidates of a whole batch of URLs (each parent domain with each
path length that a rule has) are probed with one vectorised binary search, and a hit counts only
if the stored rule equals the candidate, which rules out collisions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.documents import without

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class RuleFile:
    """Name of a shipped rule file, its number of rules and the path lengths among them."""

    name: str
    rules: int
    path_lengths: tuple[int, ...]


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]], max_rules: int = 20_000_000) -> RuleFile:
    """Write rules (host, path, verdict) as a sorted digest array and ship it to the executors.

    Hosts are matched in lower case. Of rules with the same host and path the last one holds.
    The list passes through the driver, so more than ``max_rules`` are refused.
    """
    verdicts: dict[str, str] = {}
    lengths = set()
    for host, path, verdict in rules:
        verdicts[host.translate(str.maketrans(_UPPER, _LOWER)) + path] = verdict
        lengths.add(len(path))
        if len(verdicts) > max_rules:
            raise ValueError(f"more than {max_rules} rules")
    digests = np.array([xxhash.xxh64_intdigest(r.encode()) for r in verdicts], np.uint64)
    stored = [f"{r}\n{v}".encode() for r, v in verdicts.items()]
    order = np.argsort(digests, kind="stable")
    ends = np.cumsum([0, *(len(stored[i]) for i in order)], dtype=np.int64)
    name = f"url-rules-{uuid.uuid4().hex}"
    file = os.path.join(tempfile.mkdtemp(prefix="starloom-rules-"), name)
    with open(file, "wb") as out:
        for part in (digests[order], ends, b"".join(stored[i] for i in order)):
            out.write(part)
    spark.sparkContext.addFile(file)
    return RuleFile(name, len(verdicts), tuple(sorted(lengths)))


class RuleLookup:
    """The shipped file, mapped into memory."""

    def __init__(self, file: RuleFile, path: str) -> None:
        self.lengths = file.path_lengths
        content = np.memmap(path, np.uint8, "r")
        self.digests = content[: 8 * file.rules].view(np.uint64)
        self.ends = content[8 * file.rules : 16 * file.rules + 8].view(np.int64)
        self.stored = content[16 * file.rules + 8 :]

    def _candidates(self, host: str, path: str) -> Iterator[str]:
        """Possible rules for one URL, longest first."""
        labels = host.split(".") if host else []
        domains = [".".join(labels[i:]) for i in range(len(labels))]
        fitting = [n for n in self.lengths if n <= len(path)]
        for _, _, domain, n in sorted((-len(d) - n, -len(d), d, n) for d in domains for n in fitting):
            yield domain + path[:n]

    def match(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest fitting rule and its verdict for each URL."""
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        of, texts = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            for text in self._candidates(host, path):
                of.append(i)
                texts.append(text)
        digests = np.array([xxhash.xxh64_intdigest(t.encode()) for t in texts], np.uint64)
        low, high = np.searchsorted(self.digests, digests), np.searchsorted(self.digests, digests, "right")
        for hit in np.flatnonzero(high > low):
            if rules[of[hit]] is None:
                for at in range(low[hit], high[hit]):
                    rule, verdict = self.stored[self.ends[at] : self.ends[at + 1]].tobytes().decode().rsplit("\n", 1)
                    if rule == texts[hit]:
                        rules[of[hit]], verdicts[of[hit]] = rule, verdict
        return rules, verdicts


def judge_urls(urls: DataFrame, rules: RuleFile, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. The host
    stands between the first ``://`` and the next ``/``, ``?`` or ``#``; the path follows up to
    ``?`` or ``#``. Null URLs and those without ``://`` have neither and fit no rule. Without a
    rule the verdict is ``otherwise``. Columns of ``urls`` named like the added ones are replaced.
    """
    url = F.coalesce(F.col(f"`{url_column}`"), F.lit(""))
    found = [F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    host, path = F.translate(found[0], _UPPER, _LOWER), found[1]
    kept = [c for c in without(urls, "host", "path", "rule", "verdict").columns]
    split = urls.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))
    added = [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
    schema = T.StructType([*split.schema.fields, *added])
    names = to_arrow_schema(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = RuleLookup(rules, SparkFiles.get(rules.name))
        for batch in batches:
            fits, verdicts = lookup.match(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist())
            verdicts = [v if v is not None else otherwise for v in verdicts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(fits, pa.string()), pa.array(verdicts, pa.string())], names=names)

    return split.mapInArrow(run, schema)


#: Rules by domain and language folder, as host, path and verdict.
LANGUAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page under the domain and language rules."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, ship_rules(spark, LANGUAGE_RULES)).drop("url")
