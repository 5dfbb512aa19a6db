"""Token alignment: against whole-text encodings by both libraries and a plain overlap search."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm.pieces import model_file
from starloom.llm.token_alignment import align_tokens, aligned_documents, load_vocabularies, with_link_counts

# odd white space, control characters, a special token's name and characters without a piece, made up for the test
TEXTS = [
    "Hello  world, the thing is here\nand there\r\n\tindeed ", "a b  c   d", "  two before", "x", " ", "  ", "", None,
    "trailing  ", "it's John's; \r\n  no\x0bbreak\xa0 \xa0here \u2003 wide", "<|endoftext|> is <s> plain </s> text <0x41>",
    "été für 日本語 \U0001f600 naïve é é", "a ▁ mark", "co\u0301mbined ﬁ ligature", "the " * 50_000, "é" * 20_000,
    "x\x00y \x1c z", "if a:\n\t\treturn {\n    };", "1234567 89 a1b2", "the the the",
]


def texts_of(tokens: list[int], table: list[bytes]) -> list[tuple[int, int, int]]:
    spans, at = [], 0
    for token in tokens:
        spans.append((at, at + len(table[token]), token))
        at += len(table[token])
    return spans


class Plain:
    """Both libraries on whole texts, and overlaps by comparing neighbouring spans."""

    def __init__(self):
        folder = os.path.dirname(model_file())
        self.a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file())
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        letters = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        self.table_a = [bytes(letters.get(c, 0) for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.table_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def align(self, text: str | None):
        whole = f" {text}".encode()
        a = self.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = self.b.encode(text) if text else []
        if any(b"".join(table[i] for i in ids) != whole for ids, table in ((a, self.table_a), (b, self.table_b))):
            return 0, 0, [], []
        spans_a, spans_b = texts_of(a, self.table_a), texts_of(b, self.table_b)
        links, j = [], 0
        for start, end, token in spans_a:
            while spans_b[j][1] <= start:
                j += 1
            k = j
            while k < len(spans_b) and spans_b[k][0] < end:
                links.append((token, spans_b[k][2]))
                k += 1
        cuts = sorted({s[1] for s in spans_a} & {s[1] for s in spans_b})
        groups, i, j = [], 0, 0
        for cut in cuts:
            first_i, first_j = i, j
            while i < len(spans_a) and spans_a[i][1] <= cut:
                i += 1
            while j < len(spans_b) and spans_b[j][1] <= cut:
                j += 1
            groups.append(",".join(map(str, a[first_i:i])) + "|" + ",".join(map(str, b[first_j:j])))
        return len(a), len(b), groups, links


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    plain = Plain()
    found = {i: plain.align(text) for i, text in texts.items()}
    counts = Counter(link for *_, links in found.values() for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {
        i: (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for i, (n_a, n_b, groups, links) in found.items()
    }


@pytest.fixture(scope="module")
def vocabularies():
    return load_vocabularies(os.path.join(os.path.dirname(model_file()), "byte_bpe_50k.tiktoken"), model_file())


@pytest.mark.parametrize("pairs_at_once", [20, 2_000_000])
def test_odd_texts(spark, vocabularies, pairs_at_once):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    found = with_link_counts(align_tokens(docs.repartition(3), vocabularies), pairs_at_once).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found}
    want = expected(dict(enumerate(TEXTS)))
    for i in want:
        assert got[i] == want[i], TEXTS[i]
    assert len(got) == len(TEXTS) and with_link_counts(align_tokens(docs.limit(0), vocabularies)).count() == 0


def test_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        source = os.path.join(data_root, folder)
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
        found = {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, source).collect()}
        want = {i: (*x[:6], hashlib.sha256(x[6].encode()).hexdigest() if x[6] else "") for i, x in expected(texts).items()}
        assert found == want
