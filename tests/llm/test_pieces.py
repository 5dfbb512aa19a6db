"""SentencePiece encoding: exact round trips, and one recurrence for frequent and rare words."""

from __future__ import annotations

import itertools

import pytest
import sentencepiece
from pyspark.sql import functions as F

from starloom.llm.pieces import Pieces, best_path, decode_pieces, encode_pieces, encode_words, encoded_documents, load_pieces, model_file

TEXTS = [
    "Hello  world, the thing is here\nand there\r\n\tindeed ",
    "def f(a):\r\n    if a:\r\n\t\treturn {\r\n                  };\r\n", "a    b", " " * 40 + "x",
    "https://example.org/a/very/long/path/that/goes/on/and/on?and=has&some=parameters", "-" * 100, "吾輩は猫である名前はまだ無い" * 9,
    " leading space", "été für 日本語 \U0001f600 ▁ mark", "", None, " ", "\n", "x", "a" * 5000, "é" * 3000, "the " * 60_000,
]


@pytest.fixture(scope="module")
def pieces() -> Pieces:
    return load_pieces(model_file())


@pytest.mark.parametrize("max_words", [0, 12, 1_000_000])
def test_round_trip_does_not_depend_on_the_dictionary(spark, pieces, max_words):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces string")
    found = decode_pieces(encode_pieces(docs.repartition(3), pieces, max_words), pieces).collect()
    assert {r.doc_id: r.decoded for r in found} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.pieces for r in found} == {i: best_path(f" {t}", pieces) if t else [] for i, t in enumerate(TEXTS)}


def test_lattice_finds_the_best_of_all_segmentations(spark):
    scores = {"a": (1, -3.0), "b": (2, -3.0), "ab": (3, -4.0), "ba": (4, -3.5), "aba": (5, -8.0), " ": (6, -1.0), " a": (7, -2.0)}
    table = Pieces(scores, list(range(100, 356)), [])
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("ab", repeat=n)] + [" abab", "aéb", "b€", " "]

    def paths(word: str):
        """Score, starts of the pieces from the last one on, and ids of every segmentation."""
        if not word:
            yield 0.0, [], []
        for start in range(len(word)):
            here = word[start:]
            if here in scores:
                step = (scores[here][1], [scores[here][0]])
            elif len(here) == 1:
                step = (-25.0 * len(here.encode()), [100 + b for b in here.encode()])
            else:
                continue
            for score, starts, ids in paths(word[:start]):
                yield score + step[0], [start, *starts], ids + step[1]

    found = {r.word: r.ids for r in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table).collect()}
    want = {w: max(paths(w))[2] for w in words}
    assert found == want == {w: best_path(w, table) for w in words}


def test_decodes_the_library_s_own_encoding(spark, pieces):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file())
    text = "The same pieces, été and €."
    row = spark.createDataFrame([([*model.encode(text), 1, -5, None, 10**6],)], "pieces array<int>")
    assert decode_pieces(row, pieces).first().decoded == text


def test_whole_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    joined = docs.join(encoded_documents(spark, sf_small), "doc_id")
    assert joined.where(F.col("text").eqNullSafe(F.col("decoded"))).count() == docs.count()
