"""Packing against the tokenizer itself and against all ways to cut short streams."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridline.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with letters, signs and spaces that tokenizers treat in special ways.
ODD = ["İstanbul'S don't 3.5 été", "eté ́start !́", "'scuse me <|endoftext|> x", "日本語。テスト！ a\x85b a b\x1cc 12½ ²",
       "KK Ångström ﬁ q̣̇", "नमस्ते दुनिया 👩‍👩‍👧 ok", "   ", "", None, "x" * 5_000, "ΣΑΣ STRASSE. 'Re 'RE"]


def padding(length, size):
    return 0 if length & (length - 1) == 0 else size - length


def test_ids_are_the_tokenizers_own():
    tokens = packing.word_tokens(PATH)
    ids, starts, _ = packing.tokenized(pa.array(ODD), tokens, 1)
    for text, a, b in zip(ODD, starts, starts[1:]):
        assert ids[a:b].tolist() == [*tokens.library.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("size", [8, 11])
def test_cheapest_of_all_ways_to_cut(size):
    rng = random.Random(size)
    for _ in range(60):
        points = np.cumsum([0, *[rng.randint(1, 7) for _ in range(rng.randint(1, 9))]])
        costs = np.array([rng.choice([0.0, 1.5, 4.0]) for _ in points])
        inner = len(points) - 2
        least = min(
            sum(padding(int(b - a), size) for a, b in zip(cuts, cuts[1:])) + sum(costs[np.searchsorted(points, cuts[1:])])
            for mask in range(1 << inner)
            if max(np.diff(cuts := points[[0, *[k + 1 for k in range(inner) if mask >> k & 1], inner + 1]])) <= size)
        cuts = packing.best_cuts(points, costs, size)
        assert (cuts[0], cuts[-1]) == (points[0], points[-1]) and max(np.diff(cuts)) <= size
        assert sum(padding(b - a, size) for a, b in zip(cuts, cuts[1:])) + sum(costs[np.searchsorted(points, cuts[1:])]) == pytest.approx(least)


def test_every_token_lies_in_one_piece(spark, monkeypatch):
    rng = random.Random(5)
    words = ["red", "Green.", "blue!", "unbelievably", "x", "\n"]
    texts = [*ODD, *[" ".join(rng.choices(words, k=rng.choice([3, 40, 3_000]))) for _ in range(50)], "twice", "twice"]
    rows = [(k if k % 9 else None, t, k, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start int, ids string").repartition(3, "start")
    got = packing.packed(docs, size=64, path=PATH).toPandas()
    tokens = packing.word_tokens(PATH).library
    want = sorted([*tokens.encode(t or "", add_special_tokens=False).ids, 1] for t in texts)
    got["n"] = got["ids"].map(len) // 4
    used = got.groupby("sequence_id")["n"].sum()
    assert used.max() <= 64 and sum(padding(int(n), 64) for n in used) < 0.1 * used.sum()
    for _, rows in got.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == [0, *rows["n"].cumsum()[:-1]]
    # Rows leave in the order of the stream, so pieces of one document follow each other.
    docs_back, open_ = [], []
    for piece in got.sort_values(["sequence_id", "offset"]).itertuples():
        open_ += np.frombuffer(piece.ids, "<i4").tolist()
        assert len(open_) == piece.start + piece.n
        if len(open_) == piece.doc_tokens:
            docs_back.append(open_)
            open_ = []
    assert not open_ and sorted(docs_back) == want


def test_blocks_carry_open_documents_on(spark, monkeypatch):
    ids = np.arange(5_000)
    points, costs = packing.places_to_cut(np.array([0, 900, 5_000]), np.array([33, 1_000]))
    assert np.diff(points).max() <= packing.STRETCH
    cuts = packing.best_cuts(points, costs, 512, whole=False)
    assert cuts[0] == 0 and len(ids) - 512 < cuts[-1] <= len(ids)


def test_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id string, text string"), path=PATH).count() == 0
    one = packing.packed(spark.createDataFrame([("a", None)], "doc_id string, text string"), path=PATH).select("doc_id", F.length("ids")).collect()
    assert [tuple(r) for r in one] == [("a", 4)]
