import random

import pytest

from gridline.llm.pieces import decoded, encoded, model_path, piece_model, with_pieces


@pytest.fixture(scope="module")
def model():
    return piece_model(model_path())


def test_same_pieces_as_the_library(model):
    rng = random.Random(4)
    # Made-up fragments: spaces in a row, characters without a piece, words that merge across fragments.
    bits = ["the", " ", "  ", "a", "\n", "é", "漢字", "▁", "ing", "tion", "0", "😀", "\t", "un", "believ", "able", "\x00", "A" * 10]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(2_000)]
    # Runs without a space are longer than a chunk.
    texts += ["", "x" * 500, "abc漢" * 300, "unbelievabletion" * 100]
    ids, starts = encoded(texts, model)
    found = [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert found == model.library.encode(texts)
    assert all(decoded(own, model) == text for own, text in zip(found, texts) if "▁" not in text)


def test_rows_without_text(spark):
    rows = [(1, "Two words", 5), (2, None, 5), (3, "", 5), (None, "x", 5), (1, "Two words", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces int")
    got = sorted((r.doc_id or 0, r.n_pieces, r.restored) for r in with_pieces(docs).collect())
    assert [g[0] for g in got] == [0, 1, 1, 2, 3] and all(g[2] for g in got)
    assert [g[1] for g in got if g[0] in (2, 3)] == [0, 0]
    assert with_pieces(docs.limit(0)).count() == 0
