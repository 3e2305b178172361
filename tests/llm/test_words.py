import numpy as np
import pyarrow as pa

from gridline.llm import words
from gridline.llm.words import hashed_stems, hashed_words, sliced


def test_hashes_follow_words(monkeypatch):
    texts = ["Ab cd\tab", "", None, "x" * 50 + " ab", "cd\n", " AB ", "ab", "é ab"]
    hashes, rows = hashed_words(pa.array(texts))
    split = [w for t in texts for w in (t or "").encode().lower().split()]
    assert np.diff(rows).tolist() == [len((t or "").split()) for t in texts]
    assert len({(w, h) for w, h in zip(split, hashes.tolist())}) == len(set(split)) == len(set(hashes.tolist()))
    # Chunks that cut words give the same hashes.
    monkeypatch.setattr(words, "CHUNK", 7)
    assert (hashed_words(pa.array(texts))[0] == hashes).all()


def test_stems_end_with_their_word():
    stems = hashed_stems(pa.array(["abcde abc", "abcdx", "abc de"]), 4)
    assert stems[0] == stems[2] and stems[1] == stems[3] and len(set(stems.tolist())) == 3


def test_slices_keep_all_rows():
    batch = pa.record_batch([pa.array(["aaaa", None, "b" * 50, "", "cc"])], ["text"])
    parts = list(sliced([batch], most=5))
    assert pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist() and len(parts) > 1
