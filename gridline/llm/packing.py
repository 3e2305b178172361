"""Pack documents into training sequences without changing their order.

Token streams may be cut at the ends of documents for nothing, at the ends of
sentences for a small penalty and inside long sentences for a larger one.  A
linear dynamic programme picks the cuts with the least padding and penalties: of
all windows that end at a point, the best is at the head of a monotone queue,
and those that need no padding are looked up.
"""

from __future__ import annotations

import functools
import itertools
import os
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridline.llm.words import sliced
from gridline.sources.tables import read_table

#: Tokens of padding that a cut at the end of a sentence and one elsewhere are worth.
SENTENCE_CUT, OTHER_CUT = 8.0, 64.0
#: Longest stretch of tokens without a place to cut.
STRETCH = 64
#: Tokens whose cuts are chosen together.
BLOCK = 1 << 20
#: Distinct words whose tokens a worker remembers.
KNOWN_WORDS = 1_000_000
#: Runs of text that the tokenizer never joins: English endings, letters, single digits, other signs.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\pZ\x{85}\pL\pN]+"


def stays_whole(word: str) -> bool:
    """Whether the tokenizer surely takes what ``WORD`` matched as one word, too."""
    return word != "" and (word.isascii() or word.islower())


class WordTokens:
    """Token ids of single words, for a tokenizer that ignores case and never joins two of them."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        spelled = self.library.decode_batch([[k] for k in range(self.library.get_vocab_size())], skip_special_tokens=False)
        self.stops = np.array([s.rstrip("\"')]»” ").endswith((".", "!", "?", "…", "。", "！", "？")) for s in spelled])
        self.closing = np.array([self.library.id_to_token(k).endswith("</w>") for k in range(len(spelled))])
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts, self.ending = np.zeros(0, np.int32), np.zeros(1, np.int32), np.zeros(0, bool)

    def encoded(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each word; a thousand words that surely stay whole are encoded as one text, which is quicker."""
        whole = all(map(stays_whole, words))
        ids = self.library.encode_batch_fast([" ".join(words)] if whole else words, add_special_tokens=False)
        if not whole:
            return (e.ids for e in ids)
        joined = ids[0].ids
        cuts = [0, *(np.flatnonzero(self.closing[joined]) + 1).tolist()]
        return (joined[a:b] for a, b in zip(cuts, cuts[1:]))

    def of(self, words: list[str]) -> np.ndarray:
        """Places of the words in ``ids``, from ``starts`` on."""
        new = [w for w in words if w not in self.places]
        if len(self.places) + len(new) > KNOWN_WORDS:
            self.forget()
            new = words
        new = sorted(new, key=stays_whole)
        found = [ids for k in range(0, len(new), 1_000) for ids in self.encoded(new[k : k + 1_000])]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(e) for e in found], dtype=np.int32))
        self.ending = np.append(self.ending, [len(e) > 0 and self.stops[e[-1]] for e in found]).astype(bool)
        self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(found), np.int32))
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


@functools.lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer at ``path``, loaded once per process for all of its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(path)


def tokenized(texts: pa.Array, tokens: WordTokens, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end``; where each text's begin (and the last ends); ends of sentences."""
    plain = pa.array([unicodedata.normalize("NFC", t or "") for t in texts.to_pylist()], pa.large_string())
    split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(plain), WORD, r"\0 "))
    words = split.flatten().dictionary_encode()
    at = tokens.of(words.dictionary.to_pylist())[np.asarray(words.indices)]
    found = pa.ListArray.from_arrays(tokens.starts, tokens.ids).take(pa.array(at))
    ends = np.append(0, np.cumsum(np.diff(tokens.starts)[at]))
    # One more token ends each text.
    cuts = ends[np.asarray(split.offsets)]
    starts = cuts + np.arange(len(cuts))
    ending = tokens.ending[at]
    doc = np.repeat(np.arange(len(texts)), np.diff(np.asarray(split.offsets)))[ending]
    return np.insert(np.asarray(found.flatten()), cuts[1:], end), starts, np.setdiff1d(ends[1:][ending] + doc, starts - 1)


def places_to_cut(starts: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending places where a window may begin or end, and the penalty of each."""
    natural = np.union1d(starts, sentences)
    gaps = np.flatnonzero(np.diff(natural) > STRETCH)
    inner = [np.arange(natural[k] + STRETCH, natural[k + 1], STRETCH) for k in gaps.tolist()]
    points = np.sort(np.concatenate([natural, *inner]).astype(np.int64))
    costs = np.full(len(points), OTHER_CUT)
    costs[np.searchsorted(points, sentences)] = SENTENCE_CUT
    costs[np.searchsorted(points, starts)] = 0.0
    return points, costs


def best_cuts(points: np.ndarray, costs: np.ndarray, size: int, whole: bool = True) -> list[int]:
    """The cheapest cuts from the first of ``points`` on, with windows of at most ``size`` tokens.

    A window is padded to ``size`` unless its length is a power of two.  The
    last cut is the last point, or with ``whole`` unset the cheapest one less
    than a window before it.
    """
    steps = [1 << k for k in range(size.bit_length())]
    fits: list[list[int]] = [[] for _ in points]
    for step in steps:
        at = np.searchsorted(points, points - step)
        for j in np.flatnonzero(points[at] == points - step).tolist():
            fits[j].append(int(at[j]))
    place, penalty = points.tolist(), costs.tolist()
    best, back = [0.0] * len(place), [0] * len(place)
    # Open starts by position, with padding still to be shortened by the window's length.
    queue: deque[tuple[float, int]] = deque()
    for j in range(1, len(place)):
        value = best[j - 1] + place[j - 1]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j - 1))
        while place[queue[0][1]] < place[j] - size:
            queue.popleft()
        least, start = queue[0][0] + size - place[j], queue[0][1]
        for i in fits[j]:
            if best[i] < least:
                least, start = best[i], i
        best[j], back[j] = least + penalty[j], start
    j = len(place) - 1
    if not whole:
        near = range(int(np.searchsorted(points, place[-1] - size, "right")), len(place))
        j = min(near, key=lambda k: (best[k], -k))
    cuts = [place[j]]
    while j:
        j = back[j]
        cuts.append(place[j])
    return cuts[::-1]


def packed(docs: DataFrame, size: int = 2048, end: int = 1, path: str | None = None) -> DataFrame:
    """Pieces of all texts of ``docs`` (doc_id, text), packed into sequences of at most ``size`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), doc_tokens,
    sequence_id, offset (tokens before the piece in its sequence) and ids
    (little-endian 32-bit token ids).  Every document ends with the token
    ``end``; null and empty texts are that token alone.  Sequences are filled in
    the order of the rows in each partition of ``docs`` and never reach across
    partitions.  Repeated rows are packed one by one, and other columns ignored.

    ``path`` names a tokenizer file on every executor that ignores case and splits
    text as ``WORD`` does, by default the word BPE in the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(path)
        sequence = TaskContext.get().partitionId() << 33
        # Tokens not packed yet; the first document may have begun before them.
        ids, names, starts, stops = np.zeros(0, np.int32), [], np.zeros(1, np.int64), np.zeros(0, np.int64)

        def emptied(whole: bool) -> pa.RecordBatch:
            nonlocal ids, names, starts, stops, sequence
            points, costs = places_to_cut(np.maximum(starts, 0), stops)
            cuts = np.array(best_cuts(points, costs, size, whole))
            bounds = np.union1d(cuts, starts[(starts > 0) & (starts < cuts[-1])])
            own, window = np.searchsorted(starts, bounds[:-1], "right") - 1, np.searchsorted(cuts, bounds[:-1], "right") - 1
            data = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids[: cuts[-1]].astype("<i4"))])
            batch = pa.record_batch(
                [pa.array([names[k] for k in own.tolist()], kinds), bounds[:-1] - starts[own], np.diff(starts)[own], sequence + window, bounds[:-1] - cuts[window], data], columns)
            sequence += len(cuts) - 1
            kept = int(np.searchsorted(starts, cuts[-1], "right")) - 1
            ids, names, starts, stops = ids[cuts[-1] :], names[kept:], starts[kept:] - cuts[-1], stops[stops > cuts[-1]] - cuts[-1]
            return batch

        for batch in sliced(batches, most=1 << 21):
            kinds = batch.schema.field("doc_id").type
            more, begin, ends = tokenized(batch["text"], tokens, end)
            names += batch["doc_id"].to_pylist()
            starts, stops = np.append(starts, begin[1:] + len(ids)), np.append(stops, ends + len(ids))
            ids = np.append(ids, more)
            if len(ids) >= BLOCK:
                yield emptied(False)
        if len(ids):
            yield emptied(True)

    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, start long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces that fill sequences of 2048 tokens, with a checksum of each piece's ids."""
    return packed(read_table(spark, folder, "documents")).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
