"""Encode text into the pieces of a SentencePiece BPE model, and decode it, by a max-plus scan.

A sequence of pieces is what the model's merges produce exactly if every two
neighbours are: if merging their joint text gives just these two.  That turns
encoding into a best-path problem whose steps weigh 0 or minus infinity.  Text is
cut into chunks; each chunk's transfer matrix says which piece across its first
boundary can lead to which across its last, matrices are combined by max-plus
products, and every chunk is then traced back on its own.

No piece goes on past a word into the next space, so boundaries between words
have a single state and need no matrix; equal words are solved once and all words
of a batch side by side.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from gridline.llm.words import mixed_bits, sliced
from gridline.sources.tables import read_table

SPACE = "▁"
#: Longest run of characters without a boundary between words that is solved in one go.
CHUNK = 64
BASE = 0x9E3779B97F4A7C15


class PieceModel:
    """The pieces of a BPE model and which of them may follow each other."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.library = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(k) for k in range(size)]
        plain = [k for k in range(size) if not (self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_byte(k) or self.library.is_unused(k))]
        self.size = size
        self.first_byte = self.library.piece_to_id("<0x00>")
        self.surface = [bytes([k - self.first_byte]) if self.library.is_byte(k) else b"" if self.library.is_control(k) else names[k].replace(SPACE, " ").encode() for k in range(size)]
        self.ahead = len(self.library.encode("\n"))
        # Pieces that merging never reaches are no pieces of any text.
        reached = self.library.encode(["\n" + self.surface[k].decode() for k in plain])
        self.ids = {names[k].replace(SPACE, " "): k for k, got in zip(plain, reached) if got[self.ahead :] == [k]}
        self.longest = max(map(len, self.ids), default=1)
        self.tables = []
        for length in range(1, self.longest + 1):
            own = [(name, k) for name, k in self.ids.items() if len(name) == length]
            codes = np.frombuffer("".join(name for name, _ in own).encode("utf-32-le"), np.uint32).reshape(-1, length)
            keys = (codes * _powers(length)).sum(axis=1, dtype=np.uint64)
            order = np.argsort(keys)
            self.tables.append((keys[order], np.array([k for _, k in own], np.int64)[order]))
        self.known: dict[int, bool] = {}

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two pieces as they are; byte pieces never merge."""
        codes, at = np.unique(left * self.size + right, return_inverse=True)
        codes = codes.tolist()
        new = [c for c in codes if c not in self.known]
        if new:
            if len(self.known) > 4_000_000:
                self.known.clear()
                new = codes
            pairs = [divmod(c, self.size) for c in new]
            got = self.library.encode(["\n" + (self.surface[a] + self.surface[b]).decode() for a, b in pairs], num_threads=1)
            self.known.update((c, ids[self.ahead :] == list(p)) for c, p, ids in zip(new, pairs, got))
        return np.array([self.known[c] for c in codes], bool)[at]


def _powers(n: int, base: int = BASE) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _solve(codes: np.ndarray, starts: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of many short words at once, and where each word's begin.

    Every position of a word ends exactly one piece of the text before it, so
    the words are solved from left to right side by side.  Characters without a
    piece are returned as the model's size plus their code.
    """
    sizes = np.diff(np.append(starts, len(codes)))
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    room = np.repeat(sizes, sizes) - place
    begin, length, piece = [], [], []
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(codes * _powers(CHUNK)[np.minimum(place, CHUNK - 1)]))
    down = _powers(CHUNK, pow(BASE, -1, 1 << 64))[place]
    alone = np.ones(len(codes), bool)
    for n, (keys, ids) in enumerate(model.tables, 1):
        at = np.flatnonzero(room >= n)
        if not len(at) or not len(keys):
            continue
        own = (sums[at + n] - sums[at]) * down[at]
        k = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        hit = keys[k] == own
        begin.append(at[hit]), length.append(np.full(hit.sum(), n)), piece.append(ids[k[hit]])
        if n == 1:
            alone[at[hit]] = False
    rest = np.flatnonzero(alone)
    begin.append(rest), length.append(np.ones(len(rest), np.int64)), piece.append(model.size + codes[rest].astype(np.int64))
    begin, length, piece = map(np.concatenate, (begin, length, piece))

    last, reach = np.full(len(codes), -1, np.int64), np.zeros(len(codes), np.int64)
    ends = place[begin] + length
    order = np.argsort(ends, kind="stable")
    begin, length, piece, ends = begin[order], length[order], piece[order], ends[order]
    cuts = np.searchsorted(ends, np.arange(1, sizes.max(initial=0) + 2))
    for a, b in zip(cuts, cuts[1:]):
        s, n, t = begin[a:b], length[a:b], piece[a:b]
        inner = place[s] > 0
        before = np.where(inner, last[s - 1], -1)
        fits = ~inner | (before >= model.size) | ((t >= model.size) & (before >= 0))
        ask = np.flatnonzero(~fits & (before >= 0))
        fits[ask] = model.neighbours(before[ask], t[ask])
        last[(s + n - 1)[fits]], reach[(s + n - 1)[fits]] = t[fits], n[fits]

    found, word = [], []
    at, left = starts + sizes - 1, np.arange(len(starts))
    while len(left):
        found.append(last[at]), word.append(left)
        at = at - reach[at]
        more = at >= starts[left]
        at, left = at[more], left[more]
    found, word = np.concatenate(found)[::-1], np.concatenate(word)[::-1]
    order = np.argsort(word, kind="stable")
    return found[order], np.searchsorted(word[order], np.arange(len(starts) + 1))


def transfer(text: str, first: int, last: int, entering: list[tuple[int, int]], model: PieceModel):
    """One chunk's max-plus matrix from pieces across ``first`` to pieces across ``last``, with its paths.

    A state is (end, piece) of the piece that reaches the boundary; the result
    also lists the leaving states and, for each entering one, the steps back.
    """
    paths, leaving = [], {}
    for start in entering:
        back, open_ = {start: None}, [start]
        for state in open_:
            end, piece = state
            if end >= last:
                leaving.setdefault(state, len(leaving))
                continue
            options = [(end + n, model.ids[text[end : end + n]]) for n in range(1, model.longest + 1) if end + n <= len(text) and text[end : end + n] in model.ids]
            if text[end] not in model.ids:
                options.append((end + 1, model.size + ord(text[end])))
            known = [o for o in options if 0 <= piece < model.size and o[1] < model.size]
            fits = dict(zip(known, model.neighbours(np.full(len(known), piece), np.array([o[1] for o in known], np.int64)))) if known else {}
            for option in options:
                if fits.get(option, True) and option not in back:
                    back[option] = state
                    open_.append(option)
        paths.append(back)
    matrix = np.full((len(entering), len(leaving)), -np.inf)
    for row, back in enumerate(paths):
        matrix[row, [k for state, k in leaving.items() if state in back]] = 0
    return matrix, list(leaving), paths


def scanned(text: str, model: PieceModel) -> list[int]:
    """Pieces of a long run of characters, chunk by chunk."""
    bounds = [*range(0, len(text), CHUNK), len(text)]
    states, steps, reached = [(0, -1)], [], [np.zeros(1)]
    for first, last in zip(bounds, bounds[1:]):
        matrix, leaving, paths = transfer(text, first, last, states, model)
        steps.append((states, matrix, leaving, paths))
        reached.append((reached[-1][:, None] + matrix).max(axis=0))
        states = leaving
    goal = next(s for s, w in zip(states, reached[-1]) if w == 0 and s[0] == len(text))
    found = []
    for (entering, matrix, leaving, paths), weight in zip(reversed(steps), reversed(reached[:-1])):
        row = int(np.argmax(weight + matrix[:, leaving.index(goal)]))
        while goal != entering[row]:
            found.append(goal[1])
            goal = paths[row][goal]
    return found[::-1]


@functools.lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once per process for all of its tasks."""
    return PieceModel(path)


def encoded(texts: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in one array, and where each text's begin (and the last ends)."""
    whole = "".join(" " + t for t in texts if t).replace(SPACE, " ")
    lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
    offsets = np.append(0, np.cumsum(lengths))
    if not whole:
        return np.zeros(0, np.int32), offsets
    codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    blank = codes == 32
    cut = blank.copy()
    cut[1:] &= ~blank[:-1]
    cut[offsets[:-1][lengths > 0]] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(np.append(starts, len(codes)))
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    keys = np.add.reduceat(mixed_bits(codes + (place.astype(np.uint64) << np.uint64(32))), starts)
    _, first, word = np.unique(keys, return_index=True, return_inverse=True)
    short = sizes[first] <= CHUNK
    own = first[short]
    flat = np.repeat(starts[own], sizes[own]) + np.arange(sizes[own].sum()) - np.repeat(np.append(0, np.cumsum(sizes[own]))[:-1], sizes[own])
    pieces, begins = _solve(codes[flat], np.append(0, np.cumsum(sizes[own]))[:-1], model) if len(own) else (np.zeros(0, np.int64), np.zeros(1, np.int64))
    counts, at = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    counts[short], at[short] = np.diff(begins), begins[:-1]
    for k in np.flatnonzero(~short).tolist():
        long = scanned(whole[starts[first[k]] : starts[first[k]] + sizes[first[k]]], model)
        counts[k], at[k] = len(long), len(pieces)
        pieces = np.append(pieces, long)
    # Put the words' pieces in the order of the texts, then spell characters without a piece in bytes.
    total = np.append(0, np.cumsum(counts[word]))
    ids = pieces[np.repeat(at[word] - total[:-1], counts[word]) + np.arange(total[-1])]
    ends = total[np.searchsorted(starts, offsets)]
    code = ids - model.size
    wide = np.where(code < 0, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
    shift = np.append(0, np.cumsum(wide))
    if shift[-1] > len(ids) or (code >= 0).any():
        nth = np.arange(shift[-1]) - np.repeat(shift[:-1], wide)
        code, n = np.repeat(code, wide), np.repeat(wide, wide)
        bits = (code >> (6 * (n - 1 - nth))) & np.where(nth == 0, 0x1FFFFF, 0x3F)
        lead = np.where(n == 1, 0, np.where(nth == 0, (0xF00 >> n) & 0xFF, 0x80))
        ids = np.where(code < 0, np.repeat(ids, wide), model.first_byte + (bits | lead))
    return ids.astype(np.int32), shift[ends]


def decoded(ids: list[int], model: PieceModel) -> str:
    """The text of a list of piece ids."""
    return b"".join(map(model.surface.__getitem__, ids)).decode(errors="replace")[1:]


def model_path(path: str | None = None) -> str:
    """``path``, or the 32k BPE model in the folder that the variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, pieces (ids), n_pieces and restored (whether decoding gives the text back) of every text.

    The model file must be readable at ``path`` on every executor.  Null and
    empty texts have no pieces; repeated rows are encoded alike.  Only texts
    that hold the model's own mark for a space are not restored exactly.
    """
    path = model_path(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in sliced(batches, most=1 << 21):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids, starts = encoded(texts, model)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
            flat, cuts = ids.tolist(), starts.tolist()
            restored = [decoded(flat[a:b], model) == t for t, a, b in zip(texts, cuts, cuts[1:])]
            yield pa.record_batch([batch["doc_id"], lists, np.diff(starts).astype(np.int64), restored], ["doc_id", "pieces", "n_pieces", "restored"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, pieces array<int>, n_pieces long, restored boolean")


def documents_in_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids of the 32k BPE model, checked by decoding them again."""
    return with_pieces(read_table(spark, folder, "documents"))
