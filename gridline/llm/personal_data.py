"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text finds every at-sign, digit, plus, scheme and
account cue.  From each anchor a small parser expands to the exact boundaries
of an email address, IP address, card, phone or account number or web address
and validates it.  Text without anchors is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.words import sliced
from gridline.sources.tables import read_table

#: Kinds whose spans are fixed by pattern and check alone, in report order; then those found by cues.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
SCHEMES = ("http://", "https://", "ftp://", "www.")
CUES = ("account", "acct", "iban", "customer id", "user id", "konto", "cuenta", "compte")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_URL = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"']*)?")
_ACCOUNT = re.compile(r"[ \t]*(?:no\.?|nr\.?|number|id)?[ \t]*[:#=]?[ \t]*([A-Za-z]{0,4}[0-9](?:[ -]?[A-Za-z0-9]){4,33})(?![A-Za-z0-9])", re.I)


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "0", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("url", len(scheme)))
    for cue in CUES:
        found.add_word(cue, ("account", len(cue)))
    found.make_automaton()
    return found


def _lowered(text: str) -> str:
    """``text`` in lower case with every character in its place; a dotted capital I, which would become two, stays."""
    return "\u0130".join(part.lower() for part in text.split("\u0130"))


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in ``text``, by start, then in the order of ``KINDS``.

    Emails, IP, card and phone numbers are leftmost matches that do not overlap
    within their kind; a match that fails its check is dropped as a whole.
    Schemes and cues count in any mix of upper and lower case.
    """
    spans = []
    free = dict.fromkeys(KINDS, 0)
    run = 0  # end of the digits last looked at
    for last, (anchor, length) in anchors.iter(_lowered(text)):
        at = last - length + 1
        if anchor == "0":
            if at < run:
                continue
            run = _DIGITS.match(text, at).end()
            # All starts within one run of digits match alike, so the first decides.
            if run > free["ip"] and (m := _IP.match(text, max(at, free["ip"]))):
                free["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                    spans.append((m.start(), m.end(), "ip"))
            if run > free["card"] and (m := _CARD.match(text, max(at, free["card"]))):
                free["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append((m.start(), m.end(), "card"))
        elif anchor == "@":
            start = at
            while start > free["email"] and _LOCAL.match(text, start - 1):
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                free["email"] = m.end()
                spans.append((start, m.end(), "email"))
            else:
                # Nothing before this sign can start an address any more.
                free["email"] = max(free["email"], at + 1)
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                free["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((at, m.end(), "phone"))
        elif anchor == "url":
            if at >= free["url"] and (m := _URL.match(text, last + 1)):
                end = m.end() - (len(m[0]) - len(m[0].rstrip(".,;:!?)")))
                free["url"] = end
                spans.append((at, end, "url"))
        elif at >= free["account"] and not text[at - 1 : at].isalnum() and (m := _ACCOUNT.match(text, last + 1)):
            free["account"] = m.end()
            spans.append((m.start(1), m.end(1), "account"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def found_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (array of kind, start, end in code points; end exclusive) of every text.

    Null and empty texts have no spans; repeated rows are searched one by one.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in sliced(batches, most=1 << 20):
            rows = [
                [{"kind": k, "start": a, "end": b} for a, b, k in personal_spans(text.as_py() or "", anchors)]
                for text in batch["text"]
            ]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, kinds)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<kind: string, start: long, end: long>>"
    )


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets.

    Overlapping spans become one, named after the first.  All other columns,
    null texts included, stay as they are; n_chars, where there, follows the text.
    """
    schema = docs.schema

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in sliced(batches, most=1 << 20):
            texts = [without(t, personal_spans(t, anchors)) if t else t for t in batch["text"].to_pylist()]
            for name, values in (("text", texts), ("n_chars", [None if t is None else len(t) for t in texts])):
                if name in batch.schema.names and (name == "text" or batch[name].type == pa.int64()):
                    k = batch.schema.get_field_index(name)
                    batch = batch.set_column(k, batch.schema.field(k).with_nullable(True), pa.array(values, batch.schema.field(k).type))
            yield batch

    return docs.mapInArrow(redact, schema)


def without(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each stretch covered by spans replaced by the name of the first."""
    parts, end = [], 0
    for a, b, kind in spans:
        if a >= end:
            parts += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document.

    Returns doc_id, the counts n_email, n_ip, n_card and n_phone, base_sha256
    (digest of those spans written as kind:start:end, joined by commas) and
    spans (all spans, web addresses and account numbers included, written likewise).
    """
    found = found_personal_data(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
