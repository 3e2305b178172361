import random
import re

from gridline.llm.personal_data import BASE_KINDS, _anchors, found_personal_data, luhn, personal_spans, redacted


def by_pattern(text):
    """The four base kinds by plain pattern search over the whole text."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), m.end(), k) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def test_base_spans_equal_plain_patterns():
    rng = random.Random(1)
    # Made-up fragments that cut and join matches in odd ways.
    bits = ["a", "B.", "@", "x-y", ".", "+", " ", "-", "(", ")", "1", "22", "255", "256", "0001", "4539578763621486",
            "1.2.3.4", "+49 30 1234567", "me@ex.org", "@@", "é", "\n", "www.", "account 12", "٣"]
    anchors = _anchors()
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        assert [s for s in personal_spans(text, anchors) if s[2] in BASE_KINDS] == by_pattern(text), repr(text)


def test_long_runs_take_linear_time():
    anchors = _anchors()
    for text in ("7" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "@" * 100_000):
        assert len(personal_spans(text, anchors)) <= 150_000


def test_cues_and_schemes_add_spans():
    # Made-up account number and address.
    text = "See https://ex.org/a?b=1. Account no: DE12 3456 7890 12, thanks"
    assert [(text[a:b], k) for a, b, k in personal_spans(text, _anchors())] == [
        ("https://ex.org/a?b=1", "url"), ("DE12 3456 7890 12", "account")]


def test_cues_and_schemes_in_any_case():
    # Made-up account numbers and address; the first letter grows when lower-cased as a whole.
    text = "\u0130 Customer ID: 12345678, User Id 87654321, see HTTPS://EX.ORG/a"
    for shown in (text, text[2:]):
        assert [(shown[a:b], k) for a, b, k in personal_spans(shown, _anchors())] == [
            ("12345678", "account"), ("87654321", "account"), ("HTTPS://EX.ORG/a", "url")]


def test_rows_without_text_and_redaction(spark):
    # Made-up contact data.
    rows = [(1, "mail me@ex.org now", "a", 18), (2, None, None, None), (3, "", "b", 0), (None, "x", "c", 1), (1, "mail me@ex.org now", "a", 18)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long")
    found = sorted((r.doc_id or 0, len(r.spans)) for r in found_personal_data(docs).collect())
    assert found == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 0)]
    clean = {(r.doc_id, r.text, r.spans, r.n_chars) for r in redacted(docs).collect()}
    assert clean == {(1, "mail [email] now", "a", 16), (2, None, None, None), (3, "", "b", 0), (None, "x", "c", 1)}
    assert found_personal_data(docs.limit(0)).count() == 0
