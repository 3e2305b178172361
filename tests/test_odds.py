"""Odds extraction: parsers on made-up pages, rendered round trips and merge semantics.

All pages, names, books and prices here are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest

from gridline.functions import page_parsing
from gridline.operators import odds
from gridline.plans import stores

def winner_text(body):
    return page_parsing.text_records(body, odds.WINNER.price, odds.WINNER.min_prices)


def test_text_records_follow_names():
    body = "\n".join([
        "SCHEDULED", "OPEN", "BEST", "LineHouse", "OddsBay",
        "Ada Quill", "Sat 2:00 PM", "+450", "+500", "N/A", "+480",
        "Bo Ren", "+120", "+110", "", "Featured", "24",
        "  Cy Vale  ", "Sun 1:00 PM", "-150", "-140", "-145", "-160", "-170", "Sign In", "N/A",
    ])
    assert page_parsing.text_records(body) == [
        ("Ada Quill", "Sat 2:00 PM", ["+450", "+500", "", "+480"]),
        ("Bo Ren", "", ["+120", "+110"]),
        ("Cy Vale", "Sun 1:00 PM", ["-150", "-140", "-145", "-160", "-170"]),
    ]
    assert page_parsing.text_records(None) == []


def test_winner_text_needs_three_signed_prices():
    body = "\n".join(["Ada Quill", "Fri 6:00 PM", "+450", "+500", "+470", "N/A", "Bo Ren", "+1200", "N/A", "+1100", "Cy", "+200", "+210"])
    # N/A keeps its place, so that later prices stay with their books.
    assert winner_text(body) == [("Ada Quill", "Fri 6:00 PM", ["+450", "+500", "+470", ""]), ("Bo Ren", "", ["+1200", "", "+1100"])]


def test_json_records_walk_and_prices():
    doc = {"props": {"event": {"name": "Test 200", "competitors": [
        {"full_name": "Ada Quill", "odds": {"LineHouse": "+450", "OddsBay": {"odds": "N/A"}, "Wagerly": {"line": "+500"}}},
        {"name": "", "display_name": "Bo Ren", "books": {}, "lines": {"LineHouse": {"odds": None}, "OddsBay": 0}},
        {"name": "Cy Vale", "odds": ["+100"]},
    ]}}}
    recs = page_parsing.json_records(json.dumps(doc))
    assert recs == [
        ("Ada Quill", [("LineHouse", "+450"), ("OddsBay", ""), ("Wagerly", "+500")]),
        ("Bo Ren", [("LineHouse", ""), ("OddsBay", "")]),
        ("Cy Vale", None),
    ]
    assert page_parsing.json_records('{"a": [1, 2') == []
    deep = {"x": 1}
    node = deep
    for _ in range(20):
        node["c"] = {}
        node = node["c"]
    node.update({"name": "Too Deep", "odds": {"LineHouse": "+100"}})
    assert page_parsing.json_records(json.dumps(deep)) == []


def test_html_rows():
    many = [f"+{200 + k}" for k in range(14)]
    html = ("<table><tr><th>Driver</th></tr>"
            "<tr><td><a href='/d/1'>Ada <b>Quill</b></a><span>Fri 6:00 PM</span><i>Red Team</i></td>"
            + "".join(f"<td>{price}</td>" for price in many) + "</tr>"
            "<tr><td><span>Bo Ren</span></td><td>-120</td><td>-110</td><td>N/A</td><td>-140</td></tr></table>")
    assert page_parsing.html_records(html) == [("Ada Quill", "Fri 6:00 PM", many), ("Bo Ren", "", ["-120", "-110", "", "-140"])]


def test_html_block_of_many_drivers():
    cells = ["Odds Settings", "Ada Quill", "Fri 6:00 PM", "+450", "+500", "+470", "Featured", "Bo Ren", "+120", "+110", "+130"]
    html = "<script>x = '+100'</script><div>" + "".join(f"<div>{cell}</div>" for cell in cells)
    assert page_parsing.html_records(html) == [("Ada Quill", "Fri 6:00 PM", ["+450", "+500", "+470"]), ("Bo Ren", "", ["+120", "+110", "+130"])]


def test_prices_stay_with_late_books(spark):
    """The last of the known books in the middle of the logos does not shift the prices after it."""
    logos = "".join(f'<img alt="{book} logo">' for book in ("OddsBay", "RiverPlay", "Topstake", "LineHouse"))
    body = "\n".join(["Ada Quill", "+100", "+101", "+102", "+103", "+104", "+105"])
    quotes = odds.extract_odds(spark.createDataFrame([_page(1, "R 1", "top5", logos, body)], PAGE_SCHEMA), "multi").collect()
    assert [(q.book, q.price) for q in quotes] == [("OddsBay", "+102"), ("RiverPlay", "+103"), ("Topstake", "+104"), ("LineHouse", "+105")]


def test_no_heading_is_a_driver(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "odds_pages.parquet"))
    for dialect in ("multi", "winner"):
        names = {r[0] for r in odds.extract_odds(pages, dialect).select("driver_name").distinct().collect()}
        assert names and not names & {"Featured", "Race Info", "Popular Bets", "Promo Code", "BEST", "Sign In"}


def _page(seq, race, market, html, body=None, minute=0):
    return (seq, race, market, html, body, dt.datetime(2025, 3, 1, 12, minute))


PAGE_SCHEMA = "page_seq long, race string, market string, html string, body_text string, scraped_at timestamp"


def test_detect_books_and_fallback(spark):
    pages = spark.createDataFrame([
        _page(1, "R 1", "top3", '<img alt="odds bay logo"><img title="LINEHOUSE"><img alt="OddsBay"><img alt="">'),
        _page(2, "R 1", "top3", '<img src="x.png">'),
        _page(3, "R 2", "top3", '<img alt="" title="Wager ly"><img alt="Fairline and CoinLine">'),
    ], PAGE_SCHEMA)
    got = {r["page_seq"]: (r["books"], r["fallback"]) for r in odds.detect_books(pages).collect()}
    assert got[1] == (["OddsBay", "LineHouse"], False)
    assert got[2] == (list(odds.KNOWN_BOOKS[:6]), True)
    assert got[3] == (["Wagerly", "CoinLine", "Fairline"], False)


def _json_page(seq, race, market, records, books, minute=0):
    comp = [{"id": i, "name": n, "odds": dict(zip(books, prices))} for i, (n, prices) in enumerate(records)]
    doc = {"props": {"pageProps": {"event": {"name": race, "competitors": comp}}}}
    logos = "".join(f'<img alt="{b} logo">' for b in books)
    html = f'<html><body>{logos}<script id="__NEXT_DATA__" type="application/json">{json.dumps(doc)}</script></body></html>'
    return _page(seq, race, market, html, None, minute)


def test_json_round_trip_and_latest_by_book(spark):
    books = ["LineHouse", "OddsBay"]
    first = [("Ada Quill", ["+450", "+500"]), ("Bo Ren", ["+120", "N/A"])]
    later = [("Ada Quill", ["+400", ""])]
    pages = spark.createDataFrame([
        _json_page(1, "R 1", "winner", first, books),
        _json_page(2, "R 1", "winner", later, books, minute=5),
        _page(3, "R 1", "winner", '<script id="__NEXT_DATA__">{"props": {"name": "x", "odds": {"A": </script>'),
    ], PAGE_SCHEMA)
    rows = {(r["page_seq"], r["record_seq"], r["book"]): (r["driver_name"], r["price"])
            for r in odds.extract_json_odds(pages).collect()}
    assert rows == {
        (1, 0, "LineHouse"): ("Ada Quill", "+450"), (1, 0, "OddsBay"): ("Ada Quill", "+500"),
        (1, 1, "LineHouse"): ("Bo Ren", "+120"), (1, 1, "OddsBay"): ("Bo Ren", ""),
        (2, 0, "LineHouse"): ("Ada Quill", "+400"), (2, 0, "OddsBay"): ("Ada Quill", ""),
    }
    latest = {(r["driver_name"], r["book"]): (r["price"], r["page_seq"])
              for r in odds.latest_json_quotes(odds.extract_json_odds(pages)).collect()}
    assert latest == {("Ada Quill", "LineHouse"): ("+400", 2), ("Ada Quill", "OddsBay"): ("", 2),
                      ("Bo Ren", "LineHouse"): ("+120", 1), ("Bo Ren", "OddsBay"): ("", 1)}


def test_quote_store_upsert_is_idempotent(spark, tmp_path):
    books = ["LineHouse", "OddsBay"]
    pages = spark.createDataFrame([
        _json_page(1, "R 1", "top5", [("Ada Quill", ["+450", "+500"])], books),
        _json_page(2, "R 1", "top5", [("Ada Quill", ["+300", "+310"])], books, minute=3),
    ], PAGE_SCHEMA)
    latest = odds.latest_json_quotes(odds.extract_json_odds(pages))
    store = str(tmp_path / "quotes")
    once = sorted(map(tuple, stores.upsert_quotes(latest, store).collect()))
    twice = sorted(map(tuple, stores.upsert_quotes(latest, store).collect()))
    assert once == twice
    older = odds.latest_json_quotes(odds.extract_json_odds(pages.where("page_seq = 1")))
    assert sorted(map(tuple, stores.upsert_quotes(older, store).collect())) == once


def test_multi_merge_last_page_wins(spark):
    body1 = "\n".join(["Ada Quill", "Sat 2:00 PM", "+450", "+500", "+470", "+480"])
    body2 = "\n".join(["Ada Quill", "+400", "+420", "N/A", "+410"])
    logos = '<img alt="LineHouse"><img alt="OddsBay">'
    pages = spark.createDataFrame([
        _page(1, "R 1", "top5", logos, body1), _page(2, "R 1", "top5", logos, body2, minute=9),
        _page(3, "R 1", "top3", logos, "\n".join(["Ada Quill", "+150", "+140", "+145"]), minute=10),
    ], PAGE_SCHEMA)
    wide = odds.all_market_odds(pages).collect()
    assert len(wide) == 1
    r = wide[0].asDict()
    assert (r["scheduled"], r["top5_open"], r["top5_best"], r["top5_LineHouse"], r["top5_OddsBay"]) == (
        "Sat 2:00 PM", "+400", "+420", "", "+410")
    assert (r["top3_open"], r["top3_best"], r["top3_LineHouse"], r["top3_OddsBay"]) == ("+150", "+140", "+145", "")


def test_winner_prefers_html_rows_and_dedupes(spark):
    html = ('<img alt="LineHouse"><img alt="OddsBay"><table>'
            "<tr><td><a>Ada Quill</a></td><td>+450</td><td>+500</td><td>+470</td><td>+480</td></tr>"
            "<tr><td><a>Ada Quill</a></td><td>+900</td><td>+950</td><td>+910</td></tr></table>")
    pages = spark.createDataFrame([_page(1, "Test 200", "winner", html, "ignored")], PAGE_SCHEMA)
    rows = odds.winner_odds(pages).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert (r["driver_name"], r["open_odds"], r["best_odds"], r["LineHouse"], r["OddsBay"], r["race_slug"]) == (
        "Ada Quill", "+450", "+500", "+470", "+480", "test-200")


def test_extract_odds_on_real_pages_is_complete(spark, data_root):
    """Every page with a parseable embedded JSON uses it; others fall back to their visible text."""
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "odds_pages.parquet"))
    quotes = odds.extract_odds(pages, "multi")
    methods = {r["page_seq"]: r["method"] for r in quotes.select("page_seq", "method").distinct().collect()}
    for r in pages.select("page_seq", "html", "body_text").collect():
        script = None
        if '__NEXT_DATA__' in r["html"]:
            script = r["html"].split('id="__NEXT_DATA__"', 1)[1].split(">", 1)[1].split("</script>", 1)[0]
        if page_parsing.json_records(script):
            assert methods.get(r["page_seq"]) == "json"
        elif page_parsing.text_records(r["body_text"]):
            assert methods.get(r["page_seq"]) == "text"
        else:
            assert r["page_seq"] not in methods


def _brute_json_rows(page_seq, race, market, html):
    """Straightforward recursive walk of the page-state script, written independently of the library."""
    from html.parser import HTMLParser

    class Script(HTMLParser):
        def __init__(self):
            super().__init__()
            self.inside, self.found, self.text = False, False, []

        def handle_starttag(self, tag, attrs):
            if tag == "script" and dict(attrs).get("id") == "__NEXT_DATA__" and not self.found:
                self.inside = self.found = True

        def handle_endtag(self, tag):
            if tag == "script":
                self.inside = False

        def handle_data(self, data):
            if self.inside:
                self.text.append(data)

    p = Script()
    p.feed(html)
    if not p.found:
        return []
    try:
        data = json.loads("".join(p.text))
    except ValueError:
        return []
    out = []

    def text(v):
        if v is None or v is False or v == 0 or v == "0" or (isinstance(v, str) and v.upper() == "N/A") or v == "":
            return ""
        return str(v)

    def search(obj, depth):
        if depth > 15:
            return
        if isinstance(obj, dict):
            names = [obj.get(k) for k in ("full_name", "name", "display_name")]
            name = next((n for n in names if isinstance(n, str) and n), "")
            if name and any(k in obj for k in ("odds", "books", "lines")):
                od = obj.get("odds") or obj.get("books") or obj.get("lines")
                seq = len({r[1] for r in out})
                if isinstance(od, dict) and od:
                    for bk, v in od.items():
                        v = (v["odds"] if "odds" in v else v.get("line", "")) if isinstance(v, dict) else v
                        out.append((page_seq, seq, race, market, name, bk, text(v)))
                else:
                    out.append((page_seq, seq, race, market, name, None, None))
                return
            for v in obj.values():
                search(v, depth + 1)
        elif isinstance(obj, list):
            for v in obj:
                search(v, depth + 1)

    search(data, 0)
    return out


def _text_key(t):
    return tuple(str(v) for v in t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_json_odds_matches_brute_force(spark, data_root, scale):
    pages = spark.read.parquet(os.path.join(data_root, scale, "odds_pages.parquet"))
    expected = []
    for r in pages.select("page_seq", "race", "market", "html").collect():
        expected += _brute_json_rows(r["page_seq"], r["race"], r["market"], r["html"])
    got = [tuple(r) for r in odds.extract_json_odds(pages).collect()]
    assert sorted(got, key=_text_key) == sorted(expected, key=_text_key)
    assert len(expected) > 0


def test_market_implied_probabilities(spark):
    merged = spark.createDataFrame([
        ("R 1", "Ada Quill", "", "winner", "open", "+300"),
        ("R 1", "Ada Quill", "", "winner", "LineHouse", "+100"),
        ("R 1", "Ada Quill", "", "winner", "OddsBay", "+300"),
        ("R 1", "Bo Ren", "", "winner", "LineHouse", "-200"),
        ("R 1", "Bo Ren", "", "winner", "OddsBay", ""),
        ("R 1", "Cy Vale", "", "top3", "LineHouse", "N/A"),
    ], "race string, driver_name string, scheduled string, market string, field string, value string")
    got = {(r["market"], r["driver_name"]): r for r in odds.market_implied_probabilities(merged).collect()}
    ada, bo = got[("winner", "Ada Quill")], got[("winner", "Bo Ren")]
    assert ada["books"] == 2 and abs(ada["mean_implied"] - (0.5 + 0.25) / 2) < 1e-12
    assert bo["books"] == 1 and abs(bo["mean_implied"] - 2 / 3) < 1e-12
    total = 0.375 + 2 / 3
    assert abs(ada["market_total"] - total) < 1e-12
    assert abs(ada["fair_probability"] + bo["fair_probability"] - 1.0) < 1e-12
    cy = got[("top3", "Cy Vale")]
    assert cy["books"] == 0 and cy["mean_implied"] is None


def test_prices_without_a_value_are_blank():
    from gridline.functions.page_parsing import price_text

    given = ["+450", "0", "n/a", "", None, "0.0", "-120", 0, 0.0, False, 250]
    assert [price_text(v) for v in given] == ["+450", "", "", "", "", "", "-120", "", "", "", "250"]


def test_quote_store_rewrites_only_touched_buckets(spark, tmp_path):
    books = ["LineHouse", "OddsBay"]
    pages = spark.createDataFrame([
        _json_page(1, "R 1", "top5", [("Ada Quill", ["+450", "+500"])], books),
        _json_page(2, "R 2", "top5", [("Bo Ren", ["+300", "+310"])], books, minute=3),
    ], PAGE_SCHEMA)
    quotes = odds.latest_json_quotes(odds.extract_json_odds(pages))
    store = str(tmp_path / "quotes")
    stores.upsert_quotes(quotes.where("race = 'R 1'"), store, buckets=2 ** 20)
    first = stores.newest_versions(spark, store)
    stores.upsert_quotes(quotes.where("race = 'R 2'"), store, buckets=2 ** 20)
    second = stores.newest_versions(spark, store)
    assert len(first) == 1 and len(second) == 2
    assert all(second[b] == v for b, v in first.items())
    current = stores.read_current(spark, store, stores.QUOTE_SCHEMA)
    assert sorted((r["race"], r["driver_name"], r["book"], r["price"]) for r in current.collect()) == [
        ("R 1", "Ada Quill", "LineHouse", "+450"), ("R 1", "Ada Quill", "OddsBay", "+500"),
        ("R 2", "Bo Ren", "LineHouse", "+300"), ("R 2", "Bo Ren", "OddsBay", "+310")]


def test_snapshots_accumulate_per_run_and_race(spark, tmp_path):
    table = spark.createDataFrame([("Test 200", "Ada Quill", "+450"), ("Other 150", "Bo Ren", "")],
                                  "race string, driver_name string, open_odds string")
    out = str(tmp_path / "exports")
    t1, t2 = dt.datetime(2025, 3, 1, 12, 0, 5), dt.datetime(2025, 3, 2, 8, 30, 0)
    odds.write_snapshot(table, out, t1)
    odds.write_snapshot(table.where("race = 'Test 200'"), out, t2)
    odds.write_snapshot(table.where("race = 'Test 200'"), out, t2)
    runs = sorted(n for n in os.listdir(out) if not n.startswith(("_", ".")))
    assert runs == ["run_stamp=20250301_120005", "run_stamp=20250302_083000"]
    back = spark.read.option("header", "true").csv(out)
    counts = {str(r["run_stamp"]): r["count"] for r in back.groupBy("run_stamp").count().collect()}
    assert counts == {"20250301_120005": 2, "20250302_083000": 1}
    by_race = str(tmp_path / "by_race")
    odds.write_snapshot(table, by_race, t1, by_race=True)
    races = sorted(n for n in os.listdir(os.path.join(by_race, "run_stamp=20250301_120005"))
                   if not n.startswith(("_", ".")))
    assert races == ["race_slug=other-150", "race_slug=test-200"]


def test_race_catalog_sources(spark):
    pages = spark.createDataFrame([
        _page(1, "R", "winner", "<select><option> </option><option>CHOOSE</option></select>"
                                "<select><option>Any</option><option>Top 5 finish</option></select><select><option></option><option> Harbor 400 </option><option>Elm 200</option>"
                                "</select><h1>Ignored</h1>"),
        _page(2, "R", "winner", "<select><option>Select</option></select><title>Site</title><h3>No</h3><div><h2>  Harbor 400\n</h2></div>"),
        _page(4, "R", "winner", "<img title='logo'><div id=a class='race-title big'><b>Elm</b> 200</div><h1>Later</h1>"),
        _page(3, "R", "winner", "<p>no choices</p>"),
    ], PAGE_SCHEMA)
    got = sorted(tuple(r) for r in odds.race_catalog(pages).collect())
    assert got == [(1, 0, "Harbor 400", "select"), (1, 1, "Elm 200", "select"),
                   (2, 0, "Harbor 400", "heading"), (3, 0, "Current Race", "default"), (4, 0, "Elm 200", "heading")]


def test_classify_selects_roles(spark):
    html = ("<select><option>Harbor 400</option><option>Elm 200</option></select>"
            "<select><option>Outright Winner</option><option>Top 5</option></select>"
            "<select><option>Lakeside Speedway</option></select>")
    pages = spark.createDataFrame([_page(1, "R", "winner", html)], PAGE_SCHEMA)
    got = sorted((r["role"], r["select_seq"], r["option_seq"], r["label"]) for r in odds.classify_selects(pages).collect())
    assert got == [("market", 1, 0, "Outright Winner"), ("market", 1, 1, "Top 5"),
                   ("race", 0, 0, "Harbor 400"), ("race", 0, 1, "Elm 200")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_markers_carry_every_pages_books(spark, data_root, scale):
    pages = spark.read.parquet(os.path.join(data_root, scale, "odds_pages.parquet"))
    records = odds.extract_records(pages, odds.MULTI, page_markers=True)
    assert records.select("page_seq").distinct().count() == pages.count()
    from_records = sorted(r["book"] for r in odds.distinct_books(records.select("books")).collect())
    from_pages = sorted(r["book"] for r in odds.distinct_books(odds.detect_books(pages, odds.MULTI.books)).collect())
    assert from_records == from_pages
    plain = odds.extract_records(pages, odds.MULTI)
    assert records.where("record_seq >= 0").count() == plain.count()


def test_long_batches_of_pages_are_parsed_in_parts():
    import pyarrow as pa

    # Made-up pages that show one driver each.
    n = 3 * odds.PAGES_TOGETHER - 1
    pages = pa.record_batch({
        "page_seq": list(range(n)), "race": ["Cedar 200"] * n, "market": ["winner"] * n, "scraped_at": [None] * n, "books": [["Wagerly"]] * n,
        "next_data": pa.nulls(n, pa.string()), "body_text": ["Ada Moss\n+150\n+200\n+180"] * n, "html": pa.nulls(n, pa.string())})
    parts = list(odds._extractor(odds.MULTI)(iter([pages])))
    assert max(part.num_rows for part in parts) <= odds.PAGES_TOGETHER
    assert [seq for part in parts for seq in part["page_seq"].to_pylist()] == list(range(n))
