"""Sportsbook odds from saved pages: detection, extraction, merging and exports.

A saved page is one row (``page_seq``, ``race``, ``market``, ``html``,
``body_text``, ``scraped_at``).  Everything that column expressions can say
runs JVM-side: book detection from logo tags, dropdown options, headings,
slugs, price-to-book assignment, the upsert merge and the wide pivots.  Only
walking a page's embedded JSON, scanning its visible text and climbing its
HTML tree run in Python, inside ``mapInArrow`` tasks that see
one page at a time (see :mod:`gridline.functions.page_parsing`).  Pages are
independent, so extraction scales with the number of pages and needs no
shuffle; merges shuffle once on (race, driver).

Two dialects are supported.  ``MULTI`` reads five markets and merges them per
race and driver; ``WINNER`` reads the winner market with stricter price tokens
and an HTML-row method, and exports per page record.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline.functions import page_parsing
from gridline.functions.columns import slug, squash, strip_ws
from gridline.session import materialize

# Sportsbooks recognised from logo images, in the order they are tried.
KNOWN_BOOKS = (
    "LineHouse", "OddsBay", "PrimeWager", "Northbet", "CoinLine", "Stakeyard",
    "BetHarbor", "Wagerly", "Fairline", "Topstake", "RiverPlay",
)
# Books assumed when a page names none.
FALLBACK_BOOK_COUNT = 6
# Market labels and the option text that selects each market, in export order.
MARKETS = {"winner": "Outright Winner", "top3": "Top 3", "top5": "Top 5", "top10": "Top 10", "top20": "Top 20"}
# Field names of an odds record that are never book names.
RESERVED_FIELDS = ("open", "best", "scheduled", "odds")

# A dropdown with one of these in an option lists markets; options that only invite to choose are no choices.
MARKET_KEYWORDS = ("outright winner", "top 3", "top 5", "top 10", "top 20", "matchups")
PROMPTS = ("", "select", "choose")


@dataclass(frozen=True)
class Dialect:
    """How one kind of odds page is read."""

    name: str
    methods: tuple[str, ...]
    price: re.Pattern
    min_prices: int
    keep_dates: bool
    search_page_text: bool
    dedupe_names: tuple[str, ...] = ()
    books: tuple[str, ...] = KNOWN_BOOKS


MULTI = Dialect(
    name="multi", methods=("json", "text"), price=page_parsing.ANY_PRICE, min_prices=2,
    keep_dates=True, search_page_text=False,
)
WINNER = Dialect(
    name="winner", methods=("json", "dom", "text"), price=page_parsing.SIGNED_PRICE, min_prices=3,
    keep_dates=False, search_page_text=True, dedupe_names=("dom", "text"),
)
# Pages of any market, read from their HTML where it shows prices.
LINES = Dialect(
    name="lines", methods=("json", "dom", "text"), price=page_parsing.ANY_PRICE, min_prices=2,
    keep_dates=False, search_page_text=False,
)
DIALECTS = {"multi": MULTI, "winner": WINNER}


def _dialect(d) -> Dialect:
    return DIALECTS[d] if isinstance(d, str) else d


# ---------------------------------------------------------------- JVM-side page fields

def _tags(html: Column, tag: str) -> Column:
    return F.regexp_extract_all(html, F.lit(rf"(?is)<{tag}\b[^>]*>"), 0)


def _attr(tag: Column, name: str) -> Column:
    """Value of an attribute in one tag's text ('' when absent)."""
    dq = F.regexp_extract(tag, rf'(?is)\b{name}\s*=\s*"([^"]*)"', 1)
    sq = F.regexp_extract(tag, rf"(?is)\b{name}\s*=\s*'([^']*)'", 1)
    return F.when(dq != "", dq).otherwise(sq)


def visible_text(html: Column) -> Column:
    """Page text without scripts, styles and tags (for book-name searches)."""
    no_code = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    return F.regexp_replace(no_code, r"(?s)<[^>]*>", " ")


def detected_books(html: Column, books=KNOWN_BOOKS, search_page_text: bool = False) -> Column:
    """Known books named by the page's logo images, in first-seen order.

    An image's text is its ``alt`` attribute, else its ``title``.  A book is
    seen when its lower-cased, space-free name is contained in that text
    treated the same way; within one image the known-list order applies.
    With ``search_page_text``, a page whose logos name none is searched for
    the books' upper-case names in its visible text.
    """
    known = F.array(*[F.lit(b) for b in books])
    squashed_known = F.array(*[F.lit(b.lower().replace(" ", "")) for b in books])
    imgs = _tags(html, "img")

    def image_text(t):
        alt = _attr(t, "alt")
        return F.when(alt != "", alt).otherwise(_attr(t, "title"))

    # Each image's text is extracted and squashed once, then tested against every book.
    texts = F.transform(F.transform(imgs, image_text), squash)
    per_image = F.transform(texts, lambda t: F.transform(
        F.filter(F.arrays_zip(known.alias("b"), squashed_known.alias("s")), lambda x: F.contains(t, x["s"])),
        lambda x: x["b"]))
    seen = F.array_distinct(F.flatten(per_image))
    if search_page_text:
        text = F.upper(visible_text(html))
        in_text = F.filter(known, lambda b: F.contains(text, F.upper(b)))
        seen = F.when(F.size(seen) > 0, seen).otherwise(in_text)
    return seen


def detect_books(pages: DataFrame, books=KNOWN_BOOKS, search_page_text: bool = False,
                 fallback_count: int = FALLBACK_BOOK_COUNT) -> DataFrame:
    """Per page: the books its logos name, or the first known books with ``fallback`` set."""
    seen = detected_books(F.col("html"), books, search_page_text)
    fallback = F.array(*[F.lit(b) for b in books[:fallback_count]])
    return pages.select(
        "page_seq",
        F.when(F.size(seen) > 0, seen).otherwise(fallback).alias("books"),
        (F.size(seen) == 0).alias("fallback"),
    )


def distinct_books(detected: DataFrame) -> DataFrame:
    """Sorted set of book names over all pages; reserved field names never count."""
    reserved = [F.lit(r) for r in RESERVED_FIELDS]
    return (detected.select(F.explode("books").alias("book"))
            .where(~F.col("book").isin(*reserved)).distinct())


def _select_options(html: Column) -> Column:
    """array<array<string>>: stripped option texts of each <select>, in document order."""
    selects = F.regexp_extract_all(html, F.lit(r"(?is)<select\b[^>]*>(.*?)</select\s*>"), 1)
    return F.transform(selects, lambda s: F.transform(
        F.regexp_extract_all(s, F.lit(r"(?is)<option\b[^>]*>(.*?)</option\s*>"), 1),
        lambda o: strip_ws(F.regexp_replace(o, r"(?s)<[^>]*>", ""))))


def _is_choice(o: Column) -> Column:
    return ~F.lower(o).isin(*PROMPTS)


def _lists_markets(options: Column) -> Column:
    return F.exists(options, lambda o: F.lower(o).rlike("|".join(MARKET_KEYWORDS)))


# The first h1 or h2, or element with "title" in its class, and its content.
HEADING = r"""(?is)<(h[12]|\w+(?=\s[^>]*\bclass\s*=\s*(?:"[^"]*title|'[^']*title)))\b[^>]*>(.*?)</\1\s*>"""


def race_catalog(pages: DataFrame) -> DataFrame:
    """Race labels a page offers: the first dropdown of races with a real choice, else a heading, else a placeholder."""
    races = F.filter(_select_options(F.col("html")), lambda os: ~_lists_markets(os))
    choices = F.filter(F.transform(races, lambda os: F.filter(os, _is_choice)), lambda os: F.size(os) > 0)
    heading_html = F.regexp_extract(F.col("html"), HEADING, 2)
    heading = strip_ws(F.regexp_replace(heading_html, r"(?s)<[^>]*>", ""))
    has_heading = F.col("html").rlike(HEADING)
    labelled = pages.select(
        "page_seq",
        F.when(F.size(choices) > 0, F.struct(F.get(choices, 0).alias("labels"), F.lit("select").alias("source")))
        .when(has_heading, F.struct(F.array(heading).alias("labels"), F.lit("heading").alias("source")))
        .otherwise(F.struct(F.array(F.lit("Current Race")).alias("labels"), F.lit("default").alias("source")))
        .alias("c"),
    )
    return labelled.select(
        "page_seq", F.posexplode("c.labels").alias("option_seq", "label"), F.col("c.source").alias("source"),
    ).select("page_seq", F.col("option_seq").cast("int"), "label", "source")


def classify_selects(pages: DataFrame) -> DataFrame:
    """Which dropdown lists markets and which lists races, with their non-empty option texts.

    The first select whose options mention a market keyword lists markets;
    the first one that lists no markets and offers a real choice lists races.
    """
    opts = _select_options(F.col("html"))
    marks = F.transform(opts, lambda os, i: F.struct(
        i.alias("i"), _lists_markets(os).alias("m"), (~_lists_markets(os) & F.exists(os, _is_choice)).alias("r")))
    first_market = F.aggregate(F.filter(marks, lambda x: x["m"]), F.lit(-1),
                               lambda acc, x: F.when(acc < 0, x["i"]).otherwise(acc))
    first_race = F.aggregate(F.filter(marks, lambda x: x["r"]), F.lit(-1),
                             lambda acc, x: F.when(acc < 0, x["i"]).otherwise(acc))
    picked = pages.select("page_seq", opts.alias("opts"), first_market.alias("mi"), first_race.alias("ri"))
    roles = picked.select("page_seq", "opts", F.explode(F.array(
        F.struct(F.lit("market").alias("role"), F.col("mi").alias("idx")),
        F.struct(F.lit("race").alias("role"), F.col("ri").alias("idx")))).alias("x")
    ).where(F.col("x.idx") >= 0)
    listed = roles.select(
        "page_seq", F.col("x.role").alias("role"), F.col("x.idx").cast("int").alias("select_seq"),
        F.filter(F.get(F.col("opts"), F.col("x.idx")), lambda o: o != "").alias("options"))
    return listed.select("page_seq", "role", "select_seq",
                         F.posexplode("options").alias("option_seq", "label")).select(
        "page_seq", "role", "select_seq", F.col("option_seq").cast("int"), "label")


def race_slugs(pages: DataFrame) -> DataFrame:
    """File-safe slug of every distinct race label and its page count."""
    return pages.groupBy("race").agg(F.count(F.lit(1)).alias("pages")).select(
        "race", slug("race").alias("slug"), "pages")


def next_data_script(html: Column) -> Column:
    """Text of the page's ``__NEXT_DATA__`` script, null when the page has none."""
    pattern = r"""(?is)<script\b[^>]*\bid\s*=\s*["']__NEXT_DATA__["'][^>]*>(.*?)(?:</script\s*>|$)"""
    return F.when(F.col("html").rlike(r"""(?is)<script\b[^>]*\bid\s*=\s*["']__NEXT_DATA__["']"""),
                  F.regexp_extract(html, pattern, 1))


# ---------------------------------------------------------------- Python-side extraction

RECORD_SCHEMA = (
    "page_seq long, race string, market string, scraped_at timestamp, books array<string>, method string, "
    "record_seq int, driver_name string, scheduled string, prices array<string>, "
    "quotes array<struct<book:string,price:string>>"
)
PAGE_KEYS = ["page_seq", "race", "market", "scraped_at", "books"]
PAGE_TEXTS = ["next_data", "body_text", "html"]
QUOTES = pa.list_(pa.struct([("book", pa.string()), ("price", pa.string())]))
#: Pages whose texts and records a task holds as Python objects at a time.
PAGES_TOGETHER = 100


def _extractor(dialect: Dialect, only_json: bool = False, page_markers: bool = False):
    def page_records(page):
        for method in (("json",) if only_json else dialect.methods):
            if method == "json":
                found = [(method, name, None, None, quotes) for name, quotes in page_parsing.json_records(page["next_data"])]
            else:
                read, source = ((page_parsing.text_records, page["body_text"]) if method == "text"
                                else (page_parsing.html_records, page["html"]))
                found = [(method, name, day if dialect.keep_dates else None, prices, None)
                         for name, day, prices in read(source, dialect.price, dialect.min_prices)]
            if method in dialect.dedupe_names:
                found = list({record[1]: record for record in reversed(found)}.values())[::-1]
            if found:
                return found
        return []

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_TOGETHER):
                pages = batch.slice(start, PAGES_TOGETHER)
                at, found = [], []
                for k, page in enumerate(pages.select(PAGE_TEXTS).to_pylist()):
                    records = [(seq, *record) for seq, record in enumerate(page_records(page))]
                    if page_markers and not records:
                        records = [(-1, None, None, None, None, None)]
                    at += [k] * len(records)
                    found += records
                seqs, methods, names, days, prices, quotes = zip(*found) if found else [()] * 6
                keys = pages.select(PAGE_KEYS).take(pa.array(at, pa.int32()))
                yield pa.record_batch(
                    [*keys.columns, pa.array(methods, pa.string()), pa.array(seqs, pa.int32()), pa.array(names, pa.string()),
                     pa.array(days, pa.string()), pa.array(prices, pa.list_(pa.string())), pa.array([q or None for q in quotes], QUOTES)],
                    [*PAGE_KEYS, "method", "record_seq", "driver_name", "scheduled", "prices", "quotes"])

    return run


def extract_records(pages: DataFrame, dialect="multi", only_json: bool = False,
                    page_markers: bool = False) -> DataFrame:
    """Driver records of every page by the first method that yields any, in the dialect's order.

    Each record keeps its page keys, detected books, method, 0-based
    ``record_seq``, name, scheduled text and either its price list (text and
    HTML methods) or its (book, price) pairs (embedded JSON).  With
    ``page_markers`` a page without records still gives one row, with
    ``record_seq`` -1, so its detected books are known without reading the
    page again.
    """
    d = _dialect(dialect)
    found = detected_books(F.col("html"), d.books, d.search_page_text)
    fallback = F.array(*[F.lit(b) for b in d.books[:FALLBACK_BOOK_COUNT]])
    cols = ["page_seq", "race", "market", "scraped_at",
            F.when(F.size(found) > 0, found).otherwise(fallback).alias("books"),
            next_data_script(F.col("html")).alias("next_data")]
    if not only_json:
        cols += ["body_text", F.col("html") if "dom" in d.methods else F.lit(None).cast("string").alias("html")]
    else:
        cols += [F.lit(None).cast("string").alias("body_text"), F.lit(None).cast("string").alias("html")]
    return spread(pages.select(*cols)).mapInArrow(_extractor(d, only_json, page_markers), RECORD_SCHEMA)


def spread(df: DataFrame) -> DataFrame:
    """Deal pages over all cores if the input has fewer splits than that; larger inputs are parsed where they are read."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def assign_books(records: DataFrame) -> DataFrame:
    """One quote row per (page, record, book).

    Listed prices: the first is the opening price, the second the best, and
    price k + 2 belongs to the k-th detected book; missing prices are blank
    and extra ones are dropped.  Embedded-JSON records carry their own
    (book, price) pairs and no opening or best price; a record without
    prices keeps one row with a null book.
    """
    listed = F.transform("books", lambda book, k: F.struct(
        book.alias("book"), F.coalesce(F.get(F.col("prices"), k + 2), F.lit("")).alias("price")))
    quotes = F.when(F.col("prices").isNotNull(), listed).otherwise(F.col("quotes"))
    return records.select(
        "page_seq", "record_seq", "race", "market", "scraped_at", "method", "driver_name", "scheduled",
        F.get("prices", F.lit(0)).alias("open"), F.get("prices", F.lit(1)).alias("best"),
        F.explode_outer(quotes).alias("quote"),
    ).select("*", "quote.book", "quote.price").drop("quote")


def extract_odds(pages: DataFrame, dialect="multi") -> DataFrame:
    """Quote rows of every page by the dialect's first productive method."""
    return assign_books(extract_records(pages, dialect))


def extract_json_odds(pages: DataFrame) -> DataFrame:
    """Driver records and book prices of the embedded page-state JSON only."""
    recs = extract_records(pages, MULTI, only_json=True)
    return recs.select(
        "page_seq", "record_seq", "race", "market", "driver_name", F.explode_outer("quotes").alias("q"),
    ).select("page_seq", "record_seq", "race", "market", "driver_name",
             F.col("q.book").alias("book"), F.col("q.price").alias("price"))


def extract_text_records(pages: DataFrame, dialect="multi") -> DataFrame:
    """Records parsed from the visible text alone, with open, best and book prices."""
    d = _dialect(dialect)
    only_text = replace(d, methods=("text",))
    return assign_books(extract_records(pages, only_text))


def extract_dom_records(pages: DataFrame) -> DataFrame:
    """Records found by climbing the HTML tree from price text, with open, best and book prices."""
    only_dom = replace(WINNER, methods=("dom",))
    return assign_books(extract_records(pages, only_dom))


def latest_json_quotes(json_quotes: DataFrame) -> DataFrame:
    """Per (race, market, driver, book): the price of the greatest (page_seq, record_seq)."""
    keyed = json_quotes.where(F.col("book").isNotNull())
    last = F.max_by(F.struct("price", "page_seq", "record_seq"), F.struct("page_seq", "record_seq"))
    return keyed.groupBy("race", "market", "driver_name", "book").agg(last.alias("x")).select(
        "race", "market", "driver_name", "book", F.col("x.price").alias("price"),
        F.col("x.page_seq").alias("page_seq"), F.col("x.record_seq").alias("record_seq"))


# ---------------------------------------------------------------- merge and exports

def _blank_na(v: Column) -> Column:
    """Null and N/A become blank; embedded-JSON records thus blank the opening and best prices."""
    return F.when(F.upper(v) == "N/A", F.lit("")).otherwise(F.coalesce(v, F.lit("")))


def merge_markets(quotes: DataFrame) -> DataFrame:
    """Upsert of quote rows per (race, driver name): long form (market, field, value).

    Per market, the opening and best prices and each book's price take the
    value of the greatest (page_seq, record_seq) that sets them, even a blank.
    ``scheduled`` keeps the last non-empty value.  ``first_seen`` orders the
    merged drivers by their first appearance.
    """
    fields = quotes.select(
        "race", "driver_name", "market", "page_seq", "record_seq", F.explode(F.array(
            F.struct(F.lit("open").alias("field"), F.col("open").alias("value")),
            F.struct(F.lit("best").alias("field"), F.col("best").alias("value")),
            F.struct(F.col("book").alias("field"), F.col("price").alias("value")),
        )).alias("x"),
    ).where(F.col("x.field").isNotNull())
    fields = fields.select("race", "driver_name", "market", "page_seq", "record_seq",
                           F.col("x.field").alias("field"), _blank_na(F.col("x.value")).alias("value"))
    order = F.struct("page_seq", "record_seq")
    per_field = fields.groupBy("race", "driver_name", "market", "field").agg(
        F.max_by("value", order).alias("value"))
    per_driver = quotes.groupBy("race", "driver_name").agg(
        F.max_by("scheduled", F.when(F.coalesce(F.col("scheduled"), F.lit("")) != "", order)).alias("scheduled"),
        F.min(order).alias("first_seen"),
    )
    return per_field.join(per_driver, ["race", "driver_name"]).select(
        "race", "driver_name", F.coalesce("scheduled", F.lit("")).alias("scheduled"), "first_seen",
        "market", "field", "value")


def _ordered_columns(present: set[str], books: list[str]) -> list[str]:
    ordered = []
    for m in MARKETS:
        for f in ["open", "best", *books]:
            name = f"{m}_{f}"
            if name in present:
                ordered.append(name)
    return ordered + sorted(present - set(ordered))


def pivot_odds(merged: DataFrame, books: list[str], run_ts) -> DataFrame:
    """Wide multi-market table: race, driver, scheduled, per market open/best/books, extras, scrape time.

    The set of (market, field) columns is a small distinct aggregate over
    the merged quotes (bounded by markets times books), fetched to fix the
    column order before the pivot.  Callers pass saved (checkpointed)
    quotes so that page extraction runs once for both passes.
    """
    named = merged.withColumn("column", F.concat_ws("_", "market", "field"))
    present = {r["column"] for r in named.select("column").distinct().collect()}
    cols = _ordered_columns(present, sorted(books))
    wide = named.groupBy("race", "driver_name", "scheduled", "first_seen").pivot("column", cols).agg(
        F.first("value"))
    return wide.select("race", "driver_name", "scheduled", *[F.col(f"`{c}`") for c in cols],
                       F.lit(run_ts).cast("timestamp").alias("scraped_at"), "first_seen")


def winner_odds_table(quotes: DataFrame) -> DataFrame:
    """Wide winner table per page record: race, driver, open, best, scrape time, one column per book."""
    taken = {"page_seq", "record_seq", "race", "driver_name", "open_odds", "best_odds", "scraped_at", *RESERVED_FIELDS}
    books = sorted(r["book"] for r in quotes.where(F.col("book").isNotNull()).select("book").distinct().collect()
                   if r["book"] not in taken)
    wide = quotes.groupBy("page_seq", "record_seq", "race", "driver_name", "open", "best", "scraped_at").pivot(
        "book", books).agg(F.first("price"))
    return wide.select(
        "page_seq", "record_seq", "race", "driver_name", F.col("open").alias("open_odds"),
        F.col("best").alias("best_odds"), "scraped_at", *[F.col(f"`{b}`") for b in books])


def odds_summary(quotes: DataFrame) -> DataFrame:
    """Drivers per page, and for the whole run the quote rows, drivers and distinct races."""
    per_page = quotes.groupBy("page_seq", "race", "market").agg(
        F.countDistinct("record_seq").alias("drivers"), F.count(F.lit(1)).alias("quote_rows"))
    run = quotes.agg(
        F.countDistinct("page_seq", "record_seq").alias("drivers"), F.count(F.lit(1)).alias("quote_rows"),
        F.countDistinct("race").alias("races"), F.countDistinct("page_seq").alias("pages"))
    return per_page.select(
        F.lit("page").alias("level"), "page_seq", "race", "market", F.col("drivers").cast("long"),
        F.col("quote_rows").cast("long"), F.lit(None).cast("long").alias("races"),
        F.lit(None).cast("long").alias("pages"),
    ).unionByName(run.select(
        F.lit("run").alias("level"), F.lit(None).cast("long").alias("page_seq"),
        F.lit(None).cast("string").alias("race"), F.lit(None).cast("string").alias("market"),
        F.col("drivers").cast("long"), F.col("quote_rows").cast("long"), F.col("races").cast("long"),
        F.col("pages").cast("long")))


def odds_preview(table: DataFrame, k: int, order=("page_seq", "record_seq")) -> DataFrame:
    """The first ``k`` rows of an export in arrival order."""
    return table.orderBy(*order).limit(k)


def run_time(pages: DataFrame):
    """The run's scrape time: the latest ``scraped_at`` among its pages (one value)."""
    return pages.agg(F.max("scraped_at")).first()[0]


def all_market_odds(pages: DataFrame, run_ts=None, dialect: Dialect = MULTI) -> DataFrame:
    """Pages of all markets → merged wide table per (race, driver) with one scrape time."""
    run_ts = run_ts if run_ts is not None else run_time(pages)
    # Pages are parsed once; the saved records (with one marker row per page without records)
    # give both the quotes and the books detected on every page.
    records = materialize(extract_records(pages, dialect, page_markers=True))
    books = [r["book"] for r in distinct_books(records.select("books")).collect()]
    quotes = assign_books(records.where(F.col("record_seq") >= 0))
    return pivot_odds(materialize(merge_markets(quotes)), books, run_ts)


def winner_odds(pages: DataFrame, dialect: Dialect = WINNER) -> DataFrame:
    """Winner-market pages → wide table per page record, with the race slug for per-race files."""
    winner_pages = pages.where(F.col("market") == "winner")
    table = winner_odds_table(materialize(assign_books(extract_records(winner_pages, dialect))))
    return table.withColumn("race_slug", slug("race"))


def write_snapshot(table: DataFrame, path: str, run_ts, by_race: bool = False) -> None:
    """Write an export as headed CSV under ``run_stamp=<yyyyMMdd_HHmmss>`` (and ``race_slug``).

    Dynamic partition overwrite replaces only this run's folders, so runs
    accumulate side by side.
    """
    out = table.withColumn("run_stamp", F.date_format(F.lit(run_ts).cast("timestamp"), "yyyyMMdd_HHmmss"))
    parts = ["run_stamp", "race_slug"] if by_race else ["run_stamp"]
    if by_race and "race_slug" not in out.columns:
        out = out.withColumn("race_slug", slug("race"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", "true").option("emptyValue", "").option("escape", '"')
     .partitionBy(*parts).csv(path))


# ---------------------------------------------------------------- implied probabilities

# Finishing places each market pays out on.
MARKET_PLACES = {"winner": 1, "top3": 3, "top5": 5, "top10": 10, "top20": 20}


def implied_probability(price: Column) -> Column:
    """Probability implied by an American price: +x → 100/(x+100), -x → x/(x+100); blank or invalid → null."""
    p = F.regexp_replace(price, r"^\+", "").try_cast("double")
    return F.when(p >= 100, F.lit(100.0) / (p + F.lit(100.0))).when(p <= -100, -p / (-p + F.lit(100.0)))


def market_implied_probabilities(merged: DataFrame) -> DataFrame:
    """Per (race, market, driver): implied probability across books, and its share of the market.

    ``merged`` is :func:`merge_markets` output.  Book prices (not the
    opening or best columns) are turned into implied probabilities; the
    driver's mean over books is then scaled so that the field's probabilities
    add up to the number of places the market pays (removing the books'
    margin).  Each (race, market) window holds one field of drivers.
    """
    books = merged.where(~F.col("field").isin("open", "best")).withColumn("p", implied_probability(F.col("value")))
    per_driver = books.groupBy("race", "market", "driver_name").agg(
        F.count("p").alias("books"), F.avg("p").alias("mean_implied"), F.min("p").alias("min_implied"),
        F.max("p").alias("max_implied"))
    places = F.coalesce(*[F.when(F.col("market") == m, F.lit(float(k))) for m, k in MARKET_PLACES.items()])
    total = F.sum("mean_implied").over(Window.partitionBy("race", "market"))
    return per_driver.select(
        "race", "market", "driver_name", F.col("books").cast("long"), "mean_implied", "min_implied", "max_implied",
        total.alias("market_total"),
        (F.col("mean_implied") * places / total).alias("fair_probability"),
    )


# ---------------------------------------------------------------- line movement

def spelt_book(book: str) -> Column:
    """The usual spelling of a known sportsbook; others as given."""
    return F.coalesce(*[F.when(squash(book) == known.lower(), F.lit(known)) for known in KNOWN_BOOKS], F.col(book))


def line_movement(pages: DataFrame, page_races: DataFrame) -> DataFrame:
    """How each book's price for a driver moved between the first and the latest page of a race's market.

    Pages count for the race that ``page_races`` resolves them to.  A driver
    listed twice on a page counts as last listed.  ``movement`` is the change
    of the implied probability in percentage points.
    """
    races = page_races.where("race_id is not null").select("page_seq", "race_id")
    records = extract_records(pages, LINES).withColumn("driver_name", F.lower(strip_ws("driver_name")))
    last = records.groupBy("page_seq", "driver_name").agg(F.max("record_seq").alias("record_seq"))
    quotes = assign_books(records.join(last, ["page_seq", "driver_name", "record_seq"]))
    priced = quotes.where("book is not null and price != ''").withColumn("book", spelt_book("book")).join(races, "page_seq")
    order = F.struct("scraped_at", "page_seq")
    out = priced.groupBy("race_id", "market", "driver_name", "book").agg(
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"),
        F.min("scraped_at").alias("first_scraped_at"), F.max("scraped_at").alias("last_scraped_at"),
        F.countDistinct("page_seq").alias("pages"))
    change = implied_probability(F.col("last_price")) - implied_probability(F.col("first_price"))
    return out.withColumn("movement", 100 * change)
