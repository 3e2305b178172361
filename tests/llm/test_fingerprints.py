import random
import re

from pyspark.sql import functions as F

from gridline.llm.fingerprints import cells, fingerprint, likeness, paragraph_digests, peeled


def test_likeness_equals_sets_of_paragraphs(spark):
    rng = random.Random(8)
    lines = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randint(1, 40))) for _ in range(300)]
    rows = []
    for k in range(60):
        one = rng.sample(lines, rng.randint(0, 120))
        two = [line for line in one if rng.random() < 0.8] + rng.sample(lines, rng.randint(0, 20))
        rows.append((k, "\n".join(one), "\n".join(two)))
    rows += [(60, None, ""), (61, None, "a"), (62, "b", "b")]
    parts = lambda t: set(re.findall(r"\S+(?:[ \t]+\S+){0,15}", t or ""))
    df = spark.createDataFrame(rows, "id int, one string, two string")
    digests = df.select("id", paragraph_digests(F.col("one")).alias("one"), paragraph_digests(F.col("two")).alias("two"))
    for r in digests.select("id", likeness(F.col("one"), F.col("two")).alias("near"), (fingerprint(F.col("one")) == fingerprint(F.col("two"))).alias("same")).collect():
        a, b = parts(rows[r.id][1]), parts(rows[r.id][2])
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-12
        assert r.same == (a == b)


def test_subtracted_tables_give_the_difference(spark):
    row = spark.range(1).select(paragraph_digests(F.lit("a\nb\nc\nd")).alias("one"), paragraph_digests(F.lit("a\nx\nc\nd")).alias("two"))
    less = F.zip_with(cells(F.col("one")), cells(F.col("two")), lambda a, b: a.bitwiseXOR(b))
    got = row.select(F.sort_array(peeled(less)), F.sort_array(F.array_union(F.array_except("one", "two"), F.array_except("two", "one")))).first()
    assert got[0] == got[1] and len(got[0]) == 2
