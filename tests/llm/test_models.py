import math
import random
import zlib
from collections import Counter

from gridline.llm.language_model import scored_text
from gridline.llm.toxicity import learn_toxicity, passages, scored_toxicity, without_toxic


def best_by_hand(scores):
    return max(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))


def test_best_passage_equals_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        gains = [rng.choice([0, 0, 0, rng.uniform(0.5, 6)]) for _ in range(rng.randint(1, 25))]
        at = [k for k, g in enumerate(gains) if g]
        found = passages(at, [gains[k] for k in at])
        if at:
            assert abs(found[0][0] - best_by_hand([g or -1.0 for g in gains])) < 1e-9
            spans = sorted((a, b) for _, a, b in found)
            assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_toxic_words_are_learned(spark):
    rng = random.Random(7)
    # Made-up words; "grok" and "blarg" stand for abuse.
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(5, 60))]
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grok", "blarg"])
        rows.append((i, " ".join(words), i % 5 == 0))
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(900, None, 1), (901, "", 1), (None, "grok", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows if i < 700], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in scored_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == bad for i, _, bad in rows if i >= 700)
    assert got[900] == got[901] and got[None] >= 0.5
    assert without_toxic(docs, model).count() == 900 - 180 + 2
    assert scored_toxicity(docs, learn_toxicity(docs, labels.limit(0))).count() == 903


def test_language_model_beats_word_frequency(spark):
    rng = random.Random(9)
    kinds = [[f"{c}{k}" for k in range(60)] for c in "abcd"]
    rows = [(i, " ".join(rng.choices(kinds[i % 4], k=rng.randint(3, 80)))) for i in range(800)] + [(800, None), (801, "new words"), (802, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    train = docs.where("crc32(cast(cast(doc_id as string) as binary)) % 10 != 0")
    counts = Counter(w for i, t in rows if not held(i) for w in [*(t or "").split(), None])
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in scored_text(docs, train, frequent=50, rounds=8).collect()}
    for i, text in rows:
        words = [*(text or "").split(), None]
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert abs(got[i].base_score - want) < 1e-6 and got[i].n_tokens == len(words) and got[i].n_known == sum(counts[w] > 0 for w in words)
    unseen = [got[i] for i, _ in rows if held(i)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)
    assert scored_text(docs.limit(0), train).count() == 0
    assert scored_text(docs.limit(3), train.limit(0)).count() == 3
