"""Comparison of sources against plain counting."""

import random
import re
from collections import Counter, defaultdict

from tarmac.llm.divergence import divergence


def plain(docs, least, top):
    counts, holding, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in docs:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    for lang in holding:
        words = [t for t, n in holding[lang].items() if n >= least]
        own = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            n = sum(count[t] for t in words)
            return {t: 1 + 10**9 * (count[t] + 5) // (n + 5 * len(words)) for t in words}
        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for source in own:
            pairs = [(-sum(abs(p[source][t] - p[s][t]) for t in words), s.encode()) for s in own if s != source]
            terms = [(q[t] - p[source][t], t.encode()) for t in words if own[source][t] and p[source][t] > q[t]]
            for part, rows, limit in (("pair", pairs, None), ("term", terms, top)):
                out |= {(lang, source, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(sorted(rows)[:limit], 1)}
    return out


def test_equals_plain_counting(spark):
    """Made-up words, some of them only in one source; odd characters, missing values and clashing names."""
    rng = random.Random(11)
    words = ["The", "élan", "ÉLAN", "a1b", "don't", *("w" + "abcdefghij"[i % 10] * (1 + i // 10) for i in range(80))]
    docs = []
    for i in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", "ß", None, ""])
        own = words[:30 + 9 * len(source or "")]
        docs.append((lang, source, " ".join(rng.choices(own, k=rng.randint(0, 60)))))
    docs += [("fr", "s1", None), ("fr", "s2", "too few"), ("it", None, "")] + [docs[0]] * 5
    frame = spark.createDataFrame([(*d, 0) for d in docs], "lang string, source string, text string, value int").repartition(5)
    got = [tuple(r) for r in divergence(frame, least_documents=9, top=7).collect()]
    want = plain(docs, 9, 7)
    assert len(got) == len(want) and set(got) == want
    assert ("fr", "s1", "pair", "s2", 0, 1) in want


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
