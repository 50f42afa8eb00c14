"""Source comparison against a plain count of all words in all sources. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from spanscope.llm import divergence


def plain_audit(rows, min_documents, top):
    counts, documents, sources = defaultdict(Counter), Counter(), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        counts[lang, source].update(words)
        documents.update((lang, w) for w in set(words))
        sources[lang].add(source)
    out = set()
    for lang, own in sources.items():
        terms = [w for (k, w), n in documents.items() if k == lang and n >= min_documents]

        def shares(found):
            total = sum(found[w] for w in terms) + 2 * len(terms)
            return {w: 1 + 10**9 * (found[w] + 2) // total for w in terms}

        p = {source: shares(counts[lang, source]) for source in own}
        q = shares(sum((counts[lang, source] for source in own), Counter()))
        for a in own:
            pairs = [(b, sum((p[a][w] - p[b][w]) ** 2 // (p[a][w] + p[b][w]) for w in terms)) for b in own - {a}]
            telling = [(w, (p[a][w] - q[w]) ** 2 // (p[a][w] + q[w])) for w in terms if counts[lang, a][w] and p[a][w] > q[w]]
            for part, found, most in (("pair", pairs, None), ("term", telling, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, a, part, item, value, k + 1) for k, (item, value) in enumerate(found[:most])}
    return out


def texts(seed, count):
    rnd = random.Random(seed)
    words = ["the", "The", "ÉTÉ", "été", "x", "naïve", "don't", "w3c", "zebra", "🙂", "ab_cd", "ß"]
    rows = []
    for _ in range(count):
        source = rnd.choice(["s1", "s1", "s1", "s2", "S2", "é", None])
        weights = [len(word) if source == "s1" else 1 for word in words]
        rows.append((rnd.choice([" ", "\n", "-"]).join(rnd.choices(words, weights, k=rnd.randint(0, 30))), rnd.choice(["en", "fr", None]), source))
    return rows + [(None, "en", "silent"), ("", "de", "alone"), ("!? 12", "xx", "a"), ("!? 12", "xx", "b"), ("the " * 20_000, "en", "s2")]


@pytest.mark.parametrize("block", [divergence.BLOCK_POSTINGS, 40])
def test_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(divergence, "SLICE_BYTES", 300)
    rows = texts(1, 250)
    docs = spark.createDataFrame([(*r, 1, "v") for r in rows + rows[:20]], "text string, lang string, source string, count long, value string").repartition(5)
    found = divergence.audit_sources(docs, min_documents=10, top=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_audit(rows + rows[:20], 10, 4))


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_are_exact_beyond_floating_point():
    assert divergence.share(123_456_789_012, 987_654_321_098) == 1 + 10**9 * 123_456_789_012 // 987_654_321_098
