"""The similarity self-join against a comparison of all pairs."""

import itertools
import random
import re

import pytest

from spanscope.llm.jaccard_join import jaccard_components


def shingles(text, words):
    found = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    size = min(words, len(found))
    return {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()


def compare_all(rows, words, percent):
    sets = [(i, shingles(text, words)) for i, text in rows]
    least = {i: i for i, _ in rows}

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((top(i), top(j)))
            least[high] = low
    return sorted((i, len(s), top(i)) for i, s in sets)


def corpus(seed):
    """Families of near copies with few to many edits, exact copies, common lines and odd texts."""
    rnd = random.Random(seed)
    vocabulary = ["w%d" % k for k in range(400)]
    texts = [None, "", " \n\t", "one", "One", "one two", "one two three", " ", "long " * 30_000]
    common = " ".join(rnd.choices(vocabulary, k=30))
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice([9, 11, 40, 150, 300]))
        for _ in range(25):
            words = list(base)
            for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, 5])):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            texts.append(" ".join(words) + rnd.choice(["", "", "\n" + common]))
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words, percent, group", [(3, 90, 2_000_000), (3, 90, 6_000), (5, 80, 6_000)])
def test_components_equal_those_of_all_pairs(spark, words, percent, group):
    rows = corpus(percent + group)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_components(docs, words, percent, group)
    assert sorted(map(tuple, found.collect())) == compare_all(rows, words, percent)


def test_repeated_rows_clashing_columns_and_missing_ids(spark):
    rows = [(7, "a b c d", "x", 1), (7, "a b c d", "x", 1), (9, "A b  c d", None, 2), (None, "a b c d", "y", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, digest int")
    found = jaccard_components(docs, 3, 90)
    assert sorted(map(tuple, found.collect())) == [(7, 2, 7), (7, 2, 7), (9, 2, 7)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = jaccard_components(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert found.count() == 0
