"""Fingerprints of small texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from spanscope.llm.spot_signatures import compare_versions, members, search, signatures


def compared(spark, rows):
    texts = spark.createDataFrame(list(enumerate(rows)), "doc_id long, row struct<text: string, edited_text: string, next_text: string>")
    return {r.doc_id: r for r in compare_versions(texts.select("doc_id", "row.*")).collect()}


def test_likeness_follows_shared_chains(spark):
    story = "At a rally to kick off a weeklong campaign for the south, the senator was met by a crowd of angry farmers and their children."
    found = compared(
        spark,
        [
            (story, story.upper().replace(" ", " - "), "Nothing at all of the above was said here, in the end."),
            (story, story.replace("farmers", "miners"), story),
            (None, "", None),
            ("", "word", "x"),
            ("... !!", "", ""),
            ("solo", "solo", "duo"),
            ("the house " * 30_000, "the house", "a garden"),
        ],
    )
    assert found[0].near_edited > 0.9 and found[0].near_next == 0 and found[0].n_chars == len(story)
    assert 0.5 < found[1].near_edited < 1 and found[1].near_next == 1
    assert found[0].fingerprint == found[1].fingerprint
    assert found[2].near_edited == found[4].near_edited == found[5].near_edited == 1
    assert found[3].near_edited == 0 and found[5].near_next == 0
    assert found[2].fingerprint == "" and found[5].fingerprint != ""


def versions(count):
    """Texts of different lengths, each with copies and more and more changed versions."""
    rnd = random.Random(7)
    words = [f"w{k}" for k in range(400)] + ["the", "of", "and"] * 60
    texts = [None, "", "...", "solo", "solo", "the of and"]
    for _ in range(count):
        text = rnd.choices(words, k=rnd.choice([3, 10, 40, 150, 600]))
        texts += [" ".join(text)] * 2
        for _ in range(5):
            text[rnd.randrange(len(text))] = rnd.choice(words)
            texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_search_finds_what_comparing_all_pairs_finds(spark, percent):
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(versions(40))], "doc_id long, text string, set_id string")
    queries = docs.where("doc_id % 3 = 0")
    found = search(docs, queries, percent).collect()
    sets = {r.set_id: set(r.signatures) for r in members(docs).join(docs.select("doc_id", signatures(F.col("text")).alias("signatures")), "doc_id").collect()}
    assert sets.pop(None) == set()
    asked = {r.set_id for r in members(queries).collect()} - {None}
    expected = {(a, b) for a in asked for b in sets if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    assert {(r.query_set, r.set_id) for r in found} == expected and len(found) == len(expected) > len(asked)
    assert all(r.likeness == len(sets[r.query_set] & sets[r.set_id]) / len(sets[r.query_set] | sets[r.set_id]) for r in found)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the house of cards")], "doc_id long, text string")
    assert search(docs.limit(0), docs).count() == search(docs, docs.limit(0)).count() == 0
    assert compare_versions(docs.limit(0).select("doc_id", "text", F.col("text").alias("edited_text"), F.col("text").alias("next_text"))).count() == 0
