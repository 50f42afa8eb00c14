"""Passage removal against a word-by-word model on texts made up for the tests."""

import functools
import random
import re

import pyarrow as pa
import pytest

from spanscope.llm.passages import remove_repeated_passages
from spanscope.llm.words import Texts, word_hashes


@functools.cache
def chosen(word):
    return word_hashes(Texts(pa.array([word])))[1][0] % 8 == 0


def words(text):
    """(start, normal form, starts a line, a part, a part chosen by hash) of each word."""
    found, end = [], 0
    for match in re.finditer(r"[^ \t-\r]+", text):
        word = match[0]
        line = not found or "\n" in text[end : match.start()]
        part = line or text[end - 1] in ".!?:;" or word[0].isupper()
        found.append((match.start(), re.sub("[A-Z]", lambda m: m[0].lower(), word), line, part, not found or chosen(word)))
        end = match.end()
    return found


def units(text, kind):
    """Lists of word numbers, and the words themselves, for lines (2) or parts (3, 4)."""
    found = []
    for k, word in enumerate(words(text)):
        if word[kind]:
            found.append([])
        found[-1].append(k)
    own = words(text)
    return [(numbers, (kind, *(own[k][1] for k in numbers))) for numbers in found]


KINDS = (2, 3, 4)


def expected(rows, least):
    first = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        for kind in KINDS:
            for _, unit in units(text or "", kind):
                first.setdefault(unit, doc)
    result = []
    for doc, text in rows:
        own, seen, lines, repeated = words(text or ""), set(), set(), set()
        for kind in KINDS:
            for numbers, unit in units(text or "", kind):
                if unit in seen or first[unit] < doc:
                    repeated.update(numbers)
                    lines.update(numbers if kind == 2 else [])
                seen.add(unit)
        gone, run = set(lines), []
        for k in range(len(own) + 1):
            if k in repeated:
                run.append(k)
            else:
                if sum(len(own[n][1]) for n in run) >= least:
                    gone.update(run)
                run = []
        starts, spans = [w[0] for w in own] + [len(text or "")], []
        for k in sorted(gone):
            if k - 1 in gone:
                spans[-1] = (spans[-1][0], starts[k + 1])
            else:
                spans.append((starts[k], starts[k + 1]))
        kept = text
        for a, b in reversed(spans):
            kept = kept[:a] + kept[b:]
        result.append((doc, kept, spans))
    return sorted(result, key=lambda r: r[0])


def found(docs, least=80):
    return sorted(((r.doc_id, r.text, [tuple(s) for s in r.removed]) for r in remove_repeated_passages(docs, least).collect()), key=lambda r: r[0])


def test_equals_model_on_texts_that_share_passages(spark):
    rnd = random.Random(5)
    vocabulary = ["w%d" % k for k in range(300)] + ["été", "Über", "the.", "end!", "Zeit"]
    text = lambda n: "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", " ", "\n", "  ", ". "]) for _ in range(n))
    shared = ["Passage " + text(60) for _ in range(4)]
    rows = [(k, text(rnd.randrange(80)) + "".join(rnd.choice(shared) + text(rnd.randrange(20)) for _ in range(rnd.randrange(3)))) for k in range(60)]
    rows += [(60, None), (61, ""), (62, " \n "), (63, rows[3][1]), (64, "Long. " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs) == expected(rows, 80)


def test_passage_pasted_into_a_line_is_cut_and_the_rest_stays(spark):
    passage = "Copied " + " ".join("word%d" % k for k in range(55)) + "."
    rows = [(1, f"own start {passage} own end"), (2, f"something else\nbefore {passage} and after"), (3, "clean text of its own")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, removed string")
    assert [r[1] for r in found(docs)] == [rows[0][1], "something else\nbefore and after", rows[2][1]]


@pytest.mark.parametrize("letters, space", [("etaoinsr", " "), ("оеаинтср", " "), ("天地人日月山水火木金土大小中", "")])
def test_passage_without_capitals_or_stops_is_cut_inside_a_line(spark, letters, space):
    rnd = random.Random(7)
    text = lambda count: space.join("".join(rnd.choices(letters, k=6)) for _ in range(count))
    passage, around = text(80), [text(12) for _ in range(4)]
    rows = [(k, space.join([around[2 * k], passage, around[2 * k + 1]])) for k in range(2)]
    first, second = found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert first[1] == rows[0][1]
    assert second[1].startswith(around[2]) and second[1].endswith(around[3])
    assert len(second[1]) < len(rows[1][1]) - len(passage) / 2


def test_short_repeated_lines_go_and_short_repeated_parts_stay(spark):
    rows = [(1, "All rights reserved.\n今天天气很好。\nfirst"), (2, "second\nall rights  reserved.\n今天天气很好。"), (3, "Third. All rights reserved. End\nx\nx\ny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r[1] for r in found(docs)] == [rows[0][1], "second\n", "Third. All rights reserved. End\nx\ny"]


def test_missing_ids_and_other_columns(spark):
    passage = " ".join("word%d" % k for k in range(30))
    docs = spark.createDataFrame([(None, passage, 1.5), (4, passage, None)], "doc_id long, text string, first double")
    result = remove_repeated_passages(docs)
    assert result.columns == ["doc_id", "text", "first", "removed"]
    assert sorted(r.text for r in result.collect()) == [passage, passage]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
