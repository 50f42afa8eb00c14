"""Benchmark items that occur in documents, exactly or with a few edits.

An item cut into one piece more than the edits allowed has at least one piece
without an edit in every such occurrence. One pass over a text finds all exact
pieces of all items; around each hit, Myers' bit-parallel edit distance
decides. Case and the kind of white space don't count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Items held by every task at once; more are searched for in further passes.
ITEMS_PER_PASS = 20_000


def simplified(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def allowed_edits(length: int, percent: int) -> int:
    return length * percent // 100


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 parts of nearly equal length, with their places in the item."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]


def nearest(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where the first such part ends.

    Bit i of the vectors says whether the edit distance grows or falls from
    row i to row i + 1 of the comparison table's current column.
    """
    places = defaultdict(int)
    for k, character in enumerate(item):
        places[character] |= 1 << k
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, edits = full, 0, len(item)
    best, end = edits, 0
    for position, character in enumerate(text, 1):
        same = places.get(character, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up = falls | ~(level | rises) & full
        down = rises & level
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        rises = down | ~(level | up) & full
        falls = up & level
        if edits < best:
            best, end = edits, position
    return best, end


class ItemSearch:
    """All pieces of a set of items in one automaton."""

    def __init__(self, items: list[tuple[object, str]], percent: int):
        from ahocorasick import Automaton

        self.items = [(name, text, allowed_edits(len(text), percent)) for name, text in items]
        owners = defaultdict(list)
        for number, (_, text, edits) in enumerate(self.items):
            for place, piece in pieces(text, edits):
                owners[piece].append((number, place + len(piece)))
        self.automaton = Automaton()
        for piece, found in owners.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def __call__(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """Item, edits, start and end in the simplified text of each occurrence; those of one item don't overlap."""
        begins = defaultdict(set)
        for last, owners in self.automaton.iter(text):
            for number, place in owners:
                begins[number].add(last + 1 - place)
        for number, guesses in begins.items():
            name, item, edits = self.items[number]
            done = 0
            for guess in sorted(guesses):
                low, high = max(done, guess - edits), min(len(text), guess + len(item) + edits)
                if high - low < len(item) - edits:
                    continue
                found, end = nearest(item, text[low:high])
                if found <= edits:
                    _, back = nearest(item[::-1], text[low : low + end][::-1])
                    yield name, found, low + end - back, low + end
                    done = low + end


def _original_span(text: str, simple: str, start: int, end: int) -> tuple[int, int]:
    """Where the words of a span of the simplified text lie in the text itself."""
    first, last = simple.count(" ", 0, start), simple.count(" ", 0, max(start, end - 1))
    spans = [m.span() for _, m in zip(range(last + 1), re.finditer(r"\S+", text))]
    return (spans[first][0], spans[last][1]) if last < len(spans) else (0, len(text))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 5, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Every occurrence of a benchmark item in a document, within an edit budget.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. An occurrence may differ from its item by one edit (a character
    put in, left out or replaced) per 100 / ``edit_percent`` characters.
    Returns ``doc_id``, ``item_id``, ``edits``, and ``start`` and ``end`` of
    the words concerned, in characters. Null or blank texts and items occur
    nowhere. Items are held in memory ``items_per_pass`` at a time, each time
    with one pass over the documents, so neither table has to fit anywhere.
    """
    spark = docs.sparkSession
    kind = dict(benchmark.dtypes)["item_id"]
    schema = spark.createDataFrame([], f"doc_id long, item_id {kind}, edits int, start int, end int").schema
    arrow_schema = to_arrow_schema(schema)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")

    def one_pass(items: list[tuple[object, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = ItemSearch(shared.value, edit_percent)
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                    text = text.as_py()
                    simple = simplified(text)
                    for item, edits, start, end in find(simple):
                        start, end = _original_span(text, simple, start, end)
                        rows.append({"doc_id": doc.as_py(), "item_id": item, "edits": edits, "start": start, "end": end})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

        return docs.mapInArrow(search, schema)

    passes, items = [], []
    for row in benchmark.where("text is not null").select("item_id", F.col("text").cast("string").alias("text")).distinct().toLocalIterator():
        if text := simplified(row.text):
            items.append((row.item_id, text))
        if len(items) == items_per_pass:
            passes.append(one_pass(items))
            items = []
    if items:
        passes.append(one_pass(items))
    return reduce(DataFrame.unionByName, passes) if passes else spark.createDataFrame([], schema)
