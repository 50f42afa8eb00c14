"""Encoding by pieces, token files and packing, against the tokenizers library on whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spanscope.llm.packing import Capacity, best_fit, pack_documents
from spanscope.llm.token_files import pack, read_token_files, unpack, write_token_files
from spanscope.llm.tokens import PieceEncoder
from spanscope.llm.words import Texts

# Texts made up for the tests, with white space, signs and letters at which pieces may or may not be cut.
ODD = [
    "", None, " ", "a\xa0 b", "x\xa0  y", "don't  stop.now , ok", "foo\n\nBar", "foo\nBar\n", "É. é, ñ.x", "×, ÷.", "é x.́y",
    "<|endoftext|> a<|endoftext|>", "  lead", "trail  ", "tab\t\tx\ty", "3.5, 4,5", "it's, he'll.", "I\r\nYou", "日本 語。 。", "🙂 🙂.",
    "ΟΔΥΣΣΕΥΣ x", "İstanbul, İ.", "word " * 250_000, "word " * 5000,
]


def definition(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_texts(name, texts):
    tokenizer = Tokenizer.from_file(definition(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_have_the_ids_of_whole_texts(name):
    rnd = random.Random(3)
    texts = ODD + ["".join(rnd.choices("aZé.,'\n  \t7×-\xa0", k=40)) for _ in range(3000)]
    with open(definition(name), encoding="utf-8") as source:
        coder = PieceEncoder(source.read())
    ids, ranges = coder.encode(Texts(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(ranges, ranges[1:])] == whole_texts(name, texts)


def test_variable_length_coding_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1] + list(range(300)))
    for count in (0, 1, 3, len(values)):
        control, data = pack(values[:count])
        found, used = unpack(np.frombuffer(control, np.uint8), count, np.frombuffer(data + b"rest", np.uint8))
        assert found.tolist() == values[:count].tolist() and used == len(data)


def test_token_files_round_trip_in_document_order(spark, tmp_path):
    rows = [(7 * k % 101, text, "x") for k, text in enumerate(ODD)] + [(None, "left out", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    manifest = write_token_files(docs, definition("byte_bpe_50k.json"), str(tmp_path / "tokens"), file_tokens=2_000)
    found = sorted((r.doc_id, r.start, r.ids) for r in read_token_files(manifest, str(tmp_path / "tokens")).collect())
    expected, start = [], 0
    for (doc, _, _), ids in sorted(zip(rows[:-1], whole_texts("byte_bpe_50k.json", ODD)), key=lambda x: x[0][0]):
        expected.append((doc, start, np.array(ids + [0], dtype="<u4").tobytes()))
        start += len(ids) + 1
    assert found == expected
    assert manifest.count() > 1 and not [f for f in os.listdir(tmp_path / "tokens") if f.endswith(".tmp")]


def test_token_files_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = write_token_files(docs, definition("byte_bpe_50k.json"), str(tmp_path / "tokens"))
    assert read_token_files(manifest, str(tmp_path / "tokens")).count() == 0


@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, documents=3), Capacity(100, attention=10_000, documents=9, rule="dot"), Capacity(100, attention=10_000, weights=(1, 1, 1))])
def test_best_fit_respects_every_capacity(capacity):
    rnd = np.random.default_rng(1)
    lengths = rnd.integers(1, 101, 3000)
    sequence, offset = best_fit(lengths, capacity)
    tokens = np.bincount(sequence, lengths)
    assert tokens.max() <= 100
    assert np.bincount(sequence).max() <= (capacity.documents or 100)
    assert np.bincount(sequence, lengths.astype(float) ** 2).max() <= (capacity.attention or 10_000) + 1e-6
    for name in np.unique(sequence)[:200]:
        own = np.flatnonzero(sequence == name)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
    if not capacity.documents and not capacity.attention:
        assert len(tokens) <= 1.03 * lengths.sum() / 100


def test_packed_pieces_hold_all_tokens(spark):
    rows = list(enumerate(ODD))
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), definition("word_bpe_49k.json"), Capacity(64), with_ids=True, group_pieces=50)
    found = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.get(r.doc_id, b"")) // 4 and zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    assert found == {k: np.array(ids + [0], dtype="<u4").tobytes() for k, ids in enumerate(whole_texts("word_bpe_49k.json", ODD))}


def test_documents_without_an_id_keep_their_tokens(spark):
    rows = [(None, "first text"), (None, "first text"), (None, None), (5, "second"), (5, "third")]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), definition("word_bpe_49k.json"), with_ids=True).collect()
    assert len(packed) == 5 and all(zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
    assert sorted(r.offset for r in packed)[-1] == sum(r.length for r in packed) - max(packed, key=lambda r: r.offset).length
