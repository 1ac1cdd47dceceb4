"""Token files against the tokenizer library, and their index against a dictionary."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from harvestry.llm import token_files
from harvestry.llm.token_files import CopyNumbers, ShardIndex

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(JSON)


@cache
def encoder() -> token_files.StoredIds:
    with open(JSON, "rb") as f:
        return token_files.StoredIds(f.read(), 2)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-2 ** 63, 2 ** 63 - 1) | st.integers(0, 20), max_size=300), st.integers(1, 50))
def test_index_finds_every_document_and_no_other(keys, batch):
    keys = np.array(sorted(keys), np.int64)
    numbers = CopyNumbers()
    copies = np.concatenate([numbers.of(keys[i:i + batch]) for i in range(0, len(keys), batch)] or [keys])
    assert copies.tolist() == [int((keys[:i] == k).sum()) for i, k in enumerate(keys)]
    sizes = np.arange(len(keys)) % 7
    index = ShardIndex.load(ShardIndex.build(keys, copies, sizes).dump())
    assert sorted(index.table.numbers(token_files.hashed(keys, copies, index.seed))) == list(range(len(keys)))
    starts, found = index.find(keys, copies)
    assert starts.tolist() == (np.cumsum(sizes) - sizes).tolist() and found.tolist() == sizes.tolist()
    starts, _ = index.find(keys, copies + 1000)
    assert (starts == -1).all()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "the", "\n", " ", " ", "  ", "é", "\x1c", "\xa0", "中文", "՘", "😀", "1", "'s", "!",
                                 "<|endoftext|>"]), max_size=12))
def test_words_encode_as_in_the_whole_text(parts):
    text = "".join(parts)
    expected = library().encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder().encode(text), "<u2").tolist() == expected


def test_files_hold_what_the_library_gives(spark, docs, rows, tmp_path):
    again = [(7, "second text of seven"), (None, "no id"), (None, None), (-5, "x" * 200)]
    more = spark.createDataFrame(again, "doc_id long, text string")
    everything = docs.unionByName(more, allowMissingColumns=True).repartition(4)
    manifest = token_files.write_token_files(everything, JSON, f"{tmp_path}/ids", end_id=2)
    least = -2 ** 63
    expected, stored = [], []
    for i, text in sorted([*rows, *again], key=lambda r: (r[0] if r[0] is not None else least, r[1] is not None, (r[1] or "").encode())):
        ids = library().encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, len(stored), np.array(ids, "<u4").tobytes()))
        stored += ids
    files = [f"{tmp_path}/ids/{r.name}.ids" for r in manifest.orderBy("shard").collect()]
    assert np.concatenate([np.fromfile(f, "<u2") for f in files]).tolist() == stored
    order = lambda rows: sorted(rows, key=lambda r: r[1])
    found = token_files.read_token_ids(everything, f"{tmp_path}/ids").collect()
    assert order((r.doc_id, r.start, bytes(r.ids)) for r in found) == expected
    few = spark.createDataFrame([(3,), (20,), (10 ** 9,), (-9,), (3,)], "doc_id long")
    got = {(r.doc_id, r.start, r.ids and bytes(r.ids)) for r in token_files.read_token_ids(few, f"{tmp_path}/ids").collect()}
    by_id = {e[0]: e for e in expected}
    assert got == {by_id[3], by_id[20], (10 ** 9, None, None), (-9, None, None), (3, None, None)}


def test_no_documents(spark, docs, tmp_path):
    folder = f"{tmp_path}/none"
    assert token_files.write_token_files(docs.limit(0), JSON, folder).count() == 0
    assert [tuple(r) for r in token_files.read_token_ids(docs.where("doc_id = 1"), folder).collect()] == [(1, None, None)]
