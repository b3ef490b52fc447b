import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roomsense.llm.token_store import PerfectHash, Shard, batch_encoder, read_token_store, tokenizer_json, write_shard, write_token_store

ODD = [
    "",
    " \t\n\x0b\f\r ",
    "Plain words, it's HERE; they'll go.",
    "á ́b é  x y　z \x1c\x1d\x85 tab\there",
    "<|endoftext|> in<|startoftext|>side < |endoftext| >",
    "ΌΣΟΣ ΣΑΣ İstanbul ŞIK ﬁne 가각 각 123 4５٣ ½ 😀👩‍👩‍👧",
    "x" * 3_000,
    "repeated words " * 20_000,
    "'s 't it 's don' t ...!!! a.b.c --- \\n",
]


def test_words_encode_like_whole_texts():
    definition = tokenizer_json()
    whole = Tokenizer.from_str(definition)
    ids, counts = batch_encoder(definition)(pa.array([*ODD, None])[1:])
    expected = [whole.encode(t, add_special_tokens=False).ids for t in [*ODD[1:], ""]]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_perfect_hash_has_a_slot_for_every_key():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000, dtype=np.uint64)
    for some in (keys[:0], keys[:1], np.unique(keys)):
        assert sorted(PerfectHash.build(some).slots(some).tolist()) == list(range(len(some)))


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr("roomsense.llm.token_store.SHARD_IDS", 200)
    rows = [(i * 37 % 1009 - 100, ODD[i % len(ODD)] or None, "x") for i in range(60)] + [(None, "no key", "y"), (5_000, "twice", "y"), (5_000, "twice", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(4)
    folder, manifest = write_token_store(docs, tokenizer_json(), end_id=2)
    whole = Tokenizer.from_str(tokenizer_json())
    expected, start = [], 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = [tuple(r) for r in read_token_store(folder, manifest).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected
    assert manifest.count() > 1
    found = 0
    for row in manifest.collect():
        shard = Shard(folder, row.file)
        for key, _, size, checksum in expected:
            ids = shard.get(key) if key is not None else None
            if ids is not None:
                found += 1
                assert (len(ids), zlib.crc32(ids.astype("<u4").tobytes())) == (size, checksum)
        assert shard.get(123_456_789) is None
    assert found >= 61
    assert os.path.isdir(folder.removeprefix("file:"))


def test_documents_are_read_through_the_index(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string").coalesce(1)
    folder, manifest = write_token_store(docs, tokenizer_json(), end_id=2)
    shard = Shard(folder, manifest.first().file)
    assert shard.indexed_rows().tolist() == list(range(len(shard.keys)))
    # A wrong slot, made up for the test.
    shard.rows = np.roll(shard.rows, 1)
    with pytest.raises(ValueError, match="index lacks"):
        shard.indexed_rows()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_store(*write_token_store(docs, tokenizer_json(), end_id=2)).collect() == []


def test_large_ids_are_stored_whole(tmp_path):
    for ids in ([1, 65_535], [1, 70_000]):
        write_shard(str(tmp_path), "shard", pa.array([5]), [np.array(ids)], wide=False)
        assert list(Shard(str(tmp_path), "shard").get(5)) == ids
