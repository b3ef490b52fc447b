"""Token ids of a corpus in binary shard files, with constant-time access by document key.

A shard file holds the raw little-endian ids of consecutive documents (two bytes each where the
vocabulary allows it), then a table of its documents (key, first id, number of ids), then a minimal
perfect hash index over the keys. The index gives each key a slot of its own; the slot names the
document's row and keeps a fingerprint of the key, which tells absent keys apart. The file ends with
the positions of these parts. Shards follow each other in ascending key order, and a small manifest
table lists them.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.words import mix, slices
from roomsense.session import new_work_dir, shuffle_partitions

SHARD_IDS = 1 << 24
BATCH_BYTES = 1 << 23
REMEMBERED = 1_000_000
MANIFEST = "partition int, number int, file string, documents long, ids long"


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, read where the job starts so that tasks need no such file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def batch_encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encode texts with a tokenizer that never joins text across white space.

    Each distinct word is encoded once and remembered, also for later tasks of the same process.
    Returns all ids and the number of ids of each text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    numbers: dict[str, int] = {}
    starts, table = array("q", [0]), array("I")

    def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal starts, table
        split = pc.ascii_split_whitespace(column.fill_null(""))
        parts = split.flatten().dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(numbers) > REMEMBERED:
            numbers.clear()
            starts, table = array("q", [0]), array("I")
        fresh = [w for w in distinct if w not in numbers]
        for word, found in zip(fresh, tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
            numbers[word] = len(numbers)
            table.extend(found.ids)
            starts.append(len(table))
        bounds = np.array(starts)
        word = np.fromiter(map(numbers.__getitem__, distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        count = np.diff(bounds)[word]
        ends = np.cumsum(count)
        ids = np.array(table, dtype=np.uint32)[np.arange(count.sum()) + np.repeat(bounds[word] - (ends - count), count)]
        texts = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return ids, np.diff(texts)

    return encode


@dataclass
class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    On each level the keys left over choose a bit; those alone on theirs keep it, the others go on
    to the next level. A key's slot is the number of set bits before its own.
    """

    sizes: np.ndarray
    bits: np.ndarray
    ones: np.ndarray

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], [np.zeros(0, dtype=bool)]
        while len(keys):
            sizes.append(-(-2 * len(keys) // 64) * 64)
            at = cls._bit(keys, len(sizes) - 1, sizes[-1])
            levels.append(np.bincount(at, minlength=sizes[-1]) == 1)
            keys = keys[~levels[-1][at]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(bits), dtype=np.uint32) - np.bitwise_count(bits)
        return cls(np.array(sizes, dtype=np.int64), bits, ones.astype(np.uint32))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; any slot or -1 for keys that were not indexed."""
        out, start, left = np.full(len(keys), -1, dtype=np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = start + self._bit(keys[left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[here]] = (self.ones[at >> 6] + below)[here]
            left, start = left[~here], start + size
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_shard(folder: str, name: str, keys: pa.Array, ids: list[np.ndarray], wide: bool) -> None:
    """Write one shard; it appears under its name only when complete. Null keys are stored but not indexed.

    Ids take two bytes, or four if ``wide`` is set or an id needs them.
    """
    sizes, flat = np.array([len(x) for x in ids], dtype=np.int64), np.concatenate(ids)
    values = keys.fill_null(0).to_numpy().view(np.uint64)
    distinct, row = np.unique(values[keys.is_valid().to_numpy(False)], return_index=True)
    row = np.flatnonzero(keys.is_valid().to_numpy(False))[row].astype(np.uint32)
    index = PerfectHash.build(distinct)
    slot = index.slots(distinct)
    rows, prints = np.zeros(len(slot), np.uint32), np.zeros(len(slot), np.uint32)
    rows[slot], prints[slot] = row, _fingerprints(distinct)
    parts = {
        "ids": flat.astype("<u4" if wide or flat.max(initial=0) > 0xFFFF else "<u2"),
        "keys": values.astype("<u8"),
        "valid": keys.is_valid().to_numpy(False),
        "starts": (np.cumsum(sizes) - sizes).astype("<u8"),
        "sizes": sizes.astype("<u8"),
        "levels": index.sizes,
        "bits": index.bits,
        "ones": index.ones,
        "rows": rows,
        "prints": prints,
    }
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    places, at = {}, 0
    with system.open_output_stream(f"{path}/{name}.open") as out:
        for part, array in parts.items():
            places[part] = (at, len(array), array.dtype.str)
            out.write(array.tobytes())
            at += array.nbytes
        footer = json.dumps(places).encode()
        out.write(footer + len(footer).to_bytes(8, "little"))
    system.move(f"{path}/{name}.open", f"{path}/{name}")


class Shard:
    """One shard file, opened for access by key or row; ids are read from the file only when asked for."""

    def __init__(self, folder: str, name: str) -> None:
        system, path = _open(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        end = self.file.size()
        length = int.from_bytes(self.file.read_at(8, end - 8), "little")
        self.places = json.loads(self.file.read_at(length, end - 8 - length))
        self.keys, self.valid, self.starts, self.sizes = map(self._part, ("keys", "valid", "starts", "sizes"))
        self.index = PerfectHash(*map(self._part, ("levels", "bits", "ones")))
        self.rows, self.prints = self._part("rows"), self._part("prints")

    def _part(self, name: str, start: int = 0, count: int | None = None) -> np.ndarray:
        at, length, kind = self.places[name]
        width = np.dtype(kind).itemsize
        data = self.file.read_at((length if count is None else count) * width, at + start * width)
        return np.frombuffer(data, dtype=kind)

    def row(self, i: int) -> np.ndarray:
        return self._part("ids", int(self.starts[i]), int(self.sizes[i]))

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key, or None: one look at the index and one read of the file."""
        row = int(self.find(np.array([key], dtype=np.int64).view(np.uint64))[0])
        return None if row < 0 else self.row(row)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row that the index gives for every key, or -1 where it has none."""
        slot, out = self.index.slots(keys), np.full(len(keys), -1, dtype=np.int64)
        met = np.flatnonzero(slot >= 0)
        met = met[self.prints[slot[met]] == _fingerprints(keys[met])]
        row = self.rows[slot[met]]
        same = self.keys[row] == keys[met]
        out[met[same]] = row[same]
        return out

    def indexed_rows(self) -> np.ndarray:
        """The row of every document in order, looked up by its key; null and repeated keys have their own place."""
        rows = np.arange(len(self.keys))
        single = np.flatnonzero(self.valid)
        _, first, count = np.unique(self.keys[single], return_index=True, return_counts=True)
        single = single[first[count == 1]]
        rows[single] = self.find(self.keys[single])
        if (rows < 0).any():
            raise ValueError(f"the index lacks {(rows < 0).sum()} of the shard's {len(rows)} keys")
        return rows


def write_token_store(docs: DataFrame, definition: str, end_id: int, folder: str | None = None, text: str = "text", key: str = "doc_id", wide: bool = False) -> tuple[str, DataFrame]:
    """Encode every whole text, add ``end_id``, and write the shards in ascending key order.

    Returns the folder and its manifest: ``partition, number, file, documents, ids`` in shard order.
    Keys are integers; null keys come first. Null texts count as empty and hold just ``end_id``.
    ``wide`` stores four bytes an id, for vocabularies above 65,536. A task that is run again writes
    new files, and only those of the attempt that succeeded are in the manifest.
    """
    folder = folder or new_work_dir(docs.sparkSession, "token-store")

    def run(batches):
        encode, number = batch_encoder(definition), 0
        keys, ids, held = [], [], 0

        def flush() -> pa.RecordBatch:
            partition = TaskContext.get().partitionId()
            name = f"{partition:06d}-{number:06d}-{uuid.uuid4().hex}.ids"
            write_shard(folder, name, pa.concat_arrays(keys), ids, wide)
            return pa.RecordBatch.from_pylist(
                [{"partition": partition, "number": number, "file": name, "documents": len(ids), "ids": held}],
                pa.schema([("partition", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]),
            )

        for batch in slices(batches, text, BATCH_BYTES):
            found, counts = encode(batch.column(text))
            ends = np.cumsum(counts)
            keys.append(batch.column(key).cast(pa.int64()))
            ids += [np.append(found[a:b], np.uint32(end_id)) for a, b in zip(ends - counts, ends)]
            held += len(found) + len(counts)
            if held >= SHARD_IDS:
                yield flush()
                keys, ids, held, number = [], [], 0, number + 1
        if ids:
            yield flush()

    ordered = docs.select(key, text).repartitionByRange(shuffle_partitions(docs.sparkSession), key).sortWithinPartitions(key)
    return folder, ordered.mapInArrow(run, MANIFEST).checkpoint()


def read_token_store(folder: str, manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every stored document, read from the shard files by key.

    ``start`` counts the ids of all documents before it in the whole store; the checksum is that of
    the ids as little-endian unsigned 32-bit integers. A key that a shard's index lacks is an error.
    """
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def run(batches):
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                shard = Shard(folder, name)
                rows = shard.indexed_rows()
                sums = [zlib.crc32(shard.row(i).astype("<u4").tobytes()) for i in rows]
                columns = [
                    pa.array(shard.keys.view(np.int64), mask=~shard.valid),
                    pa.array(shard.starts[rows].astype(np.int64) + start),
                    pa.array(shard.sizes[rows].astype(np.int64)),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids_crc32"])

    spread = shards.select("file", "before").repartition(shuffle_partitions(manifest.sparkSession), "file")
    return spread.mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)
