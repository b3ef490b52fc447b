"""Near-duplicate texts: groups of documents linked by a Jaccard similarity of their word shingles.

Each text becomes a set of shingle hashes, and texts with equal sets one node. A parity sketch
sends every shingle to one bit and keeps whether each bit was hit an odd number of times, so two
sketches differ in at most as many bits as the sets differ in shingles. Within a band of set sizes
that difference is at most ``d`` for linked texts; cut into ``d + 1`` blocks, their sketches
therefore agree in a whole block, and nodes that share no block need no comparison.

Nodes that share a block are compared by a short sketch first and by their whole sets last
(``set_links``). Where both sets have fewer than ``SKETCH_BITS`` shingles, the short sketch never
rules a link out. A larger set would fill it, so there it covers a sample of the shingles, and the
limit leaves so much room that a link is lost with a probability below 1e-12.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm.set_links import ENTRIES_PER_SHARD, PACKED_KEYS, linked_groups, node_number, pack_keys, shingle_sets, without_ids
from roomsense.llm.words import mix, slices
from roomsense.session import checkpoint_root, shuffle_partitions

BAND_RATIO = 1.4
SKETCH_BITS = 512
SAMPLE_ROOM = 8

_BANDS = np.unique(np.ceil(BAND_RATIO ** np.arange(80)).astype(np.int64))


def _level(n: np.ndarray) -> np.ndarray:
    """How many times a set of ``n`` shingles is halved for its sketch."""
    return np.maximum(np.frexp(n / SKETCH_BITS)[1], 0)


def parity_sketch(found: np.ndarray) -> bytes:
    """Which of ``SKETCH_BITS`` bits a sample of a set hits an odd number of times, and the same for half of that sample."""
    level, out = int(_level(len(found))), []
    for halvings in (level, level + 1):
        chosen = found[(found >> np.uint64(10)) & np.uint64((1 << halvings) - 1) == 0]
        hits = np.bincount((chosen % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
        out.append(np.packbits((hits & 1).astype(np.uint8)).tobytes())
    return b"".join(out)


def may_link(n: np.ndarray, sketch: np.ndarray, other_n: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes and sketches (rows of bytes) may have a similarity of ``percent``; one set may meet many."""
    alike = np.minimum(n, other_n) * 100 >= np.maximum(n, other_n) * percent
    level, other_level = _level(n), _level(other_n)
    halves, others = (x.view(np.uint64).reshape(-1, 2, SKETCH_BITS // 64) for x in (sketch, other))
    # Sets on neighbouring levels have one sample in common.
    own = np.where((level < other_level)[:, None], halves[:, 1], halves[:, 0])
    theirs = np.where((other_level < level)[:, None], others[:, 1], others[:, 0])
    differ = np.bitwise_count(own ^ theirs).sum(axis=1, dtype=np.int64)
    common = np.maximum(level, other_level)
    most = (100 - percent) * (n + other_n) / (100 + percent) / 2.0**common
    room = np.where(common > 0, SAMPLE_ROOM * (np.sqrt(most) + 1), 1e-6)
    return alike & ((differ <= most + room) | (np.abs(level - other_level) > 1))


def block_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parity-sketch blocks of a shingle set, for its size band and, near the edge, the one below.

    Two sets with a similarity of ``percent`` or more have a key in common. A block has 2**64 bits,
    so only the XOR of the bits' numbers is kept. Blocks with few shingles are shared by chance:
    with ``2 * spare`` more blocks than needed, each set may leave out its ``spare`` emptiest ones.
    """
    own = int(np.searchsorted(_BANDS, len(found), side="right")) - 1
    keys = []
    for band in range(own, max(own - 2, -1), -1):
        largest = int(_BANDS[band + 1]) - 1
        if band < own and len(found) * percent > 100 * largest:
            break
        needed = (100 - percent) * (largest + largest * 100 // percent) // (100 + percent) + 1
        spare = needed // 10
        block = ((found >> np.uint64(32)) % np.uint64(needed + 2 * spare)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        count = np.bincount(block, minlength=needed + 2 * spare)
        values = np.zeros(len(count), dtype=np.uint64)
        filled = np.flatnonzero(count)
        values[filled] = np.bitwise_xor.reduceat(mix(found[order]), (np.cumsum(count) - count)[filled])
        chosen = np.argsort(-count, kind="stable")[: needed + spare]
        keys.append(mix(values[chosen] + mix(chosen.astype(np.uint64) + np.uint64(band << 40))))
    return np.concatenate(keys)


def _describe(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """``doc_id, node, n_shingles, sketch`` of every row."""

    def run(batches):
        for batch in slices(batches, text):
            nodes, counts, sketches = [], [], []
            for found in shingle_sets(batch.column(text), size):
                nodes.append(node_number(found) if len(found) else None)
                counts.append(len(found))
                sketches.append(parity_sketch(found))
            columns = [batch.column(key), pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n_shingles", "sketch"])

    schema = f"doc_id {docs.schema[key].dataType.simpleString()}, node long, n_shingles long, sketch binary"
    return docs.select(key, text).mapInArrow(run, schema)


def _packed_blocks(docs: DataFrame, text: str, size: int, percent: int, shards: int) -> DataFrame:
    """The block keys of every text's node."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for part in slices(iter([batch]), text):
                for found in shingle_sets(part.column(text), size):
                    if len(found) and (node := node_number(found)) not in seen:
                        seen.add(node)
                        keys.append(block_keys(found, percent))
                        nodes.append(np.full(len(keys[-1]), node))
            yield pack_keys(np.concatenate(keys), np.concatenate(nodes), shards)
            seen.clear()

    return docs.select(text).mapInArrow(run, PACKED_KEYS)


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id`` of every row.

    Texts link when their sets of ``size``-word shingles share at least ``percent`` per cent of
    their union; ``component_id`` is the smallest key reachable by links. A text with fewer words
    has its whole sequence as one shingle. A text without words (or null) has no shingle and links
    with nothing. Keys are integers; a row with a null key gets the component of the rows with its
    set of shingles, or null. Other columns are ignored. No rows in, no rows out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    described = _describe(docs, text, key, size).checkpoint()
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    shards = max(shuffle_partitions(spark), int(total // ENTRIES_PER_SHARD))

    packed = _packed_blocks(docs, text, size, percent, shards)
    return linked_groups(described, packed, partial(may_link, percent=percent), docs, text, key, size, percent)


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest key of every group; rows without a key stay."""
    groups = near_duplicate_groups(docs, text, key, size, percent)
    return without_ids(docs, key, groups.where(f"component_id < `{key}`").select(key).checkpoint())
