"""Near-duplicate documents found with SetSketch registers.

Every shingle of a text draws exponentially distributed values for ``REGISTERS`` registers, each a
function of the shingle alone. A register keeps the smallest value of all shingles, on a scale of
powers of ``BASE``, so the registers of a union are the larger ones of both sketches. Similar sets
agree in many registers.

Registers are banded: two texts whose registers agree in one band of ``BAND`` are candidates. With
a similarity of 0.85 a pair shares none of the 42 bands with a probability of 2e-9. From the numbers of equal, larger
and smaller registers and the sizes of both sets follows the likelihood of every similarity.
Candidates that it leaves a chance are compared by their whole sets (``set_links``).

The values of a shingle come in ascending order, each for a random register, and stop where all
registers of the text are likely filled. So a text costs about as many draws as it has
registers, whatever its length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomsense.llm.set_links import ENTRIES_PER_SHARD, PACKED_KEYS, linked_groups, node_number, pack_keys, shingle_sets, without_ids
from roomsense.llm.words import mix, slices
from roomsense.session import checkpoint_root, shuffle_partitions

REGISTERS = 256
BASE = 1.02
BAND = 6
# Draws per register, beyond the expected number that fills all registers.
SPARE_DRAWS = 7.0
# Register 0 stands for values above RATE times the mean of one shingle, which practically never occur.
RATE = 20.0
DRAWS_AT_ONCE = 1 << 21
# A pair is dropped unseen if the likelihood of a link is exp(-20) of the greatest, or less.
LEAST_LIKELIHOOD = 20.0

_STEP = np.uint64(0x9E3779B97F4A7C15)


def set_registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of many sets of 64-bit hashes, one row per set; an empty set has zeros."""
    sizes = np.array([len(s) for s in sets], np.int64)
    reach = (math.log(REGISTERS) + SPARE_DRAWS) * REGISTERS / np.maximum(sizes, 1)
    least = np.repeat(np.where(sizes > 0, reach, np.inf), REGISTERS)
    owner, state = np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.uint64)])
    clock, step, width = np.zeros(len(state)), 0, 1
    while len(state):
        draws = mix(state[:, None] + np.arange(step + 1, step + width + 1, dtype=np.uint64) * _STEP)
        gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        clocks = clock[:, None] + np.cumsum(gaps, axis=1)
        hit = clocks < reach[owner][:, None]
        register = owner[:, None] * REGISTERS + (draws % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(least, register[hit], clocks[hit])
        on = hit[:, -1]
        owner, state, clock = owner[on], state[on], clocks[on, -1]
        step, width = step + width, max(1, min(2 * width, DRAWS_AT_ONCE // max(1, len(state))))
    values = np.floor(1 - np.log(least / (REGISTERS * RATE)) / math.log(BASE))
    return np.maximum(values, 0).astype(np.int16).reshape(len(sets), REGISTERS)


def merge_registers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One row of keys per row of registers, one for every whole band."""
    bands = REGISTERS // BAND
    parts = registers[:, : bands * BAND].reshape(len(registers), bands, BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, parts.shape[:2])
    for k in range(BAND):
        keys = mix(keys + parts[:, :, k])
    return keys


def similarity_likelihood(n: np.ndarray, registers: np.ndarray, other_n: np.ndarray, other: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Log-likelihood of every given similarity (columns) for pairs of sets (rows) with their sizes and registers."""
    more, less = ((registers > other).sum(axis=1), (registers < other).sum(axis=1))
    share = (n / (n + other_n))[:, None]
    similar = np.minimum(similarity[None, :], np.minimum(share / (1 - share), (1 - share) / share))

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log(1 - np.maximum(x, 0) * (BASE - 1) / BASE) / math.log(BASE), 1e-12)

    above, below = chance(share - (1 - share) * similar), chance(1 - share - share * similar)
    equal = np.maximum(1 - above - below, 1e-12)
    same = registers.shape[1] - more - less
    return more[:, None] * np.log(above) + less[:, None] * np.log(below) + same[:, None] * np.log(equal)


def _describe(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """``doc_id, node, n_shingles, sketch`` of every row; the sketch holds the registers as 16-bit integers."""

    def run(batches):
        for batch in slices(batches, text):
            sets = list(shingle_sets(batch.column(text), size))
            nodes = [node_number(found) if len(found) else None for found in sets]
            sketches = [row.tobytes() for row in set_registers(sets)]
            columns = [pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], ["doc_id", "node", "n_shingles", "sketch"])

    schema = f"doc_id {docs.schema[key].dataType.simpleString()}, node long, n_shingles long, sketch binary"
    return docs.select(key, text).mapInArrow(run, schema)


def sketch_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 85) -> DataFrame:
    """``key, n_shingles, component_id`` of every row.

    Texts link when their sets of ``size``-word shingles share at least ``percent`` per cent of
    their union; ``component_id`` is the smallest key reachable by links. A text with fewer words
    has its whole sequence as one shingle. A text without words (or null) has no shingle and links
    with nothing. Keys are integers; a row with a null key gets the component of the rows with its
    set of shingles, or null. Other columns are ignored. No rows in, no rows out. A ``percent``
    below 80 needs narrower bands.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    described = _describe(docs, text, key, size).checkpoint()
    shards = max(shuffle_partitions(spark), described.count() * (REGISTERS // BAND) // ENTRIES_PER_SHARD)
    grid = np.append(np.arange(0, 1, 0.05), percent / 100)

    def allows(n: np.ndarray, sketch: np.ndarray, other_n: np.ndarray, other: np.ndarray) -> np.ndarray:
        alike = np.minimum(n, other_n) * 100 >= np.maximum(n, other_n) * percent
        at = np.flatnonzero(alike)
        one, two = ((x[at] if len(x) == len(alike) else x for x in pair) for pair in ((n, sketch.view(np.int16)), (other_n, other.view(np.int16))))
        likelihood = similarity_likelihood(*one, *two, grid)
        linked = likelihood[:, grid >= percent / 100].max(axis=1, initial=-np.inf)
        alike[at] = linked >= likelihood.max(axis=1, initial=-np.inf) - LEAST_LIKELIHOOD
        return alike

    def keys(batches):
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.int16).reshape(-1, REGISTERS)
            found = band_keys(registers)
            yield pack_keys(found.ravel(), np.repeat(batch.column("node").to_numpy(), found.shape[1]), shards)

    packed = described.where("node is not null").select("node", "sketch").mapInArrow(keys, PACKED_KEYS)
    return linked_groups(described, packed, allows, docs, text, key, size, percent)


def drop_sketch_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` with the smallest key of every group; rows without a key stay."""
    groups = sketch_duplicate_groups(docs, text, key, size, percent)
    return without_ids(docs, key, groups.where(f"component_id < `{key}`").select(key).checkpoint())
