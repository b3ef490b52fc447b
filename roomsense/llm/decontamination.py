"""Find benchmark items inside documents, whole or lightly edited.

Every item is cut into overlapping windows of a size that suits it, and every position of every
document gives a window of each such size. A window's SimHash is the bitwise majority of its word
hashes. Two hashes within ``RADIUS`` bits agree in one of ``RADIUS + 1`` blocks, so looking up each
block finds all pairs within that distance. The passage around a hit is then compared with the
item by its weighted five-word shingles.

The benchmark is the small side: it is read in blocks of ``ITEMS_PER_BLOCK`` items, each sent to the
tasks that read the documents. Documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.words import Words, shingles, slices, words

SHINGLE = 5
RADIUS = 3
ITEMS_PER_BLOCK = 10_000
WINDOWS = (1, 2, 4, 8, 16)


def _window(n: int) -> int:
    """Window size for an item of ``n`` words.

    A passage with a shingle similarity of 0.8 has at most one changed word in 45 away from its
    ends, so some run of unchanged words always holds a whole window at every half window's step.
    """
    return max(w for w in WINDOWS if w <= max(n / 2, 1))


def simhashes(hashes: np.ndarray) -> dict[int, np.ndarray]:
    """SimHash of every run of 1, 2, 4, ... words, as four 16-bit blocks each.

    How many of a run's words have each of the 64 bits is counted for all bits at once: the first
    array of ``counts`` holds the lowest binary digits of the counts, and so on. Two neighbouring
    runs add up to one of twice the size. A bit is set if more than half of the words have it.
    """
    counts, out = [hashes], {1: hashes}
    for size in WINDOWS[:-1]:
        if len(counts[0]) <= size:
            break
        carry, digits = np.uint64(0), []
        for digit in counts:
            one, two = digit[:-size], digit[size:]
            differ = one ^ two
            digits.append(differ ^ carry)
            carry = (one & two) | (differ & carry)
        counts = [*digits, carry]
        out[2 * size] = counts[-1] | (counts[-2] & reduce(np.bitwise_or, counts[:-2], np.uint64(0)))
    none = np.zeros(0, dtype=np.uint64)
    return {size: np.ascontiguousarray(out.get(size, none)).view(np.uint16).reshape(-1, 4) for size in WINDOWS}


@dataclass
class _Index:
    """Fingerprints of item windows of one size."""

    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    sorted_by: list[np.ndarray] = field(default_factory=list)
    known: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        for b in range(RADIUS + 1):
            self.sorted_by.append(np.argsort(self.prints[:, b], kind="stable"))
            self.known.append(np.bincount(self.prints[:, b], minlength=1 << 16) > 0)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a position and an item window within ``RADIUS`` bits."""
        found = [np.zeros((2, 0), dtype=np.int64)]
        for b in range(RADIUS + 1):
            at = np.flatnonzero(self.known[b][prints[:, b]])
            order = self.sorted_by[b]
            values = self.prints[order, b]
            low, high = (np.searchsorted(values, prints[at, b], side) for side in ("left", "right"))
            count = high - low
            own = order[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]
            at = np.repeat(at, count)
            close = np.bitwise_count(prints[at] ^ self.prints[own]).sum(axis=1) <= RADIUS
            found.append(np.stack([at[close], own[close]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


class ItemIndex:
    """Words, shingles and window fingerprints of a block of benchmark items."""

    def __init__(self, texts: list[str | None]) -> None:
        found = words(pa.array(texts, pa.string()))
        runs, first = shingles(found, SHINGLE)
        self.sizes = np.diff(found.first)
        self.shingles = [Counter(runs[first[i] : first[i + 1]].tolist()) for i in range(len(texts))]
        by_size: dict[int, list[tuple[np.ndarray, int, int]]] = {}
        for i in np.flatnonzero(self.sizes):
            size = _window(int(self.sizes[i]))
            prints = simhashes(found.of(i))[size]
            offsets = sorted({*range(0, len(prints), max(1, size // 2)), len(prints) - 1})
            by_size.setdefault(size, []).extend((prints[o], int(i), o) for o in offsets)
        self.windows = {s: _Index(np.stack([p for p, _, _ in w]), np.array([i for _, i, _ in w]), np.array([o for _, _, o in w])) for s, w in by_size.items()}

    def search(self, column: pa.Array, least: float) -> Iterator[dict[int, tuple[float, int]]]:
        """For every text, its items with their best similarity and the number of the first word there."""
        found = words(column)
        prints = simhashes(found.hashes)
        out: list[dict[int, tuple[float, int]]] = [{} for _ in column]
        for size, index in self.windows.items():
            at, own = index.near(prints[size])
            text = np.searchsorted(found.first, at, side="right") - 1
            item = index.item[own]
            last = found.first[text + 1]
            inside = at + size <= last
            start = np.clip(at - index.offset[own], found.first[text], np.maximum(last - self.sizes[item], found.first[text]))
            places = np.unique(np.stack([text, item, start])[:, inside], axis=1)
            for t, i, s in places.T.tolist():
                n, begin = int(self.sizes[i]), s - int(found.first[t])
                passage = found.hashes[s : min(s + n, int(found.first[t + 1]))]
                there = Counter(shingles(Words(passage, np.array([0, len(passage)])), SHINGLE)[0].tolist())
                alike = (there & self.shingles[i]).total() / (there | self.shingles[i]).total()
                if alike >= least and alike > out[t].get(i, (0.0, 0))[0]:
                    out[t][i] = (alike, begin)
        yield from out


def _blocks(benchmark: DataFrame, text: str, item: str) -> Iterator[tuple[ItemIndex, list]]:
    rows = benchmark.select(item, text).toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_BLOCK)):
        yield ItemIndex([r[1] for r in block]), [r[0] for r in block]


def _hits(text: Column, index: ItemIndex, least: float) -> Column:
    kind = pa.struct([("place", pa.int32()), ("similarity", pa.float64()), ("first_word", pa.int64())])

    def run(column: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text")
        found = [hits for part in parts for hits in index.search(part.column("text"), least)]
        rows = [[{"place": i, "similarity": s, "first_word": w} for i, (s, w) in sorted(hits.items())] for hits in found]
        return pa.array(rows, pa.list_(kind))

    return F.arrow_udf(run, "array<struct<place:int,similarity:double,first_word:long>>")(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", least: float = 0.8) -> DataFrame:
    """``key, item, similarity, first_word`` for every document that holds a benchmark item.

    ``similarity`` is the weighted Jaccard similarity (by number of occurrences) of the five-word
    shingles of the item and of the best passage of its length; ``first_word`` is where that passage
    begins. An item with fewer words counts as one shingle. Null or empty texts and items match
    nothing; repeated rows are reported each. Other columns are ignored.
    """
    kind = benchmark.schema[item].dataType
    empty = docs.limit(0).select(key, F.lit(None).cast(kind).alias(item), F.lit(0.0).alias("similarity"), F.lit(0).cast("long").alias("first_word"))
    found = []
    for index, ids in _blocks(benchmark, text, item):
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"place int, `{item}` {kind.simpleString()}")
        hits = docs.select(key, F.explode(_hits(F.col(text), index, least)).alias("hit")).select(key, "hit.*")
        found.append(hits.join(F.broadcast(names), "place").select(empty.columns))
    return reduce(DataFrame.unionAll, found, empty)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    for index, _ in _blocks(benchmark, "text", item):
        docs = docs.where(F.size(_hits(F.col(text), index, least)) == 0)
    return docs
