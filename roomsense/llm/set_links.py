"""Groups of texts linked by the similarity of their shingle sets, found from keys that linked sets share.

A method for near copies says which keys a set has and when two sketches rule a link out; this
module does the rest. Texts with equal sets are one node.

1. Nodes with a common key form a bucket. Within each bucket, sketches tell which pairs may be
   linked; nodes that such pairs connect form a cluster.
2. The texts of a cluster come together, and their whole sets are compared.

A task names only as many pairs as it needs to connect its nodes, so their number grows with the
nodes, however large a group of near copies is. Large buckets and clusters are cut into blocks, and
blocks are compared two by two, so no link is lost and no task has to hold them all. Of the texts,
only those to compare are shuffled: a filter of fixed size finds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.components import connected_components
from roomsense.llm.words import mix, shingles, slices, words
from roomsense.session import checkpoint_root

ENTRIES_PER_SHARD = 3_000_000
ROW_MEMBERS = 1 << 16
BLOCK_NODES = 1024
BLOCK_SHINGLES = 1_000_000
FILTER_BITS = 1 << 26

# Which sets, by size and sketch, may be linked with others: arrays of equal length, or one set and many.
Allows = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def node_number(found: np.ndarray) -> int:
    """A 64-bit identity of a shingle set."""
    return int(mix(mix(found).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of the distinct shingles of every text."""
    hashes, first = shingles(words(column), size)
    for i in range(len(first) - 1):
        yield np.unique(hashes[first[i] : first[i + 1]])


def pack_keys(keys: np.ndarray, nodes: np.ndarray, shards: int) -> pa.RecordBatch:
    """``shard, keys, nodes``: the keys of many nodes as packed arrays, one row per shard."""
    shard = (keys >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    shard, keys, nodes = shard[order], keys[order].astype(np.uint32), nodes[order]
    at = np.flatnonzero(np.diff(shard, prepend=np.uint64(shards)))
    ends = np.append(at[1:], len(shard))
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()) for x in (keys, nodes)]
    return pa.RecordBatch.from_arrays([pa.array(shard[at].astype(np.int64)), *packed], ["shard", "keys", "nodes"])


PACKED_KEYS = "shard long, keys binary, nodes binary"


def _buckets(packed: DataFrame) -> DataFrame:
    """``bucket, size, members`` for every distinct set of nodes with a common key; a long list takes several rows."""

    def meet(table: pa.Table) -> pa.Table:
        key = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
        node = np.frombuffer(b"".join(table.column("nodes").to_pylist()), np.int64)
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node = key[fresh], node[fresh]
        at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(at, len(key)))
        name = mix(np.add.reduceat(mix(node.view(np.uint64)), at)).view(np.int64)
        shared = np.flatnonzero(count > 1)
        shared = shared[np.unique(name[shared], return_index=True)[1]]
        rows = [(name[i], count[i], node[a : min(a + ROW_MEMBERS, at[i] + count[i])]) for i in shared for a in range(at[i], at[i] + count[i], ROW_MEMBERS)]
        types = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["bucket", "size", "members"])

    found = packed.groupBy("shard").applyInArrow(meet, "bucket long, size long, members array<long>")
    return found.withColumn("starts", F.col("members")[0]).dropDuplicates(["bucket", "starts"]).drop("starts")


def _may_hold(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every id of the one column of ``ids`` and false for most others.

    It sends one bitmap of a fixed size to the tasks. With very many ids more others pass.
    """
    spark, places = ids.sparkSession, np.uint64(FILTER_BITS - 1)
    place = F.xxhash64(F.col(ids.columns[0]).cast("long")).bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = ids.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    shared = spark.sparkContext.broadcast(bitmap.view(np.uint64))

    def run(hashes: pa.Array) -> pa.Array:
        at = hashes.to_numpy(zero_copy_only=False).view(np.uint64) & places
        return pa.array((shared.value[at >> np.uint64(6)] >> (at % np.uint64(64)) & np.uint64(1)).astype(bool))

    test = F.arrow_udf(run, "boolean")
    return lambda key: test(F.xxhash64(key.cast("long")))


def without_ids(docs: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is none of the one column of ``ids``; only rows that may be among them are shuffled."""
    may_hold = _may_hold(ids)(F.col(key))
    stay = docs.where(~may_hold | F.col(key).isNull())
    unsure = docs.where(may_hold & F.col(key).isNotNull())
    return stay.unionByName(unsure.join(ids.toDF(key).distinct(), key, "left_anti").select(docs.columns))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``column`` so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column(column).to_numpy()
        cut = int(np.searchsorted(group, group[-1]))
        if cut or (held and held[-1].column(column)[-1].as_py() != group[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _spanning(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that connect ``size`` things like all pairs do; ``near(x, others)`` tells which others are paired with x."""
    pairs, alone = [], np.arange(size)
    while len(alone) > 1:
        todo, alone = [alone[0]], alone[1:]
        while todo and len(alone):
            x = todo.pop()
            paired = near(x, alone)
            pairs += [(x, y) for y in alone[paired]]
            todo += list(alone[paired])
            alone = alone[~paired]
    return pairs


def _pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.sort(np.array(pairs, np.int64).reshape(-1, 2), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _bounds(group: np.ndarray) -> list[tuple[int, int]]:
    at = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    return list(zip(at, np.append(at[1:], len(group))))


def _possible_links(buckets: DataFrame, nodes: DataFrame, allows: Allows) -> DataFrame:
    """Pairs ``a, b`` that connect the nodes of every bucket as far as their sketches allow links."""

    def run(batches):
        for table in whole_groups(batches, "group"):
            group, node, n = (table.column(c).to_numpy() for c in ("group", "node", "n_shingles"))
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(node), -1)
            bounds = np.array(_bounds(group))
            two = bounds[bounds[:, 1] - bounds[:, 0] == 2, 0]
            two = two[allows(n[two], sketch[two], n[two + 1], sketch[two + 1])]
            pairs = list(zip(node[two], node[two + 1]))
            for a, b in bounds[bounds[:, 1] - bounds[:, 0] > 2]:
                size, sketches, own = n[a:b], sketch[a:b], node[a:b]
                found = _spanning(b - a, lambda x, others: allows(size[x : x + 1], sketches[x : x + 1], size[others], sketches[others]))
                pairs += [(own[x], own[y]) for x, y in found]
            yield _pair_batch(pairs)

    entries = buckets.select("bucket", _blocks(F.col("size") / BLOCK_NODES).alias("blocks"), F.explode("members").alias("node"))
    split = _block_pairs(entries.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")), "bucket")
    known = split.select("group", "node").join(nodes.select("node", "n_shingles", "sketch"), "node")
    return known.repartition("group").sortWithinPartitions("group", "node").mapInArrow(run, "a long, b long").distinct()


def _blocks(full: Column) -> Column:
    """Into how many blocks to cut what would fill ``full`` of them; two blocks are compared at once."""
    return F.when(full <= 2, F.lit(1)).otherwise(F.ceil(full))


def _block_pairs(entries: DataFrame, key: str) -> DataFrame:
    """Every row once for each two blocks of its key that hold it; ``group`` names the two."""
    others = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = others.where("blocks = 1 or block <> other")
    return others.withColumn("group", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))


def _links(groups: DataFrame, docs: DataFrame, text: str, key: str, size: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that connect the nodes of every group as all their links do.

    ``groups`` has ``group, node, id``; the text of a node is that of the row with the key ``id``.
    """

    def compare(node: np.ndarray, column: pa.Array) -> list[tuple[int, int]]:
        sets = {}
        at = 0
        for part in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text"):
            for found in shingle_sets(part.column("text"), size):
                if node_number(found) == node[at]:  # else another text with the same key
                    sets[node[at]] = found
                at += 1
        names, n = list(sets), np.array([len(s) for s in sets.values()])
        if len(names) < 2:
            return []
        _, shingle, count = np.unique(np.concatenate(list(sets.values())), return_inverse=True, return_counts=True)
        holder = np.repeat(np.arange(len(names)), n)[np.argsort(shingle, kind="stable")]
        start, first = np.cumsum(count) - count, np.cumsum(n) - n

        def near(x: int, others: np.ndarray) -> np.ndarray:
            own = shingle[first[x] : first[x] + n[x]]
            many = count[own]
            places = np.repeat(start[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            shared = np.bincount(holder[places], minlength=len(names))[others]
            return shared * 100 >= (n[x] + n[others] - shared) * percent

        return [(names[x], names[y]) for x, y in _spanning(len(names), near)]

    def run(batches):
        for table in whole_groups(batches, "group"):
            node, texts = table.column("node").to_numpy(), table.column("text").combine_chunks()
            pairs = []
            for a, b in _bounds(table.column("group").to_numpy()):
                pairs += compare(node[a:b], texts.slice(a, b - a))
            yield _pair_batch(pairs)

    groups = groups.select("group", "node", "id").checkpoint()
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = texts.where(F.col("id").isNotNull() & _may_hold(groups.select("id"))(F.col("id"))).join(groups, "id")
    together = found.repartition("group").sortWithinPartitions("group", "node")
    return together.select("group", "node", "text").mapInArrow(run, "a long, b long").distinct().checkpoint()


def linked_groups(
    described: DataFrame, packed: DataFrame, allows: Allows, docs: DataFrame, text: str, key: str, size: int, percent: int
) -> DataFrame:
    """``key, n_shingles, component_id`` of every row of ``described``.

    ``described`` has ``doc_id, node, n_shingles, sketch`` of every text and must be stored;
    ``packed`` has the keys of the nodes as ``pack_keys`` gives them.
    """
    checkpoint_root(docs.sparkSession)
    nodes = described.where("n_shingles > 0 and doc_id is not null").groupBy("node")
    nodes = nodes.agg(F.min(F.col("doc_id").cast("long")).alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    clusters = connected_components(_possible_links(_buckets(packed), nodes, allows))
    members = clusters.join(nodes.select("node", F.col("rep").alias("id"), "n_shingles"), "node")
    cluster = Window.partitionBy("component")
    full = F.greatest(F.count("*").over(cluster) / BLOCK_NODES, F.sum("n_shingles").over(cluster) / BLOCK_SHINGLES)
    members = members.withColumn("blocks", _blocks(full)).checkpoint()

    # All blocks of a cluster are first compared with one of them, which connects most near copies.
    hub = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    links = _links(_block_pairs(hub, "component").where("blocks = 1 or least(block, other) = 0"), docs, text, key, size, percent)
    found = connected_components(links).checkpoint()
    large = members.where("blocks > 1")
    if large.take(1):
        # Then blocks of nodes that are not connected yet are compared with all others.
        parts = large.join(found.withColumnRenamed("component", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
        place = F.row_number().over(cluster.orderBy("part", "node")) - 1
        rest = parts.withColumn("block", F.floor(place * F.col("blocks") / F.count("*").over(cluster)))
        group = Window.partitionBy("group")
        rest = _block_pairs(rest, "component").withColumns({"low": F.min("part").over(group), "high": F.max("part").over(group)})
        found = connected_components(links.unionAll(_links(rest.where("low < high"), docs, text, key, size, percent))).checkpoint()

    named = nodes.select("node", "rep").join(found, "node", "left").withColumn("part", F.coalesce("component", "node"))
    least = named.groupBy("part").agg(F.min("rep").alias("component_id"))
    named = named.join(least, "part").select("node", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return described.join(named, "node", "left").select(F.col("doc_id").alias(key), "n_shingles", own.alias("component_id"))
