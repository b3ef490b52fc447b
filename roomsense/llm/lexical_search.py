"""Ranked search for the documents that share the rarest terms with a text.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. The score of
a document sums, over the terms of the query with repeats, the term's weight times a factor that
grows with the term's occurrences ``tf`` and shrinks with the document's normaliser ``m``, which
follows its length. All of it is whole numbers, so scores don't depend on the order of summing.

The index groups documents by equal normaliser. A stratum (or, if it is large, each part of it) has
one row per term and ``tf`` with the documents: they all have the same factor, so it is computed
once per row. For a query, the highest factors of a stratum give a bound on its scores. A task
visits strata in the order of their bounds and leaves out those that can't reach the best documents
it has found. Each task names its best documents for every query; the best of all stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.set_links import whole_groups
from roomsense.llm.words import NO_TERM, slices, text_bytes, word_bounds, words

PART_DOCS = 1024
PART_TERMS = 1_000_000
QUERIES_PER_PASS = 2000
BLOCK_QUERIES = 128
BLOCK_TERMS = 8192
MATRIX_CELLS = 1 << 23


def _term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of every text and their occurrences, the first of each text, and all texts' numbers of terms."""
    found = words(column, NO_TERM)
    n = np.diff(found.first)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((found.hashes, owner))
    owner, terms = owner[order], found.hashes[order]
    at = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])])) if len(terms) else order
    counts = np.diff(np.append(at, len(terms)))
    return terms[at].view(np.int64), counts, np.searchsorted(owner[at], np.arange(len(n) + 1)), n


def _lengths(docs: DataFrame, text: str) -> DataFrame:
    """``n, docs``: how many documents have ``n`` terms, without those that have none."""

    def run(batches):
        for batch in slices(batches, text):
            first = word_bounds(*text_bytes(batch.column(text)), NO_TERM)[2]
            n, count = np.unique(np.diff(first), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(n[n > 0]), pa.array(count[n > 0])], ["n", "docs"])

    return docs.select(text).mapInArrow(run, "n long, docs long").groupBy("n").agg(F.sum("docs").alias("docs"))


def build_index(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id") -> None:
    """Write the index of all documents below ``path``.

    Keys are integers. Rows with a null key, a null text or no term are left out. A repeated row is
    found once, but counts in the numbers of documents and terms.
    """
    docs = docs.where(F.col(key).isNotNull())
    lengths = _lengths(docs, text).checkpoint()
    total = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum(F.col("n") * F.col("docs")), F.lit(0)).alias("terms"))
    total.write.parquet(f"{path}/total")
    n_docs, n_terms = total.first()

    def vectors(batches):
        for batch in slices(batches, text):
            terms, counts, first, n = _term_counts(batch.column(text))
            m = 75 + 25 * n * n_docs // max(n_terms, 1)
            lists = [pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()) for x in (terms, counts.astype(np.int32))]
            found = pa.RecordBatch.from_arrays([batch.column(key).cast(pa.int64()), pa.array(m), *lists], ["doc", "m", "terms", "counts"])
            yield found.filter(pa.array(n > 0))

    def invert(table: pa.Table) -> pa.Table:
        doc, at = np.unique(table.column("doc").to_numpy(), return_index=True)
        terms, counts = (table.column(c).take(pa.array(at)).to_pylist() for c in ("terms", "counts"))
        owner = np.repeat(doc, [len(c) // 4 for c in counts])
        term, tf = np.frombuffer(b"".join(terms), np.int64), np.frombuffer(b"".join(counts), np.int32)
        order = np.lexsort((owner, -tf, term))
        owner, term, tf = owner[order], term[order], tf[order]
        at = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])]))
        ends = np.append(at, len(term))
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(owner))
        same = [pa.array(np.full(len(at), table.column(c)[0].as_py())) for c in ("m", "part")]
        return pa.table([*same, pa.array(term[at]), pa.array(tf[at].astype(np.int64)), pa.array(np.diff(ends)), lists], ["m", "part", "term", "tf", "n_docs", "docs"])

    # At most sqrt(50 * documents) normalisers can occur, as each needs longer documents than the one before.
    m = (F.lit(75) + F.expr(f"25 * n * {n_docs} div {max(n_terms, 1)}")).alias("m")
    sizes = lengths.groupBy(m).agg(F.sum("docs").alias("docs"), F.sum(F.col("n") * F.col("docs")).alias("terms"))
    sizes = sizes.select("m", F.ceil(F.greatest(F.col("docs") / PART_DOCS, F.col("terms") / PART_TERMS)).alias("parts"))
    found = docs.select(key, text).mapInArrow(vectors, "doc long, m long, terms binary, counts binary").join(F.broadcast(sizes), "m")
    found = found.withColumn("part", F.pmod(F.xxhash64("doc"), "parts")).drop("parts")
    schema = "m long, part long, term long, tf long, n_docs long, docs array<long>"
    found.groupBy("m", "part").applyInArrow(invert, schema).write.parquet(f"{path}/postings")


class _Queries:
    """The terms of a block of queries as a matrix, and the best documents found for each of them."""

    def __init__(self, number: np.ndarray, query: np.ndarray, term: np.ndarray, repeats: np.ndarray, limit: int) -> None:
        self.number = number
        self.terms, column = np.unique(term, return_inverse=True)
        self.repeats = np.zeros((len(number), len(self.terms)))
        self.repeats[query, column] = repeats
        self.scores = np.zeros((len(number), limit))
        self.docs = np.full((len(number), limit), np.iinfo(np.int64).max)

    def visit(self, term: np.ndarray, value: np.ndarray, count: np.ndarray, docs: np.ndarray, stratum: np.ndarray) -> None:
        """Score the documents of several strata, given as rows of the index with their documents one after another."""
        column = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[column] == term)
        names, place = np.unique(stratum[known], return_inverse=True)
        highest = np.zeros((len(self.terms), len(names)))
        np.maximum.at(highest, (column[known], place), value[known])
        bounds, ends = self.repeats @ highest, np.cumsum(count)
        for s in np.argsort(-bounds.max(axis=0, initial=0), kind="stable"):
            asked = np.flatnonzero((bounds[:, s] > 0) & (bounds[:, s] >= self.scores[:, -1]))
            if not len(asked):
                continue
            rows = known[place == s]
            at = np.repeat(ends[rows] - np.cumsum(count[rows]), count[rows]) + np.arange(count[rows].sum())
            found, where = np.unique(docs[at], return_inverse=True)
            cell_column, cell_value = np.repeat(column[rows], count[rows]), np.repeat(value[rows], count[rows])
            step = max(1, MATRIX_CELLS // len(self.terms))
            for low in range(0, len(found), step):
                chosen = (where >= low) & (where < low + step)
                values = np.zeros((len(self.terms), min(step, len(found) - low)))
                values[cell_column[chosen], where[chosen] - low] = cell_value[chosen]
                self._keep(asked, self.repeats[asked] @ values, found[low : low + step])

    def _keep(self, asked: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.scores[asked, -1:])
        for i in np.flatnonzero(good.any(axis=1)):
            q = asked[i]
            score, doc = np.append(self.scores[q], scores[i, good[i]]), np.append(self.docs[q], docs[good[i]])
            best = np.lexsort((doc, -score))[: self.scores.shape[1]]
            self.scores[q], self.docs[q] = score[best], doc[best]

    def result(self) -> pa.RecordBatch:
        filled = self.scores > 0
        number = np.repeat(self.number, filled.sum(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array(self.docs[filled]), pa.array(self.scores[filled].astype(np.int64))], ["query", "doc", "score"])


def _blocks(asked: pa.Table, limit: int) -> list[_Queries]:
    """Queries in blocks with a bounded number of queries and, unless one query has more, of terms."""
    number, terms, repeats = (asked.column(c).to_pylist() for c in ("query", "terms", "repeats"))
    out, start, size = [], 0, 0
    for i in range(len(number) + 1):
        if i > start and (i == len(number) or i - start == BLOCK_QUERIES or size + len(terms[i]) > BLOCK_TERMS):
            query = np.repeat(np.arange(i - start), [len(t) for t in terms[start:i]])
            flat = [np.array([v for row in x[start:i] for v in row], np.int64) for x in (terms, repeats)]
            out.append(_Queries(np.array(number[start:i]), query, *flat, limit))
            start, size = i, 0
        if i < len(number):
            size += len(terms[i])
    return out


def search_index(spark: SparkSession, path: str, queries: DataFrame, text: str = "text", limit: int = 20) -> DataFrame:
    """``queries`` with ``rank, doc_id, score`` of the ``limit`` best documents of each row, in place of ``text``.

    Equal scores are ranked by ascending key. A query without terms, or without a document that
    scores above 0, gives no rows. Repeated queries are answered each.
    """
    n_docs = spark.read.parquet(f"{path}/total").first()["docs"]
    postings = spark.read.parquet(f"{path}/postings")
    queries = queries.withColumn("query", F.monotonically_increasing_id()).checkpoint()

    def parse(batches):
        for batch in slices(batches, text):
            terms, counts, first, _ = _term_counts(batch.column(text))
            lists = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(x)) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("query"), *lists], ["query", "terms", "repeats"])

    parsed = queries.select("query", text).mapInArrow(parse, "query long, terms array<long>, repeats array<long>")
    parsed = parsed.where("size(terms) > 0").checkpoint()
    passes = -(-parsed.count() // QUERIES_PER_PASS)
    answers = spark.createDataFrame([], "query long, doc long, score long")
    for k in range(passes):
        asked = parsed.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == k)
        answers = answers.unionAll(_answer(postings, asked, n_docs, limit))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    best = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    kept = [c for c in queries.columns if c not in (text, "query", "rank", "doc_id", "score")]
    return queries.select("query", *kept).join(best, "query").select(*kept, "rank", F.col("doc").alias("doc_id"), "score")


def _answer(postings: DataFrame, asked: DataFrame, n_docs: int, limit: int) -> DataFrame:
    """``query, doc, score``: the best documents that each task finds for some queries."""
    shared = postings.sparkSession.sparkContext.broadcast(asked.toArrow())

    def run(batches):
        blocks = _blocks(shared.value, limit)
        for table in whole_groups(batches, "stratum"):
            docs = table.column("docs").combine_chunks()
            count = docs.value_lengths().to_numpy().astype(np.int64)
            term, value, stratum = (table.column(c).to_numpy() for c in ("term", "value", "stratum"))
            for block in blocks:
                block.visit(term, value, count, docs.flatten().to_numpy(), stratum)
        for block in blocks:
            yield block.result()

    terms = asked.select(F.explode("terms").alias("term")).distinct()
    # Terms of at most QUERIES_PER_PASS queries.
    held = postings.join(F.broadcast(terms), "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    weights = held.select("term", weight.alias("weight")).where("weight > 0").checkpoint()
    value = F.expr("weight * ((1000000000 * tf) div (1000 * tf + 12 * m))").alias("value")
    found = postings.join(F.broadcast(weights), "term").select(F.xxhash64("m", "part").alias("stratum"), "term", value, "docs")
    return found.repartition("stratum").sortWithinPartitions("stratum").mapInArrow(run, "query long, doc long, score long")
