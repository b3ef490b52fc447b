"""SentencePiece encoding and decoding by a lattice of pieces.

A text is cut into words: runs of characters with the spaces before them. No piece reaches across
words, so the split of a text is that of its words. A piece's score is its rank among the merges that
the model learned, so scores don't add up: a word starts as single characters, and the two
neighbours that form the piece of the highest score are merged until no two form a piece.

For the corpus' frequent words the lattice is a table: every substring that may be a piece is joined
with the piece table, the pieces found are grouped by word, and a fold merges the word's characters.
The resulting lexicon has a fixed size and goes to the tasks that read the texts. Words outside it
are split there by the same rule and remembered.

Characters that no piece covers become bytes, so decoding gives back every text exactly. That holds
for the character "▁" too, which the model's own library turns into a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.words import slices, text_bytes

LEXICON_WORDS = 150_000
LEXICON_LENGTH = 40
REMEMBERED = 700_000

# Distinct words are looked up for so much text at once.
SLICE_BYTES = 1 << 21


@dataclass
class Pieces:
    """A piece table: text (with plain spaces), number and score of each piece, and the number of byte 0."""

    numbers: dict[str, int]
    scores: dict[str, float]
    texts: list[bytes]
    byte_zero: int
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.numbers), default=1)

    @classmethod
    def load(cls, folder: str | None = None, name: str = "piece_bpe_32k.model") -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        numbers, scores, texts, byte_zero = {}, {}, [], None
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_zero = i if byte_zero is None else byte_zero
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                text = piece.replace("▁", " ")
                numbers[text], scores[text] = i, float(model.get_score(i))
                texts.append(text.encode())
        if byte_zero is None:
            raise ValueError("the piece table has no byte pieces, so some texts could not be decoded")
        return cls(numbers, scores, texts, byte_zero)

    def pack(self, parts: Iterable[str]) -> bytes:
        """Piece numbers of a word's parts, as 32-bit integers; a part that is no piece becomes bytes."""
        out = []
        for part in parts:
            number = self.numbers.get(part)
            out += [number] if number is not None else [self.byte_zero + b for b in part.encode()]
        return np.array(out, dtype=np.int32).tobytes()

    def split(self, word: str) -> list[str]:
        """The fold of ``lattice`` for one word, in a time that grows little faster than its length."""
        size, score = len(word), self.scores.get
        # By the place where a part starts: where it ends, and where the part before it starts.
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        ways = [(-s, i, i + 1, i + 2) for i in range(size - 1) if (s := score(word[i : i + 2])) is not None]
        heapify(ways)
        while ways:
            _, start, middle, end = heappop(ways)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            if end < size and (s := score(word[start : ends[end]])) is not None:
                heappush(ways, (-s, start, end, ends[end]))
            if start and (s := score(word[before[start] : end])) is not None:
                heappush(ways, (-s, before[start], start, end))
        parts, at = [], 0
        while at < size:
            parts.append(word[at : ends[at]])
            at = ends[at]
        return parts


def lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word, parts`` of every distinct non-empty word: its pieces in order, and characters that are none.

    Of equally good merges the first in the word counts.
    """
    spark = words.sparkSession
    table = spark.createDataFrame([x for x in pieces.scores.items() if len(x[0]) > 1], "piece string, score double")
    starts = F.explode(F.sequence(F.lit(1), F.length("word")))
    spans = words.select("word", starts.alias("start"))
    longest = F.least(F.length("word") - F.col("start") + 1, F.lit(pieces.longest))
    spans = spans.select("word", "start", F.explode(F.sequence(F.lit(1), longest)).alias("size"))
    spans = spans.select("word", F.expr("substring(word, start, size)").alias("piece"), (F.col("start") + F.col("size") == 2).alias("first"))
    found = spans.join(F.broadcast(table), "piece", "left").where("score is not null or first")
    grouped = found.groupBy("word").agg(F.collect_set(F.when(F.col("score").isNotNull(), F.struct("piece", "score"))).alias("found"))
    grouped = grouped.withColumn("scores", F.map_from_entries("found"))

    def merged(parts: Column, way: Column) -> Column:
        at = -way["before"]
        return F.concat(F.slice(parts, 1, at), F.array(way["piece"]), F.slice(parts, at + 3, F.size(parts)))

    def step(parts: Column, _: Column) -> Column:
        def way(right: Column, i: Column) -> Column:
            piece = F.concat(F.element_at(parts, i + 1), right)
            return F.struct(F.element_at("scores", piece).alias("score"), (-i).alias("before"), piece.alias("piece"))

        best = F.array_max(F.transform(F.slice(parts, 2, F.size(parts)), way))
        return F.transform(F.array(best), lambda b: F.when(b["score"].isNull(), parts).otherwise(merged(parts, b)))[0]

    characters = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.substring("word", i, F.lit(1)))
    return grouped.select("word", F.aggregate(F.sequence(F.lit(1), F.length("word")), characters, step).alias("parts"))


def frequent_words(docs: DataFrame, text: str = "text", size: int = LEXICON_WORDS) -> DataFrame:
    """The ``size`` words that all texts together use most, each with a space first as inside a text."""
    found = F.explode(F.split(F.col(text), "[ \n]+")).alias("bare")
    counts = docs.select(found).groupBy("bare").agg(F.count(F.lit(1)).alias("n")).where(f"bare <> '' and n > 1 and length(bare) < {LEXICON_LENGTH}")
    return counts.orderBy(F.desc("n"), "bare").limit(size).select(F.concat(F.lit(" "), "bare").alias("word"))


class Lexicon(dict):
    """Packed piece numbers by word; a word met for the first time is split and remembered.

    Sent as a broadcast, one lexicon serves all tasks of a process.
    """

    def __init__(self, known: dict[str, bytes], pieces: Pieces) -> None:
        super().__init__(known)
        self.fixed, self.pieces = len(known), pieces

    def __missing__(self, word: str) -> bytes:
        if len(self) > self.fixed + REMEMBERED:
            for old in list(islice(self, self.fixed, None)):
                del self[old]
        found = self[word] = self.pieces.pack(self.pieces.split(word))
        return found


def word_texts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each text with a space first, and the number of the first word of each text.

    A line break stands alone; any other word is its characters and the spaces before them. Null and
    empty texts have no words.
    """
    column, nothing, space = column.cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("", " "))
    led = pc.binary_join_element_wise(nothing, column, space)
    data, offsets = text_bytes(pc.if_else(pc.equal(pc.binary_length(column), 0), nothing, led))
    space, line = data == 32, data == 10
    before_space, before_line = (np.concatenate([[False], x[:-1]]) for x in (space, line))
    opens = line | (space & ~before_space) | (~space & before_line)
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    bounds = np.append(starts, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return words, np.searchsorted(starts, offsets)


def encode_pieces(docs: DataFrame, pieces: Pieces, text: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with a column ``ids``: the piece numbers of the whole text, to which a first space is added.

    A null or empty text has no ids. Repeated rows are encoded each; an input column ``ids`` is replaced.
    """
    rows = lattice(frequent_words(docs, text, lexicon_words), pieces).toLocalIterator()
    known = {r.word: pieces.pack(r.parts) for r in rows}
    shared = docs.sparkSession.sparkContext.broadcast(Lexicon(known, pieces))

    def run(column: pa.Array) -> pa.Array:
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for part in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text", SLICE_BYTES):
            found, first = word_texts(part.column("text"))
            # Every distinct word is looked up once; its pieces are copied to all its places.
            found = found.dictionary_encode()
            packed = [shared.value[word] for word in found.dictionary.to_pylist()]
            flat, size = np.frombuffer(b"".join(packed), np.int32), np.array([len(p) // 4 for p in packed], np.int64)
            word = found.indices.to_numpy()
            many, start = size[word], (np.cumsum(size) - size)[word]
            ends = np.concatenate([[0], np.cumsum(many)])
            ids.append(flat[np.arange(ends[-1]) + np.repeat(start - ends[:-1], many)])
            counts.append(np.diff(ends[first]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), pa.array(np.concatenate(ids)))

    return docs.withColumn("ids", F.arrow_udf(run, "array<int>")(text))


def decode_pieces(ids: Column, pieces: Pieces) -> Column:
    """The text of every list of piece numbers, without the first space that encoding adds; null stays null."""
    texts = pieces.texts

    def run(column: pa.Array) -> pa.Array:
        values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        joined = (b"".join(map(texts.__getitem__, values[a:b].tolist())) for a, b in zip(offsets, offsets[1:]))
        found = [(t[1:] if t[:1] == b" " else t).decode("utf-8", "replace") for t in joined]
        return pa.array(found, pa.string(), mask=np.asarray(column.is_null()))

    return F.arrow_udf(run, "string")(ids)
