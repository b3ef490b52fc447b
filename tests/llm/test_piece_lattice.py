import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roomsense.llm.piece_lattice import Pieces, decode_pieces, encode_pieces, lattice, word_texts

TEXTS = [None, "", " ", "\n", "Hello world, hello  world\n\n  and ▁ more▁", "naïve Übergröße 😀 \x00\x01 \ttab", "x" * 5_000, " lead and trail ", "word " * 20_000, "<s> </s> <0x0A> <unk>"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def one_by_one(word, pieces):
    """Merge the two neighbours that form the best piece, found anew each time."""
    parts = list(word)
    while ways := [(pieces.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces.scores]:
        i = -max(ways)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_lattice_matches_merging_one_by_one_and_the_in_task_split(spark, pieces):
    rng = random.Random(9)
    words = [" " + "".join(rng.choice("thneraoiß😀 ") for _ in range(rng.randrange(9))) for _ in range(150)] + [" international", " government", "a", "aaaaaaa", " " * 37]
    rows = lattice(spark.createDataFrame([(w,) for w in set(words)], "word string"), pieces).collect()
    assert {r.word for r in rows} == set(words)
    for r in rows:
        assert list(r.parts) == pieces.split(r.word) == one_by_one(r.word, pieces)


@pytest.mark.parametrize("lexicon_words", [0, 150_000])
def test_ids_are_those_of_the_model(spark, base, pieces, model, lexicon_words):
    docs = spark.read.parquet(f"{base}/documents.parquet").select("text")
    df = docs.union(spark.createDataFrame([(t,) for t in TEXTS if t and "▁" not in t], "text string"))
    rows = encode_pieces(df, pieces, lexicon_words=lexicon_words).collect()
    assert len(rows) > 200
    assert all(r.ids == model.encode(r.text or "") for r in rows)


def test_decoding_gives_back_every_text(spark, pieces, model):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no key", 1)], "doc_id long, text string, ids int")
    rows = encode_pieces(df, pieces).withColumn("decoded", decode_pieces(F.col("ids"), pieces)).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)} | {None: "no key"}
    assert encode_pieces(df.limit(0), pieces).collect() == []
    assert model.decode(next(list(r.ids) for r in rows if r.doc_id is None)) == "no key"


def test_words_of_a_text():
    rng = random.Random(1)
    texts = [None, "", " ", "\n", " \n x  y \n\n z  ", *TEXTS, *("".join(rng.choice(" \nabé") for _ in range(rng.randrange(12))) for _ in range(500))]
    words, first = word_texts(pa.array(texts))
    for i, text in enumerate(texts):
        assert words.to_pylist()[first[i] : first[i + 1]] == (re.findall(r"\n| *[^ \n]+| +", " " + text) if text else [])
