"""SentencePiece encoding and sequence packing against the public libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import packing, pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
MODEL, RANKS = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def random_texts(n):
    dice = random.Random(11)
    pool = [*"abcdehinorst  ▁\n\t.,é中😀ß1230'-_=()<>/ \u0085\x0b￿", "the", "ing", "  ", "return ", "<s>",
            "<|endoftext|>", "aaaa", "'s", "\x00"]
    return ["", *("".join(dice.choices(pool, k=dice.randint(1, 25))) for _ in range(n))]


def test_pieces_equal_library():
    library, own = sentencepiece.SentencePieceProcessor(model_file=MODEL), pieces.PieceEncoder(MODEL, chunk=5000)
    texts = [*random_texts(5000), "x" * 70_000]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == library.decode(ids.tolist())


def test_piece_columns(spark):
    rows = spark.createDataFrame([(1, "Hello  world"), (1, "Hello  world"), (2, None), (3, "")], "ids long, text string")
    coded = pieces.encode_pieces(rows, MODEL, into="coded")
    back = pieces.decode_pieces(coded, MODEL, ids="coded", into="again")
    assert back.where("not (again <=> text)").isEmpty() and back.count() == 4
    both = pieces.encode_and_compare(rows, MODEL)
    assert sorted(map(str, both.select("ids", "text").collect())) == sorted(
        map(str, coded.selectExpr("coded as ids", "text").collect()))
    assert {r["round_trip"] for r in both.collect()} == {True} and both.columns == ["text", "ids", "round_trip"]


def test_bytes_equal_library():
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    own = packing.ByteTokenizer(RANKS, memory=100)
    for text in random_texts(5000):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_equals_plain_search():
    lengths = np.random.default_rng(3).integers(1, 101, 400)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    used = []
    for i in np.argsort(-lengths, kind="stable"):
        place = next((b for b, u in enumerate(used) if u + lengths[i] <= 100), len(used))
        used += [0] * (place == len(used))
        assert (bins[i], offsets[i]) == (place, used[place])
        used[place] += lengths[i]


def test_packing_keeps_every_token(spark):
    texts = [*random_texts(200), None, "long text " * 3000]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string")
    found = packing.pack(docs, RANKS, capacity=64, group_chars=3000, keep_ids=True).toPandas()
    own = packing.ByteTokenizer(RANKS)
    for doc_id, text in rows:
        ids = [*own.encode(text or "").tolist(), packing.SEPARATOR]
        parts = found[found.doc_id == doc_id].sort_values("start")
        if doc_id == 5:
            parts = parts.drop_duplicates("start")
        assert [i for part in parts.ids for i in part] == ids and set(parts.doc_tokens) == {len(ids)}
    for part in found.itertuples():
        assert part.ids_crc32 == zlib.crc32(np.asarray(part.ids, "<u4").tobytes())
    for _, sequence in found.groupby("sequence_id"):
        ordered = sequence.sort_values("offset")
        assert ordered.offset.tolist() == [0, *np.cumsum(ordered.length)[:-1]] and ordered.length.sum() <= 64
    assert packing.pack(docs.limit(0), RANKS).count() == 0


def test_pipeline_returns_token_ids(spark):
    docs = spark.createDataFrame([(1, "Some words to train on.")], "doc_id long, text string")
    piece, = corpus_pipeline.sequences(spark, docs, "").collect()
    assert piece["ids"] == [*packing.ByteTokenizer(RANKS).encode("Some words to train on."), packing.SEPARATOR]
