"""Piece ids against the model's own library, and exact round trips."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from portpulse.llm import pieces

PARTS = ["the", "a", "é", "☃", " ", "  ", "\n", "\t", "ing", "2024", "漢", "🙂", "<s>", "ab" * 9, "aaaa", " " * 20,
         "THE", "&&&", "\r\n", ".", "hello world", "é"]


@pytest.fixture(scope="module")
def coder():
    return pieces.coder(pieces.default_model())


def test_ids_equal_library(coder):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choice(PARTS) for _ in range(rng.choice([0, 1, 2, 20, 120])))
        ids = coder.encode(text).tolist()
        assert ids == library.encode(text)
        assert coder.decode(ids) == text
        if text:  # in chunks of any size, without help from word boundaries
            marked = pieces.SPACE + text.replace(" ", pieces.SPACE)
            cut = rng.randrange(len(marked))
            assert list(coder.stream([marked[:cut], marked[cut:]])) == ids


def test_ids_come_out_before_the_text_ends(coder):
    def chunks():
        for n in range(200):
            read.append(n)
            yield "word" * 64

    read = []
    stream = coder.stream(chunks())
    next(stream)
    assert len(read) < 3


def test_table(spark):
    docs = spark.createDataFrame([(1, "two words"), (2, None), (3, ""), (3, "x" * 100_000)], "doc_id long, text string")
    got = pieces.encoded(docs, ["doc_id"]).collect()
    assert len(got) == 4 and all(r.restored for r in got)
    assert [len(r.ids) > 0 for r in got] == [True, False, False, True]
    assert os.path.basename(pieces.default_model()) == "piece_bpe_32k.model"
