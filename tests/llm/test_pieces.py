import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm.pieces import PieceModel, decoded, encoded
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    with open(model_file, "rb") as f:
        return PieceModel(f.read())


def test_ids_are_those_of_the_library(model, model_file):
    library, rng = SentencePieceProcessor(model_file=model_file), random.Random(2)
    texts = ["".join(rng.choices("ab  the \n\t_éü日本🙂in on erthing<0x41>", k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 5000, "the" * 2000, " " * 37, "x" + " " * 100 + "y", "日本" * 50, "ing" * 1000 + "é", "</s><s>"]
    for text in texts:
        ids = model.encode(text).tolist()
        assert ids == library.encode(text), repr(text)[:80]
        assert model.decode(ids) == text


def test_the_window_stays_short(model):
    held = []

    class Watched(PieceModel):
        def _extend(self, window, last):
            held.append(len(window))
            super()._extend(window, last)

    watched = object.__new__(Watched)
    watched.__dict__ = model.__dict__
    text = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    blocks = (text[i:i + 50] for i in range(0, len(text), 50))
    pieces = list(watched.stream(blocks))
    assert "".join(pieces) == text
    assert max(held) < 50 + 8 * model.longest


def test_tables_round_trip(spark, model_file):
    texts = odd_texts()
    rows = encoded(documents(spark, texts), model_file).withColumn("text", decoded(F.col("ids"), model_file)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    assert all((r.ids is None) == (texts[r.doc_id] is None) for r in rows)
    assert encoded(documents(spark, []), model_file).count() == 0
