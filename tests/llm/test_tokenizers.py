import hashlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import Tokenizer

from plantlens.llm import bpe, queries, unigram
from tests.llm.conftest import ODD_TEXTS

TEXTS = st.text(max_size=60) | st.text(alphabet="aeth  \n'sn1é", max_size=60)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.vocabulary_path())


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encoding_equals_the_tokenizers_library(text):
    codec = bpe.load_codec(bpe.vocabulary_path())
    wanted = Tokenizer.from_file(bpe.vocabulary_path()) if not hasattr(codec, "peer") else codec.peer
    codec.peer = wanted
    ids = np.frombuffer(codec.encode_packed(text), "<u4").tolist()
    assert ids == wanted.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == wanted.decode(ids, skip_special_tokens=False) == text


def test_bpe_of_odd_and_real_texts(spark, odd_docs, no_docs, folder, tokenizer):
    path = bpe.vocabulary_path()
    encoded = odd_docs.select("text", bpe.encode(F.col("text"), path).alias("ids"))
    for row in encoded.select("*", bpe.decode(F.col("ids"), path).alias("back")).collect():
        assert row["ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")
    assert no_docs.select(bpe.encode(F.col("text"), path)).count() == 0
    texts = {r["doc_id"]: r["text"] for r in queries.read(spark, folder, "documents").collect()}
    for row in queries.bpe_round_trip(spark, folder).collect():
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


@pytest.fixture(scope="module")
def unigram_library():
    """The sentencepiece library with the same pieces and scores, as a unigram model."""
    model = proto.ModelProto()
    with open(unigram.vocabulary_path(), "rb") as file:
        model.ParseFromString(file.read())
    scores = unigram.read_pieces(unigram.vocabulary_path())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        if piece.piece in scores:
            piece.type, piece.score = 1, scores[piece.piece]
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def test_counts_equal_the_unigram_library(spark, odd_docs, folder, unigram_library):
    counted = unigram.count_tokens(F.col("text"), unigram.vocabulary_path()).alias("n")
    docs = queries.read(spark, folder, "documents").select("text").union(odd_docs.select("text"))
    for row in docs.select("text", counted).collect():
        assert row["n"] == len(unigram_library.encode(row["text"] or "")), row["text"][:80]


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_ties_go_to_the_earliest_start(text):
    # Pieces made up so that many segmentations have equal scores.
    pieces = {p: -float(len(p)) for p in ("a", "e", "t", "h", "th", "he", "eth", "ae", "▁", "▁a", "n")}
    model = proto.ModelProto()
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    for name, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=name, score=0, type=kind)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=6)
    for piece, score in pieces.items():
        model.pieces.add(piece=piece, score=score, type=1)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    text = text.replace("\0", "")
    assert unigram.UnigramCounter(pieces).count(text) == len(library.encode(text))


def test_odd_texts_are_covered():
    assert {None, ""} < {text for _, text in ODD_TEXTS}
