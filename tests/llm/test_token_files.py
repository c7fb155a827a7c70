"""Token files: exact round trips, and the word-wise encoder against whole-text encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm import token_files
from adtally.llm.token_files import read_token_files, write_token_files
from adtally.llm.wavelet import WaveletMatrix
from adtally.llm.word_tokens import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(PATH)
WORDS = WordEncoder(PATH)

#: Made-up texts with special strings, rare white space, marks and letters with unusual lower cases.
ODD = ["It's 5 o'clock, ça va? É ÀÉ İstanbul ΣΑΣ", "<|endoftext|> x <|ENDOFTEXT|>", " a\x1cb ", "", "  ", None,
       "é e ́x", "don't!!'s ,'s a_b ²³½ 12 ª µ", "日本語　テスト x​y 😀👍🏽", "ß SS ŉ ﬁ ǅ", "end.,; a.b. ...", "a\x85b\xa0c"]


def _ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts():
    offsets, ids = WORDS.encode(pa.array(ODD))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [_ids(t) for t in ODD]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("'sStre .,!\n éÉ19<|>"))))
def test_any_text_encodes_like_the_whole(text):
    assert WORDS.encode(pa.array([text]))[1].tolist() == _ids(text)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 5000])
def test_wavelet_matrix_answers(size):
    tokens = np.random.default_rng(size).integers(0, 90, size).astype(np.uint16) ** 2
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens).to_bytes())
    assert (matrix.tokens() == tokens).all()
    for i in range(0, size, 97):
        assert matrix[i] == tokens[i]
        assert matrix.rank(int(tokens[i]), i) == (tokens[:i] == tokens[i]).sum()
        assert matrix.select(int(tokens[i]), int((tokens[:i] == tokens[i]).sum())) == i
    assert matrix.rank(3) == matrix.rank(65535) == 0
    with pytest.raises(IndexError):
        matrix.select(3, 0)


def test_files_give_back_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 50)
    docs = [(i * 7 - 20, t) for i, t in enumerate(ODD * 20)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    write_token_files(df, f"{tmp_path}/out", PATH, 2)
    got = {r.doc_id: tuple(r)[1:] for r in read_token_files(spark, f"{tmp_path}/out").collect()}
    start, want = 0, {}
    for doc_id, text in docs:
        ids = np.array([*_ids(text), 2], "<u4")
        want[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", PATH, 2)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
