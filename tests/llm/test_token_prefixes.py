"""Prefix token counts against encoding every prefix anew."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm.token_prefixes import PrefixCounter, characters_within, prefix_counts, token_counts, tokens_up_to

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(PATH)
COUNTER = PrefixCounter(PATH)

#: Made-up texts with wide white space, contractions, special strings and letters of several bytes.
ODD = ["It's  we'll they've 'll x're", "a\n b \n\n c\t", "  two", "x<|endoftext|>y !!<|endoftext|>", "", None, " ",
       "\n", "naïve Übergrößenträger 日本語 👍🏽", "12345 6,789.00", "a \x85 b\xa0 c\x1c d", "x" * 300, "tail "]


def _want(text):
    return [len(WHOLE.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]


def test_every_prefix_of_odd_texts():
    for text, got in zip(ODD, COUNTER.changes(pa.array(ODD))):
        assert np.cumsum(got, dtype=int).tolist() == _want(text or ""), text


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("'sStrelv  .,!\n thean")), max_size=40))
def test_every_prefix_of_any_text(text):
    assert np.cumsum(COUNTER.changes(pa.array([text]))[0], dtype=int).tolist() == _want(text)


def test_counts_and_budgets_of_a_table(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in token_counts(df, PATH, 5).collect()}
    for i, text in enumerate(ODD):
        n = len(WHOLE.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 5)
    table = {r.doc_id: r.changes for r in prefix_counts(df, PATH).collect()}
    assert tokens_up_to(table[0], 7) == len(WHOLE.encode(ODD[0][:7]).ids)
    cut = characters_within(table[0], 4)
    assert len(WHOLE.encode(ODD[0][:cut]).ids) <= 4 and len(WHOLE.encode(ODD[0][:cut + 1]).ids) > 4
    assert token_counts(df.limit(0), PATH, 5).count() == 0
