"""Token ids against those of the ``tokenizers`` library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loglens.llm.tokens import default_vocabulary, encoder


@pytest.mark.parametrize("text", [
    " " * 1_500_000, "\n" * 1_500_000, "\t" * 1_500_000,
    "one" + " " * 1_200_000 + "two", "one" + "\n" * 1_200_000 + "two  three", " " * 5000 + "<|endoftext|>" + "\n \t" * 4000 + ".",
    "x" + " 　\xa0" * 3000 + "é" + " " * 999 + "y" + " " * 1000 + "z" + "\n" * 1001], ids=range(7))
def test_long_white_space_is_encoded_like_any_other(text):
    ids, at = encoder(default_vocabulary()).encode(pa.array(["a b", text, None]))
    want = Tokenizer.from_file(default_vocabulary()).encode(text, add_special_tokens=False).ids
    assert ids[at[1]:at[2]].tolist() == want
    assert at[2] == at[3]
