"""Word-by-word encoding gives the ids of whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from immolake.llm.encoding import TOGETHER, WordEncoder

# Made-up texts: special tokens spelled out, odd white space, capitals whose lower case has another length, many new words.
TEXTS = [
    None, "", " ", "a", " a  b ", "x<|endoftext|>y <|endoftext|>", "<|startoftext|> z", "<|endof text|>", "tab\tline\n new\n", "\n\n a", "İI ẞ é é ́",
    "it's we'll 123 4 ٣", "a b  c", "🙂 👨‍👩‍👧", " ".join(f"w{i}é{i * i}" for i in range(3 * TOGETHER)), " ".join(f"<|endoftext|{i}" for i in range(TOGETHER)),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    words = WordEncoder(path)
    for texts in (TEXTS, TEXTS[::-1], *[[t] for t in TEXTS]):
        expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
        ids, lengths = words.encode(pa.array(texts, pa.string()))
        assert lengths.tolist() == [len(x) for x in expected]
        assert ids.tolist() == [i for x in expected for i in x]
        assert ids.dtype == np.int32


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stops_and_line_ends_make_no_new_words(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    # Made-up words; then stops where nothing may be cut, and letters that fall apart in lower case.
    words = [f"sto{a}r{b}n" for a in "abcde" for b in "éeiou"]
    texts = ["".join(f" {w} {w}, {w}.\nx {w}." for w in words)]
    odd = ["a.. b., c,. d.\n\ne it's, 'll. f,\n", " \0x, y\0 z", " İstan İ. K, é́. ß, ñ.\nñ .\n. ,", " İx xİ " + " ".join(words), "a,\n", ".", ",\n.", " a b. c\xa0."]
    encoder = WordEncoder(path)
    encoder.encode(pa.array(texts))
    assert len(encoder._lengths) <= len(words) + 8
    for group in (texts, odd, *[[t] for t in odd]):
        expected = [whole.encode(t, add_special_tokens=False).ids for t in group]
        ids, lengths = encoder.encode(pa.array(group))
        assert lengths.tolist() == [len(x) for x in expected]
        assert ids.tolist() == [i for x in expected for i in x]
