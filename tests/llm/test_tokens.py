"""Ids of words encoded together equal those the library gives for each whole text."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from pitwall.llm.tokens import WordEncoder

# Made-up fragments: special strings, whole and torn apart, white space, punctuation and several scripts.
FRAGMENTS = ["<|endoftext|>", "<|endof", "text|>", "<", " ", "\n", "\0", "it's", " fast,", ".", "été", "漢字", "\U0001f600", "42"]
ENCODER = WordEncoder((Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), min_size=1, max_size=6))
def test_words_encoded_together_keep_their_ids(texts):
    got = [np.frombuffer(ids, ENCODER.dtype).tolist() for ids in ENCODER.encode(texts)]
    assert got == [ENCODER.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


class Recorder:
    def __init__(self, tokenizer):
        self.tokenizer, self.asked = tokenizer, []

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.asked += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_led_by_a_space_travel_without_special_strings():
    encoder = WordEncoder(ENCODER.tokenizer.to_str())
    encoder.tokenizer = Recorder(encoder.tokenizer)
    encoder.encode([" one two", " three"])
    assert [sorted(t.split()) for t in encoder.tokenizer.asked if t] == [["one", "three", "two"]]


def test_a_vocabulary_without_some_letters_keeps_words_apart():
    small = Tokenizer(models.BPE({"a": 0, "b": 1, "\u0120": 2, "\u0120a": 3}, [("\u0120", "a")]))
    small.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    small.add_special_tokens(["<|endoftext|>"])
    encoder = WordEncoder(small.to_str())
    texts = ["a ab axb", " x", " xx xa", "", " a b a"]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == \
        [small.encode(t, add_special_tokens=False).ids for t in texts]


def test_later_words_of_letters_go_straight_to_the_model():
    encoder = WordEncoder(ENCODER.tokenizer.to_str())
    encoder.encode([" one two"])
    encoder.tokenizer = Recorder(encoder.tokenizer)
    texts = ["Où three, four... cinquième été!", " one, two.. дом 漢字; naïveté)", "three four,"]
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
    assert got == [ENCODER.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert not any(encoder.tokenizer.asked)


def test_special_strings_of_letters_are_found():
    tokenizer = Tokenizer.from_str(ENCODER.tokenizer.to_str())
    tokenizer.add_special_tokens(["END"])
    encoder = WordEncoder(tokenizer.to_str())
    for texts in (["one two"], [" END", "three END."]):
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == \
            [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
