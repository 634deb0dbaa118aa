"""Token ids of whole texts from the ``tokenizers`` library, with a bounded memo of words."""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words are remembered per Python worker up to this number, so its memory stays near 100 MB.
REMEMBERED_WORDS = 350_000
LONGEST_REMEMBERED = 40
JOINED_WORDS = 400

# White space around a space, where a cut before the space could change the ids.
_TIED_SPACE = re.compile(r"\s \s|\s $")
# A word of letters and the marks after it, which the usual split pattern parts. These are letters in every version of Unicode.
_MARKS = ".,;:!?)"
_PLAIN = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁ一-龥가-힣]+[{_MARKS}]*")


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: its own in Latin-1 if that can be seen."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b if b in shown else 256 + hidden.index(b)) for b in range(256))


_BYTE_LETTERS = _byte_letters()


class WordEncoder:
    """Encodes texts as the library does, asking it for each distinct word only once.

    A byte-level tokenizer with the usual split pattern always separates a word
    from the space that follows, so a text's ids are the ids of its space-led
    words in order. Texts where that does not hold (runs of white space, special
    strings, NUL) go to the library whole, as do all texts when the tokenizer is of
    another kind.

    New words of letters go straight to the library's model, which spares the rest of its
    way, once the first of them had the same ids on both.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = config.get("pre_tokenizer") or {}
        self.by_word = (config.get("normalizer") is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space", True))
        added = config.get("added_tokens") or []
        self.special = ["\0", *(t["content"] for t in added)]
        self.separator = added[0]["content"] if self.by_word and len(added) == 1 and self._separates(added[0]) else None
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level token has a character for each of its bytes.
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known: dict[str, bytes] = {}
        # Whether the model alone gives the ids of plain words; None until it was tried. Special strings could hide in such words.
        hidden = any(all(c.isalpha() or c in f" {_MARKS}" for c in t["content"]) for t in added)
        self.direct: bool | None = None if self.by_word and not hidden else False
        self.marks = {m: np.array(self.tokenizer.encode(m, add_special_tokens=False).ids, self.dtype).tobytes() for m in _MARKS}

    @staticmethod
    def _separates(token: dict) -> bool:
        """Whether a special string leaves its neighbours as they are, can't begin inside the text before it and spans no words."""
        name = token["content"]
        return not (token["lstrip"] or token["rstrip"] or token["single_word"] or " " in name
                    or any(name.startswith(name[i:]) for i in range(1, len(name))))

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words: of plain ones from the model, if that is known to be right."""
        if self.direct is False:
            return self._encode_together(words)
        plain = list(filter(_PLAIN.fullmatch, words))
        found = {}
        if self.direct is None and plain:
            found = self._encode_together(plain[:JOINED_WORDS])
            self.direct = found == self._merge(plain[:JOINED_WORDS])
        if self.direct:
            plain = plain[len(found):]
            found |= {w: self.known[w[:-1]] + self.marks[w[-1]] for w in plain
                      if w[-1] in self.marks and w[-2] not in self.marks and w[:-1] in self.known}
            found |= self._merge([w for w in plain if w not in found])
        return found | self._encode_together([w for w in words if w not in found])

    def _merge(self, plain: list[str]) -> dict[str, bytes]:
        """The ids of plain words as the model merges their bytes."""
        if not plain:
            return {}
        merge = self.tokenizer.model.tokenize
        ids: list[int] = []
        ends = []
        for word in codecs.charmap_decode("\0".join(plain).encode(), "strict", _BYTE_LETTERS)[0].split(_BYTE_LETTERS[0]):
            if word[-1] in _MARKS:
                letters = word.rstrip(_MARKS)
                ids += [t.id for t in merge(letters)]
                word = word[len(letters):]
            ids += [t.id for t in merge(word)]
            ends.append(len(ids))
        return self._cut(plain, np.array(ids, self.dtype), np.array(ends), 0)

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words. A call costs more than a word, so words travel together.

        Words led by a single space need nothing between them: their lengths tell where each one's
        ids end. Others have a special string between them.
        """
        alone = [w for w in words if self.separator is None or self.separator in w]
        encoded = self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        found = {w: np.array(e.ids, self.dtype).tobytes() for w, e in zip(alone, encoded)}
        if self.separator is None:
            return found
        led, others = [], []
        for w in words:
            if self.separator not in w:
                (led if w[:1] == " " and not w[1:2].isspace() and len(w) > 1 else others).append(w)
        for at in range(0, len(led), JOINED_WORDS):
            part = led[at:at + JOINED_WORDS]
            ids = self._ids("".join(part))
            written, wanted = np.cumsum(self.n_bytes[ids]), np.cumsum([len(w.encode()) for w in part])
            if np.isin(wanted, written).all():
                found |= self._cut(part, ids, np.searchsorted(written, wanted) + 1, 0)
            else:  # The vocabulary lacks some of these bytes.
                others += part
        between = self.tokenizer.token_to_id(self.separator)
        for at in range(0, len(others), JOINED_WORDS):
            part = others[at:at + JOINED_WORDS]
            ids = self._ids(self.separator.join(part))
            found |= self._cut(part, ids, np.append(np.flatnonzero(ids == between), len(ids)), 1)
        return found

    def _ids(self, text: str) -> np.ndarray:
        [encoded] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self.dtype)

    def _cut(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> dict[str, bytes]:
        """Each word's ids, which stop before its place in ``ends``; ``gap`` ids stand between two words."""
        width, packed = self.dtype.itemsize, ids.tobytes()
        starts = [0, *((ends[:-1] + gap) * width).tolist()]
        return {w: packed[a:b] for w, a, b in zip(words, starts, (ends * width).tolist())}

    def _words(self, text: str) -> list[str]:
        if not self.by_word or any(s in text for s in self.special) or _TIED_SPACE.search(text):
            return [text]
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian numbers of ``dtype``."""
        words = [self._words(t) for t in texts]
        new = list(set().union(*words).difference(self.known))
        found = self._encode_new(new)
        self.known.update(found)
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        full = len(self.known) > REMEMBERED_WORDS
        for w in found:
            if full or len(w) > LONGEST_REMEMBERED:
                del self.known[w]
        return out


_ENCODERS: dict[str, WordEncoder] = {}


class TokenizerFile:
    """A tokenizer definition read once on the driver and sent to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.digest = hashlib.sha256(definition.encode()).hexdigest()
        self._definition: Broadcast = spark.sparkContext.broadcast(definition)

    def encoder(self) -> WordEncoder:
        """The encoder of this process, built on first use and kept for later tasks."""
        if self.digest not in _ENCODERS:
            _ENCODERS[self.digest] = WordEncoder(self._definition.value)
        return _ENCODERS[self.digest]


def text_slices(texts: list[str | None], chars: int = 2_000_000):
    """Consecutive slices of a batch holding about ``chars`` characters each (null: empty)."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
