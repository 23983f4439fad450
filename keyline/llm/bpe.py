"""Byte-pair encoding and decoding of texts of any length.

A long text is cut in halves again and again, and the pieces are encoded in
parallel. Neighbours are then joined by encoding a window around the cut, which
grows until it agrees with the encodings on both sides of it. In shorter texts,
where the tokenizer treats words apart, each distinct word is encoded once; a
long word is cut and joined like a long text.
"""

from __future__ import annotations

import os
import string
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyline.llm.rowwise import row_function

TEXT_PIECE_CHARS = 1 << 16
WORD_PIECE_CHARS = 1 << 12
CACHED_WORDS = 150_000
PUNCTUATION = string.punctuation.replace("'", "")
FIRST_WINDOW = 64
AGREE = 8

Tokens = list[tuple[int, int, int]]  # id, start and end in the text


def _use_threads(wanted: bool) -> None:
    """Let the tokenizer encode the texts of a batch in parallel, or not: tasks
    already keep all cores busy, so threads only pay for pieces of one text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if wanted else "false"


_use_threads(False)


class Encoder:
    """A tokenizer with the ids of the words it has met lately, as bytes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Whether white space, ASCII case and punctuation after a word have no
        # bearing on the ids of the word.
        whole, *parts = (self.tokenizer.encode(t, add_special_tokens=False).ids
                         for t in ("The cat,\n(sat) \n", "the", "cat", ",", "(sat", ")"))
        self.by_word = whole == sum(parts, [])
        # Whether words of lower-case ASCII letters reach the model as they are.
        self._model = self.tokenizer.model
        self.plain_letters = all(
            self.tokenizer.encode(w, add_special_tokens=False).ids == [t.id for t in self._model.tokenize(w)]
            for w in (string.ascii_lowercase, string.ascii_lowercase[::-1], "the", "cat", "unbelievably"))
        # Without a decoder of its own, a tokenizer decodes to its tokens with spaces.
        self._tokens = None
        if self.tokenizer.decoder is None:
            self._tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def unpack(self, packed: bytes) -> str:
        """The text of packed ids, special tokens included."""
        ids = np.frombuffer(packed, "<u4").tolist()
        if self._tokens is None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join([self._tokens[i] for i in ids])

    def pack(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(text) > TEXT_PIECE_CHARS:
            return _packed(encode(self.tokenizer, text, TEXT_PIECE_CHARS))
        lower = text.encode().lower().decode()
        if not self.by_word or any(t in lower for t in self._added):
            return _packed(encode(self.tokenizer, text))
        words = lower.replace("\n", " ").split(" ")
        if len(self._known) > CACHED_WORDS:
            self._known, self._older = {}, self._known
        unmet = {w: _bare(w) for w in set(words) if w not in self._known}
        parts = {p for pair in unmet.values() for p in pair}
        self._known.update((p, self._older[p]) for p in parts if p in self._older)
        new = [p for p in parts if p not in self._known]
        short = []
        for p in new:
            if len(p) > WORD_PIECE_CHARS:
                self._known[p] = _packed(encode(self.tokenizer, p))
            elif self.plain_letters and p.isascii() and p.isalpha():
                self._known[p] = _packed([t.id for t in self._model.tokenize(p)])
            else:
                short.append(p)
        encodings = self.tokenizer.encode_batch_fast(short, add_special_tokens=False)
        self._known.update(zip(short, (_packed(e.ids) for e in encodings)))
        self._known.update((w, self._known[word] + self._known[end]) for w, (word, end) in unmet.items())
        return b"".join(map(self._known.__getitem__, words))


def _bare(word: str) -> tuple[str, str]:
    """A word and the ASCII punctuation after its last ASCII letter or digit.
    Apostrophes stay with the word, as they may begin a suffix."""
    bare = word.rstrip(PUNCTUATION)
    if bare and bare[-1].isascii() and bare[-1].isalnum():
        return bare, word[len(bare):]
    return word, ""


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=4)
def load_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _encode_pieces(tokenizer: Tokenizer, text: str, cuts: list[int]) -> list[Tokens]:
    pieces = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    return [[(i, s + at, e + at) for i, (s, e) in zip(p.ids, p.offsets)] for at, p in zip(cuts, pieces)]


def _agreement(side: Tokens, window: Tokens, last: bool) -> tuple[int, int] | None:
    """Where the first (or last) run of tokens stands that both encodings have."""
    at = {token: i for i, token in enumerate(side)}
    order = range(len(window) - AGREE + 1)
    for j in reversed(order) if last else order:
        i = at.get(window[j])
        if i is not None and side[i:i + AGREE] == window[j:j + AGREE]:
            return i, j
    return None


def _join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, start: int, cut: int, end: int) -> Tokens:
    reach = FIRST_WINDOW
    while True:
        a, b = max(start, cut - reach), min(end, cut + reach)
        window = _encode_pieces(tokenizer, text, [a, b])[0]
        # An end of the window that is an end of the text needs no agreement.
        head = (0, 0) if a == start else _agreement(
            [t for t in left if t[1] >= a], window, last=False)
        tail = (len(right), len(window)) if b == end else _agreement(
            [t for t in right if t[2] <= b], window, last=True)
        if head and tail and head[1] <= tail[1]:
            kept = 0 if a == start else sum(t[1] < a for t in left) + head[0]
            return left[:kept] + window[head[1]:tail[1]] + right[tail[0]:]
        reach *= 2


def encode(tokenizer: Tokenizer, text: str, piece_chars: int = WORD_PIECE_CHARS) -> list[int]:
    """Token ids, the same as if the text were encoded in one go."""
    if len(text) <= piece_chars:
        return tokenizer.encode(text, add_special_tokens=False).ids
    pieces = 1 << (-(-len(text) // piece_chars) - 1).bit_length()
    cuts = [len(text) * k // pieces for k in range(pieces + 1)]
    _use_threads(True)
    level = _encode_pieces(tokenizer, text, cuts)
    _use_threads(False)
    while len(level) > 1:
        level = [_join(tokenizer, text, level[k], level[k + 1], *cuts[k:k + 3]) for k in range(0, len(level), 2)]
        cuts = cuts[::2]
    return [t[0] for t in level[0]]


class Codec:
    """Column functions for one tokenizer definition (the JSON file's text)."""

    def __init__(self, spark: SparkSession, definition: str):
        shared = spark.sparkContext.broadcast(definition)

        def round_trip(text: str | None) -> tuple[bytes, str]:
            encoder = load_encoder(shared.value)
            packed = encoder.pack(text or "")
            return packed, encoder.unpack(packed)

        self._round_trip = row_function(round_trip, "struct<ids: binary, decoded: string>")
        self._encode = row_function(lambda text: load_encoder(shared.value).pack(text or ""), "binary")
        self._decode = row_function(lambda ids: load_encoder(shared.value).unpack(ids or b""), "string")

    def encode(self, text: Column) -> Column:
        """Ids as little-endian unsigned 32-bit integers; none for a null text.
        Special tokens written out in a text get their own ids."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed ids, special tokens included; empty for null."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` as ``encode`` gives them and ``decoded``, the text that they
        decode to, from a single pass over the text."""
        return self._round_trip(text)
