"""Token ids of whole texts, encoded piece by piece so that repeated words cost a look-up."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections import ChainMap

import numpy as np

PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
CACHED_PIECES = 700_000


class TextEncoder:
    """Ids by a tokenizer of the tokenizers library, which adds no special tokens, as little-endian bytes.

    Tokenizers that split texts before white space, as byte-level and word-end BPE do, give a text the ids of its
    pieces, where a piece is a run of blanks and line feeds with the word after it. A piece is encoded once and
    remembered. Beyond ``CACHED_PIECES`` pieces no more are remembered, which only costs time. Texts with control
    characters, white space of other kinds or a special token written out, which gets its own id, are encoded in one go.
    """

    def __init__(self, tokenizer_json: str, end_id: int | None = 0):
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Whole texts go through the tokenizer as it is, pieces are normalised many at a time.
        self.normalizer = self.tokenizer.normalizer
        self.bare = Tokenizer.from_str(tokenizer_json)
        self.bare.encode_special_tokens = True  # what only normalising turns into a special token is none
        if self.normalizer:
            self.bare.normalizer = normalizers.Sequence([])
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2 ** 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.end = b"" if end_id is None else array(self.code, [end_id]).tobytes()
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.code, e.ids).tobytes() for e in found]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, with the blank or line feed before it."""
        tokenizer = self.tokenizer
        if self.normalizer:
            plain = self.normalizer.normalize_str(" ".join(words)).split(" ")
            if len(plain) == len(words) and "" not in plain:
                tokenizer, words = self.bare, plain
        found = tokenizer.encode_batch_fast([w if w[0] == "\n" else " " + w for w in words], add_special_tokens=False)
        return [array(self.code, e.ids).tobytes() for e in found]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text and the end id; a null text counts as empty."""
        text = text or ""
        if not text.replace("\n", "").isprintable() or any(t in text for t in self.added):
            return self._ids([text])[0] + self.end
        # Where every gap is one blank or one line feed, cutting at blanks is faster; the blank is left out of the keys.
        pieces = (" " + text).replace("\n", " \n").split(" ")[1:]
        if "" in pieces:
            return b"".join(self._ids(PIECES.findall(text))) + self.end
        first, rest = pieces[0], pieces[1:]
        known = self.known
        new = list(set(rest).difference(known))
        if new:
            found = dict(zip(new, self._ids_of_words(new)))
            if len(known) < CACHED_PIECES:
                known.update(found)
            else:
                known = ChainMap(found, known)
        return b"".join([*self._ids([first]), *map(known.__getitem__, rest), self.end])


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, end_id: int | None = 0) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return TextEncoder(tokenizer_json, end_id)
