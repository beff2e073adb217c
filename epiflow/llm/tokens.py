"""Byte-level BPE token ids of whole texts, read from a public tokenizer file."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000

# Splits like the tokenizer file's own rule, written with possessive repeats for speed.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# White space that can form a token across the border between two words.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    letters from code point 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenIds:
    """Encodes texts to the ids of a ``tokenizers`` file with a byte-level BPE model.

    A text with one of the file's special tokens goes to ``tokenizers`` itself.
    All others are cut before single spaces, where no token can span, and the
    ids of each word are remembered, since most words come again.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}

    def _encoded(self, text: str) -> bytes:
        return self.fast.encode_to_numpy(text, disallowed_special=()).tobytes()

    def __call__(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit numbers."""
        if any(token in text for token in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if _LONG_SPACE.search(text):
            return np.frombuffer(self._encoded(text), "<u4")
        first, *rest = text.split(" ")
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known = self.words
        for word in set(rest).difference(known):
            known[word] = self._encoded(" " + word)
        return np.frombuffer(self._encoded(first) + b"".join(map(known.__getitem__, rest)), "<u4")
