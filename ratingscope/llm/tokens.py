"""Token ids of whole texts, from a tokenizer file, inside Spark tasks.

A byte-level BPE tokenizer never joins a space to the word before it, so a text is the
sequence of its words' ids, each word taken with the space in front. The same words come
again and again, so ids are kept by word while a task runs. Spark keeps idle Python workers,
so the words are dropped at the end of the task.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
KEPT_WORDS = 1_000_000
#: Letters up to here are letters in every version of Unicode.
LAST_PLAIN_LETTER = "\u024f"
#: A run of these after a letter is a piece of its own; an apostrophe may begin a contraction.
MARKS = string.punctuation.replace("'", "")
#: A space that follows white space belongs to a run that the tokenizer splits by other rules.
SPACE_RUN = re.compile(r"\s ")
#: Without such runs, a line break is a piece of its own.
BLANK_RUN = re.compile(r"\s\s")
WORD_BOUNDARY = re.compile(r"(?<=\S)(?= )")


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds(dict):
    """The ids of each word as bytes, found out when a word is first looked up."""

    def __init__(self, tokenizer: Tokenizer, kept_words: int):
        super().__init__()
        self.tokenizer, self.model, self.kept_words = tokenizer, tokenizer.model, kept_words
        written = tokenizer.pre_tokenizer.pre_tokenize_str
        plain = [" ", *filter(str.isalpha, map(chr, range(ord(LAST_PLAIN_LETTER) + 1)))]
        self.alphabet = str.maketrans({char: written(char)[0][0] for char in plain})
        self.blank = " ".translate(self.alphabet)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        letters = stem[1:] if stem[:1] == " " else stem
        if not (letters.isalpha() and (letters.isascii() or max(letters) <= LAST_PLAIN_LETTER)):
            found = _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif len(stem) < len(word):
            found = self[stem] + self[word[len(stem) :]]
        else:  # the model takes a run of letters as one piece
            written = word.replace(" ", self.blank) if word.isascii() else word.translate(self.alphabet)
            found = _as_bytes([token.id for token in self.model.tokenize(written)])
        if len(self) >= self.kept_words:
            self.clear()
        self[word] = found
        return found


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, with ``END_ID`` after each."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = WordIds(self.tokenizer, kept_words)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` and the end id; null counts as empty."""
        if not text:
            return _as_bytes([END_ID])
        if "\0" in text or SPACE_RUN.search(text):
            words = WORD_BOUNDARY.split(text)
        else:
            lines = text if BLANK_RUN.search(text) else text.replace("\n", "\0\n\0")
            words = lines.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.ids.__getitem__, words)) + _as_bytes([END_ID])


@lru_cache(maxsize=1)
def _loaded(path: str) -> TextEncoder:
    return TextEncoder(path)


@contextmanager
def text_encoder(path: str) -> Iterator[TextEncoder]:
    """The encoder for one task; the tokenizer itself stays loaded for the next."""
    encoder = _loaded(path)
    try:
        yield encoder
    finally:
        encoder.ids.clear()
