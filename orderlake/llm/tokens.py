"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-level BPE splits a text into words before it merges bytes, and a single
space between two other characters always begins a new word. Texts can therefore
be cut there, and the ids of the cuts joined, without changing the result.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path
from struct import pack

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Every document ends with this id.
END = 0

#: Words that a worker gathers before it forgets those not seen since the last time.
REMEMBERED = 600_000

#: White space other than single spaces and line feeds, and the character used as a mark.
_UNEVEN = ("  ", " \n", "\n ", "\n\n", "\0", *(
    char for char in map(chr, range(0x3001)) if char.isspace() and char not in " \n"))
_WORD_START = re.compile(r"(?<=\S)(?= \S)")

#: Latin letters, and the marks after them: each is split no further before bytes merge.
#: An apostrophe is not among the marks, since it may begin a contraction.
_LETTERS = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\\[-`{-~]*)").fullmatch

#: How byte-level vocabularies spell the space and the letters beyond ASCII.
_SPELLING = {code: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
             for code in (0x20, *range(0xC0, 0x250))}


def load_spec(path: str) -> str:
    """The tokenizer file's text, read where the job starts and sent to workers."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """This worker's encoder, kept between tasks."""
    return Encoder(spec)


class Words(dict[str, bytes]):
    """Ids of words as little-endian unsigned 32-bit integers, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self._encode(word)
        self[word] = found
        return found

    def _encode(self, word: str) -> bytes:
        plain = _LETTERS(word)
        if not plain:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif plain[2]:
            # The marks after a letter are a word of their own.
            return self[plain[1]] + self[plain[2]]
        else:
            ids = [token.id for token in self.model.tokenize(word.translate(_SPELLING))]
        return pack(f"<{len(ids)}I", *ids)

    def forget(self) -> None:
        """Keep only the words seen since the last time, until they are asked for again."""
        self.older = dict(self)
        self.clear()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer itself does."""

    def __init__(self, spec: str) -> None:
        # A task has one core; the tokenizer's own threads would contend with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.words = Words(self.tokenizer)
        #: Tokens that count wherever they stand, also inside words.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text counts as empty."""
        found = []
        for text in texts:
            if len(self.words) > REMEMBERED:
                self.words.forget()
            text = text or ""
            if any(map(text.__contains__, self.added)):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                found.append(pack(f"<{len(ids)}I", *ids))
            else:
                found.append(b"".join(map(self.words.__getitem__, self._cut(text))))
        return found

    @staticmethod
    def _cut(text: str) -> list[str]:
        if any(map(text.__contains__, _UNEVEN)):
            return _WORD_START.split(text)
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
