"""Token ids of a lower-casing word BPE, several times faster than encoding whole texts.

The vocabulary file is that of a ``tokenizers`` model whose pre-tokens never cross white
space.  A text is therefore cut at white space and every distinct piece is encoded once
per Python worker; the ids are those that the ``tokenizers`` library gives for the text.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Marks the end of a word inside the byte-pair encoder; pieces that hold it take the slow path.
WORD_END = "\0"
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Pieces kept per worker, and their greatest length in bytes; all others are encoded each time
# they occur.  A full cache takes less than 100 MB, also for scripts written without spaces.
CACHED_PIECES = 300_000
LONGEST_CACHED = 40


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


def _ranks(model: dict) -> dict[bytes, int]:
    """Byte strings and ids of the vocabulary, with ``WORD_END`` for the end-of-word suffix."""
    suffix, to_byte = model["end_of_word_suffix"], byte_characters()
    ranks = {}
    for token, number in model["vocab"].items():
        stem = token.removesuffix(suffix)
        if stem and all(c in to_byte for c in stem) and number < len(model["merges"]) + 512:
            ranks[bytes(to_byte[c] for c in stem) + WORD_END.encode() * (stem != token)] = number
    return ranks


class WordBpe(dict):
    """Maps pieces of UTF-8 text without ASCII white space to their ids (unsigned 16-bit)."""

    def __init__(self, path: str):
        super().__init__()
        self.path = path
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.specials = [token["content"] for token in parts["added_tokens"]]
        self.words = tiktoken.Encoding(
            "words", pat_str=f"[^{WORD_END}]*{WORD_END}", mergeable_ranks=_ranks(parts["model"]), special_tokens={}
        )

    @functools.cached_property
    def whole(self) -> Tokenizer:
        """The library's own encoder, loaded only for texts that need it."""
        return Tokenizer.from_file(self.path)

    def __missing__(self, piece: bytes) -> bytes:
        packed = array("H", self._ids(piece.decode("utf-8", "replace"))).tobytes()
        if len(piece) <= LONGEST_CACHED and len(self) < CACHED_PIECES:
            self[piece] = packed
        return packed

    def _ids(self, text: str) -> list[int]:
        word = text.isalpha()
        if not word and (WORD_END in text or any(map(text.__contains__, self.specials))):
            return self.whole.encode(text, add_special_tokens=False).ids
        if text.isascii():
            text = text.lower()
        else:
            # One character at a time: a final sigma has no form of its own here.
            text = "".join([c.lower() for c in unicodedata.normalize("NFC", text)])
            word = text.isalpha()
        if not word:
            text = WORD_END.join(PRE_TOKEN.findall(text))
        return self.words.encode_ordinary(text + WORD_END) if text else []

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a whole text, without special tokens around it."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), np.uint16)


@functools.lru_cache(1)
def load(path: str) -> WordBpe:
    """The encoder of a vocabulary file, kept for the life of the Python worker."""
    return WordBpe(path)
