"""Texts as arrays of characters, for character n-gram models."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Characters handled at a time; a longer text is a chunk of its own.
CHUNK_CHARACTERS = 500_000


@cache
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@cache
def symbols() -> np.ndarray:
    """For every code point, one of 32 symbols (5 bits).

    1-26: lower-case Latin letters without accents; 27: any capital; 28: other letters;
    29: digits; 30: white space; 31: marks of ordinary prose; 0: everything else.
    """
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            base = unicodedata.normalize("NFD", c)[0] if i > 127 else c
            table[i] = 27 if c.isupper() else ord(base) - 96 if "a" <= base <= "z" else 28
        elif c.isdigit():
            table[i] = 29
        elif c.isspace():
            table[i] = 30
        elif c in ".,;:?!'\"()-’“”«»–—":
            table[i] = 31
    return table


@cache
def lower_case() -> np.ndarray:
    """For every code point, that of its lower-case form (the first, where there are several)."""
    return np.array([ord(chr(i).lower()[0]) for i in range(0x110000)], np.uint32)


@cache
def word_parts() -> np.ndarray:
    """For every code point: 0 white space, 1 part of a word, 2 a word by itself.

    Letters of scripts that put no spaces between words (Thai to Khmer, Chinese, Japanese) stand alone.
    """
    table = np.full(0x110000, 2, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isspace():
            table[i] = 0
        elif c.isalnum() or unicodedata.category(c)[0] == "M":
            table[i] = 1
    for first, end in ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x2E80, 0xA4D0), (0xF900, 0xFB00), (0x20000, 0x40000)):
        table[first:end][table[first:end] == 1] = 2
    return table


def chunks(column: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    """Runs of rows ``(first, end, texts)`` holding about :data:`CHUNK_CHARACTERS`; null is empty."""
    first, held, texts = 0, 0, []
    for i, value in enumerate(column):
        texts.append(value.as_py() or "")
        held += len(texts[-1])
        if held >= CHUNK_CHARACTERS:
            yield first, i + 1, texts
            first, held, texts = i + 1, 0, []
    if texts:
        yield first, first + len(texts), texts


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, each with a space before and after, and their starts."""
    codes = np.frombuffer("".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4")
    return codes, np.r_[0, np.cumsum([len(text) + 2 for text in texts])[:-1]].astype(np.int64)
