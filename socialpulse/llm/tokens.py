"""Whole texts to token ids with a public tokenizer file, one encoding per distinct word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from itertools import chain, filterfalse
from typing import TYPE_CHECKING

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: A space before more white space or the end may belong to a longer run, so no cut there.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_SPACE = re.compile(r" (?=\S)")
#: Marks a text's first word, which has no space before it; no valid text holds a lone surrogate.
_FIRST = "\ud800"
#: New pieces encoded as one text.
_GROUP = 50
#: Latin letters, without the one whose lower-case form is two characters.
_LATIN = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c not in "ªµº\u0130")
#: Marks never join the word before them (but for the apostrophe): the ids of "word," are those of "word" and of ",".
_LATIN_WORD = re.compile(f"([{_LATIN}]+)([!-&(-/:-@[-`{{-~]*)")


def load_tokenizer(spark: SparkSession, file_name: str, folder: str | None = None) -> Broadcast:
    """A tokenizer file (about 2 MB) sent to every executor; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids, remembering the ids of up to ``cache_words`` words.

    Both tokenizer kinds used here (byte-level and word-end BPE) split a text before every
    single space that a word follows and never merge across such a split.  So the ids of a
    text are those of its pieces, one after the other, and each distinct piece is encoded
    once.  Special tokens written out in a text are ordinary text.
    """

    _of_process: dict[tuple[int, bool], WordEncoder] = {}

    def __init__(self, definition: str, keep_spaces: bool, cache_words: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.keep_spaces = keep_spaces
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}
        # Tokens that open a piece with its space, or that close a word.
        vocabulary = self.tokenizer.get_vocab()
        self.marks = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.marks[i] = token.startswith("Ġ") if keep_spaces else token.endswith("</w>")
        # Normalizing takes nearly half the time of a new word, and only puts Latin letters in lower case.
        self.plain = None
        normalizer = self.tokenizer.normalizer
        if not keep_spaces and normalizer and normalizer.normalize_str(_LATIN) == _LATIN.lower():
            self.plain = Tokenizer.from_str(definition)
            self.plain.encode_special_tokens = True
            self.plain.normalizer = normalizers.Sequence([])
            self.plain.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )

    @classmethod
    def shared(cls, definition: str, keep_spaces: bool) -> WordEncoder:
        """The encoder of this Python worker, kept from task to task."""
        key = (hash(definition), keep_spaces)
        if key not in cls._of_process:
            cls._of_process[key] = cls(definition, keep_spaces)
        return cls._of_process[key]

    def _pieces(self, text: str) -> list[str]:
        if not self.keep_spaces:
            return text.replace("\n", " ").split(" ")
        pieces = _WORD_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        pieces[0] = _FIRST + pieces[0]
        return pieces

    def _learn_latin(self, pieces: list[str]) -> list[str]:
        """Remembers new pieces of Latin letters, with or without marks behind; returns the others."""
        latin, others = [], []
        for piece in pieces:
            if found := _LATIN_WORD.fullmatch(piece):
                latin.append((piece, found[1].lower(), found[2]))
            else:
                others.append(piece)
        known = self.known
        self._learn_jointly(self.plain, list({word for _, word, _ in latin if word not in known}))
        self._learn_each(list({marks for _, _, marks in latin if marks not in known}))
        known.update([(piece, known[word] + known[marks]) for piece, word, marks in latin])
        return others

    def _learn(self, pieces: list[str]) -> None:
        """Remembers the ids of new pieces, many of which are encoded as one text."""
        if self.plain:
            pieces = self._learn_latin(pieces)
        if self.keep_spaces:
            single = [" " in p or p.startswith(_FIRST) for p in pieces]
        else:
            single = [not p.isalpha() for p in pieces]
        self._learn_jointly(self.tokenizer, [p for p, alone in zip(pieces, single) if not alone])
        self._learn_each([p for p, alone in zip(pieces, single) if alone])

    def _learn_each(self, pieces: list[str]) -> None:
        for start in range(0, len(pieces), 10_000):
            part = texts = pieces[start : start + 10_000]
            if self.keep_spaces:
                texts = [p[1:] if p.startswith(_FIRST) else " " + p for p in part]
            self.known.update((piece, array("I", e.ids).tobytes()) for piece, e in zip(part, self._encode(texts)))

    def _learn_jointly(self, tokenizer: Tokenizer, pieces: list[str]) -> None:
        """Remembers the ids of ``pieces``, of which :data:`_GROUP` are encoded as one text."""
        rest = []
        groups = [pieces[i : i + _GROUP] for i in range(0, len(pieces), _GROUP)]
        for group, e in zip(groups, tokenizer.encode_batch_fast([" " + " ".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            marked = 4 * np.flatnonzero(self.marks[ids])
            # Every piece has at least one mark, so equal numbers mean exactly one each.
            if len(marked) != len(group):
                rest += group
                continue
            cuts = [*marked.tolist(), 4 * len(ids)] if self.keep_spaces else [0, *(marked + 4).tolist()]
            data = ids.tobytes()
            self.known.update((piece, data[a:b]) for piece, a, b in zip(group, cuts, cuts[1:]))
        self._learn_each(rest)

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, four bytes each; none for null."""
        if len(self.known) > self.cache_words:
            self.known.clear()
        split = [self._pieces(text) if text else [] for text in texts]
        self._learn(list(set(filterfalse(self.known.__contains__, chain.from_iterable(split)))))
        look_up = self.known.__getitem__
        return [b"".join(map(look_up, pieces)) for pieces in split]
