"""Token ids of whole texts from a tokenizer file, with words encoded once per worker."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 250_000
_SPACE = r"[\pZ\s\v\x1C-\x1F\x85]"
# white space or marks in a row may form one piece; without them, a comma or full stop
# after a word and a line break are pieces of their own (İ has a mark in lower case)
_RUNS = rf"{_SPACE}{_SPACE}|([^\pL\pN]|İ)[,.]{_SPACE}|\x00"
_MARKS = "!#$%&*+,-./:;=?"  # no letters follow these in a piece that ends with them
_BESIDE_SPACE = re.compile(r" \s|\s ")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


class Letters(dict):
    """What a tokenizer's text steps make of each letter, as a table for ``str.translate``.

    A letter they don't keep in one piece with its neighbours becomes a line break.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def after(self, start: str, text: str) -> str:
        whole = start + text
        parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(whole) if self.normalizer else whole)
        return parts[0][0][len(start):] if len(parts) == 1 and parts[0][0].startswith(start) else "\n"

    def __missing__(self, point: int) -> str:
        self[point] = form = self.after("a", chr(point))
        return form


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    Byte-level and word-level vocabularies never join text across a single space, so a
    text is cut there and each different piece is encoded once. Vocabularies that keep
    spaces carry them at the start of the next piece; for those a text is cut only where
    the characters beside the space aren't white space. A file of any other kind encodes
    texts whole. The first ``CACHED_WORDS`` different pieces, among them nearly all
    frequent ones, stay in memory.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = ids("a b") == ids("a") + ids("b") and not ids(" ")
        self.leads_space = ids("a b") == ids("a") + ids(" b")
        self.cache: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        named = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = None
        if self.tokenizer.pre_tokenizer and not any(name.strip().isalpha() for name in named):
            self.letters = Letters(self.tokenizer)
            self.letters[ord(" ")] = self.letters.after("", " a")[:-1] if self.leads_space else "\n"

    def word_ids(self, piece: str) -> bytes | None:
        """Ids of a word of letters, after a space or not, and marks after it; null if it
        needs the full way."""
        if (word := piece.rstrip(_MARKS)) != piece:
            ids, marks = self.word_ids(word), piece[len(word):]
            if ids is not None and marks not in self.marks:
                self.marks[marks] = array("I", self.tokenizer.encode(marks, add_special_tokens=False).ids).tobytes()
            return None if ids is None else ids + self.marks[marks]
        if self.letters is None or not piece.removeprefix(" ").isalpha() or not unicodedata.is_normalized("NFC", piece):
            return None
        word = piece.translate(self.letters)
        return None if "\n" in word else array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text that may have white space or marks in a row."""
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        if not self.leads_space:
            return [text]
        if _BESIDE_SPACE.search(text):
            return _BEFORE_WORD.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def plain_pieces(self, texts: pa.Array) -> pa.ListArray:
        """Pieces of texts without such runs."""
        if self.drops_space:
            marks, steps = " ", [("\n", " "), (", ", " , "), (". ", " . ")]
        else:
            marks, steps = "\0", [("\n", "\0\n\0"), (" ", "\0 "), (",\0", "\0,\0"), (".\0", "\0.\0")]
        for old, new in steps:
            texts = pc.replace_substring(texts, old, new)
        return pc.split_pattern(texts, marks)

    def new_ids(self, words: list[str]) -> dict[str, bytes]:
        """Ids of pieces that aren't in memory."""
        found = {word: self.word_ids(word) for word in words}
        other = [word for word, encoded in found.items() if encoded is None]
        for at in range(0, len(other), 10_000):
            part = other[at:at + 10_000]
            for word, encoded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                found[word] = array("I", encoded.ids).tobytes()
        return found

    def joined_ids(self, cut: pa.ListArray) -> list[bytes]:
        """Ids of each list of pieces. Each different piece is looked up once."""
        numbered = cut.flatten().dictionary_encode()
        words, known = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), self.cache
        ids = np.empty(len(words), object)
        ids[:] = [known.get(word) for word in words]
        missing = np.flatnonzero(ids == None).tolist()
        found = self.new_ids([words[i] for i in missing])
        ids[missing] = [found[words[i]] for i in missing]
        if len(known) + len(found) <= CACHED_WORDS:
            known.update(found)
        # every piece's ids are copied from the ids of all words, end to end
        sizes, at = np.array([len(x) for x in ids], np.int64) // 4, numbered.indices.to_numpy()
        lengths, starts = sizes[at], (np.cumsum(sizes) - sizes)[at]
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths)
        places += np.arange(len(places))
        found = np.frombuffer(b"".join(ids), np.uint32)[places]
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])].tolist()
        return [found[start:end].tobytes() for start, end in zip(cuts, cuts[1:])]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text; null is an empty text."""
        whole = pc.fill_null(pa.array(texts, pa.string()), "")
        plain = pc.invert(pc.match_substring_regex(whole, _RUNS)).to_numpy(zero_copy_only=False) & (self.drops_space or self.leads_space)
        found = np.empty(len(whole), object)
        found[plain] = self.joined_ids(self.plain_pieces(whole.filter(plain)))
        others = [self.pieces(text) for text in whole.filter(~plain).to_pylist()]
        found[~plain] = self.joined_ids(pa.array(others, pa.list_(pa.string())))
        return found.tolist()


@cache
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker; its word cache lasts from task to task."""
    return Encoder(path)
