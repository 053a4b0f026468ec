"""Token ids of many texts at once, with each distinct word tokenized once."""

from __future__ import annotations

import string
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words remembered per Python worker; once there are more, only those of the last texts are kept.
_REMEMBERED = 400_000
# Characters of the longest word that is remembered; text without white space counts as one word.
_LONGEST = 60
# Marks that stay together after letters. An apostrophe isn't one: it may belong to the letters behind it.
_MARKS = string.punctuation.replace("'", "")


class _Letters(dict):
    """The tokenizer's own form of each letter, for ``str.translate``; a blank stands for any other character."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normal = self._tokenizer.normalizer.normalize_str(chr(code))
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str("a" + normal)
        self[code] = len(parts) == 1 and parts[0][0][1:] or " "  # white space leaves nothing behind the "a"
        return self[code]


def _runs(ids: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` with the numbers ``at``, one after another, and their ends; run i of ``ids`` ends at ``ends[i]``."""
    size = np.diff(ends, prepend=0)[at]
    to = np.cumsum(size)
    source = np.repeat(ends[at] - to, size)
    source += np.arange(len(source))
    return ids[source], to


class WordTokenizer:
    """A tokenizer that drops white space and so treats each word alone.

    For such a tokenizer the ids of a text are those of its words, one after another.
    ``path`` names a file of the ``tokenizers`` library whose pre-tokenizer splits letters
    from other characters and whose normalizer composes characters and lowers case. Strings of
    special tokens in a text become those tokens, as in the tokenizer's own call.
    """

    def __init__(self, path: str):
        self._all = Tokenizer.from_file(path)
        self._model = self._all.model
        self._letters = _Letters(self._all)
        self._known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """Letters, perhaps with marks at their end, go straight to the model; any other word through all steps."""
        letters = word.rstrip(_MARKS)
        plain = letters.translate(self._letters)
        if " " in plain or not unicodedata.is_normalized("NFC", letters):
            ids = self._all.encode(word, add_special_tokens=False).ids
        else:
            ids = [t.id for part in (plain, word[len(letters) :]) if part for t in self._model.tokenize(part)]
        return np.array(ids, "<u4").tobytes()

    def _ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in one array, and where each word's ids end in it."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, words))
        for i, word in enumerate(words):
            if found[i] is None:
                found[i] = self._word(word)
                if len(word) <= _LONGEST:
                    self._known[word] = found[i]
        if len(self._known) > _REMEMBERED:
            self._known = {word: ids for word, ids in zip(words, found) if len(word) <= _LONGEST}
        return np.frombuffer(b"".join(found), "<u4"), np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's ids start and end in it; a null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        word = coded.dictionary
        # Case and marks at the end are taken off first, so that "The", "the," and "the" are looked up as one.
        letters = pc.ascii_rtrim(word, _MARKS)
        plain = pc.and_(pc.string_is_ascii(word), pc.ascii_is_alpha(letters))
        start = pc.if_else(plain, pc.ascii_lower(letters), word)
        marks = pc.if_else(plain, pc.ascii_ltrim(word, string.ascii_letters), pa.scalar("", pa.large_string()))
        parts = pa.concat_arrays([start, marks]).dictionary_encode()
        ids, ends = _runs(*self._ids(parts.dictionary), parts.indices.to_numpy().reshape(2, -1).T.ravel())
        ids, ends = _runs(ids, ends[1::2], coded.indices.to_numpy())
        return ids, np.concatenate(([0], ends))[np.asarray(words.offsets) - words.offsets[0].as_py()]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordTokenizer(path)
