"""Token ids of whole texts, encoding each distinct piece of a word only once.

Most distinct words of a corpus are a known word in another case or before
other punctuation. So words are split where the vocabulary splits them too,
between a letter and the punctuation after it, and ASCII words are put in
lower case where it ignores case.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitchline.llm import texts

#: Pieces whose ids a task's process remembers; it starts anew beyond them, which bounds its memory.
MAX_PIECES = 1_000_000
_RUN_BYTES = 8 << 20
_MARK = "\x01"
_LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
#: Punctuation right after a letter.
_EDGE = re.compile(f"[{re.escape(string.punctuation)}](?<=[{_LETTERS}].)")


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the default vocabulary in ``folder`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _gather(ids: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids at some places one after another, and where each place's ids begin (one more entry at the end)."""
    lengths = starts[places + 1] - starts[places]
    at = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.arange(at[-1]) + np.repeat(starts[places] - at[:-1], lengths)], at


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, which must be at the same path on every machine."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, so that words have the same ids in any text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        a, b, both = (self._encode(x) for x in ("ab", "cd", "ab \n cd"))
        if a + b != both:
            raise ValueError(f"{path}: ids of a word depend on the white space around it")
        self.mark = self._encode(_MARK)
        # words that hold a special token stay as they are
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) or "(?!)", re.IGNORECASE)
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normalizer is not None and \
            normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        pairs = [*(x + "." for x in _LETTERS), *("a" + x for x in string.punctuation)]
        self.splits_edges = splitter is not None and all(len(splitter.pre_tokenize_str(pair)) == 2 for pair in pairs)
        self._forget()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: plain ones in one text, a mark after each, and those that hold the mark alone."""
        plain = [p for p in pieces if _MARK not in p]
        found = []
        for i in range(0, len(plain), 20_000):
            ids = np.array(self._encode(f" {_MARK} ".join([*plain[i:i + 20_000], ""])), np.uint32)
            ends = np.flatnonzero(ids == self.mark[0])
            found.append((np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)))
        for p in (odd := [p for p in pieces if _MARK in p]):
            ids = np.array(self._encode(p), np.uint32)
            found.append((np.array([len(ids)]), ids))
        self.places.update(zip([*plain, *odd], range(len(self.places), len(self.places) + len(pieces)), strict=True))
        lengths = np.concatenate([n for n, _ in found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, *(ids for _, ids in found)])

    def _split(self, lines: str) -> str:
        return _EDGE.sub(r" \g<0>", lines) if self.splits_edges else lines

    def _spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without ASCII white space, and where each word's ids begin (one more entry at the end)."""
        if not words:
            return self.ids[:0], np.zeros(1, np.int64)
        lines = "\n".join([w.lower() if w.isascii() else w for w in words] if self.ignores_case else words)
        if self.special.search(lines):
            lines = "\n".join([w if self.special.search(w) else self._split(line)
                               for w, line in zip(words, lines.split("\n"), strict=True)])
        else:
            lines = self._split(lines)
        gaps = np.frombuffer(lines.encode(), np.uint8)
        last = np.flatnonzero(gaps[(gaps == ord(" ")) | (gaps == ord("\n"))] == ord("\n"))
        pieces = lines.replace("\n", " ").split(" ")
        new = set(pieces).difference(self.places)
        if len(self.places) + len(new) > MAX_PIECES:
            self._forget()
            new = set(pieces)
        if new:
            self._learn(sorted(new))
        places = np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))
        ids, at = _gather(self.ids, self.starts, places)
        return ids, at[np.concatenate([[0], last + 1, [len(pieces)]])]

    def _words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a column's distinct words, where each begins, the column as word numbers, and where each row begins."""
        split = pc.ascii_split_whitespace(column.fill_null("").cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        rows = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        return *self._spell(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy(), rows.astype(np.int64)

    def _slices(self, column: pa.Array):
        for first, _, offsets in texts.runs(column, _RUN_BYTES):
            yield column.slice(first, len(offsets) - 1)

    def lengths(self, column: pa.Array) -> np.ndarray:
        """Number of ids of each text; 0 for null."""
        out = [np.zeros(0, np.int64)]
        for part in self._slices(column):
            _, starts, words, rows = self._words(part)
            out.append(texts.row_sums(np.diff(starts)[words], rows).astype(np.int64))
        return np.concatenate(out)

    def encode(self, column: pa.Array):
        """For runs of whole texts: all their ids, and where each text's ids begin (one more entry at the end)."""
        for part in self._slices(column):
            ids, starts, words, rows = self._words(part)
            ids, at = _gather(ids, starts, words)
            yield ids, at[rows]
