"""Exact token counts of texts and of all their prefixes.

No piece of the vocabulary reaches from one word into the next, so the count
at a prefix follows from the count at the start of its last word:
``count[i] = count[start] + tokens(text[start:i])``.  Inside a word the counts
follow from each other: the last token of a prefix is the one piece ending
there that stays apart from the last token before it when the two are merged,
so ``tokens[i] = tokens[i - len(piece)] + 1``.  One pass over a word thus gives
all its counts, in memory for one number for each character.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.token_units import Remembered

SPACE = "▁"
TOKEN_LIMIT = 4096
#: Longer words seldom come again; their counts are not remembered.
LONGEST_REMEMBERED = 32
#: Pairs of tokens, and steps between states, remembered by a worker before it starts afresh.
MOST_PAIRS = 1_000_000
_PARTS = re.compile(f"{SPACE}+[^{SPACE}]*")


class PrefixCounter:
    """Token counts by a sentencepiece byte-pair model, without begin and end tokens."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_path)
        size = self._model.get_piece_size()
        pieces = [self._model.id_to_piece(i) for i in range(size)]
        if (any(SPACE in piece.lstrip(SPACE) for piece in pieces)
                or self._model.normalize(" ½  a ") != f"{SPACE * 2}½{SPACE * 2}a{SPACE}"):
            raise ValueError(f"{model_path}: words are not encoded on their own")
        self._scores = {piece: self._model.get_score(i) for i, piece in enumerate(pieces) if not (
            self._model.is_control(i) or self._model.is_unknown(i) or self._model.is_byte(i))}
        self._begun = {piece[:i] for piece in self._scores for i in range(len(piece) + 1)}
        self._apart: dict[tuple[str, str], bool] = {}
        self._forget_steps()
        self._tables = Remembered(lambda words: list(map(self._table, words)))

    def _forget_steps(self) -> None:
        #: By the longest begun piece that a text ends with: it, the whole pieces the text ends with, later states.
        self._states: dict[str, tuple[str, list[str], dict]] = {"": ("", [], {})}
        self._steps = 0

    def _step(self, state: tuple[str, list[str], dict], letter: str) -> tuple[str, list[str], dict]:
        """The state after one more character."""
        if self._steps >= MOST_PAIRS:
            self._forget_steps()
        begun = state[0] + letter
        while begun not in self._begun:
            begun = begun[1:]
        if begun not in self._states:
            pieces = [begun[i:] for i in range(len(begun)) if begun[i:] in self._scores]
            self._states[begun] = (begun, pieces, {})
        state[2][letter] = self._states[begun]
        self._steps += 1
        return self._states[begun]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two tokens gives these two again."""
        known = self._apart.get((left, right))
        if known is None:
            parts, edge, get = [*left, *right], len(left), self._scores.get
            while True:
                best, at = None, -1
                for i in range(len(parts) - 1):
                    score = get(parts[i] + parts[i + 1])
                    if score is not None and (best is None or score > best):
                        best, at = score, i
                if at < 0 or at == edge - 1:  # nothing to merge, or a merge over the edge
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                edge -= at < edge
            if len(self._apart) >= MOST_PAIRS:
                self._apart.clear()
            known = self._apart[left, right] = parts == [x for x in (left, right) if x]
        return known

    def _table(self, word: str) -> array:
        """Counts at all prefixes of a word given without the first of the spaces before it, which the model adds."""
        counts, last, state, apart = [0], [""], self._states[""], self._apart
        for end, letter in enumerate(SPACE + word, 1):
            state = state[2].get(letter) or self._step(state, letter)
            for piece in state[1]:
                begin = end - len(piece)
                fits = apart.get((last[begin], piece))
                if fits or fits is None and self._stay_apart(last[begin], piece):
                    counts.append(counts[begin] + 1)
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary, which is encoded by bytes
                counts.append(counts[-1] + len(letter.encode()))
                last.append(letter)
        return array("i", counts[1:])

    def _tables_of(self, words: list[str]) -> list[array]:
        if max(map(len, words)) <= LONGEST_REMEMBERED:
            return self._tables.of(words)
        short = iter(self._tables.of([word for word in words if len(word) <= LONGEST_REMEMBERED]))
        return [next(short) if len(word) <= LONGEST_REMEMBERED else self._table(word) for word in words]

    @staticmethod
    def _split(text: str) -> list[str]:
        if text[0] == " " or text[-1] == " " or "  " in text or SPACE in text:
            return [part[1:] for part in _PARTS.findall(SPACE + text.replace(" ", SPACE))]
        return text.split(" ")

    def count(self, text: str | None) -> int:
        return self.measure(text, 0)[0]

    def prefix_counts(self, text: str | None) -> list[int]:
        """The count of ``text[:i]`` for every ``i`` from 0 to its length."""
        if not text:
            return [0]
        words = self._tables_of(self._split(text))
        starts = accumulate((word[-1] for word in words), initial=0)
        counts = [start + count for start, word in zip(starts, words) for count in word]
        return [0, *counts[1:]]  # the model's own first space is no character of the text

    def measure(self, text: str | None, budget: int) -> tuple[int, int]:
        """The count of a text, and the characters of its longest prefix with at most ``budget`` tokens."""
        if not text:
            return 0, 0
        words = self._tables_of(self._split(text))
        total = sum(word[-1] for word in words)
        if total <= budget:
            return total, len(text)
        fitting = start = at = 0
        for word in words:
            if start + min(word) > budget:
                break
            if start + word[-1] <= budget:
                fitting = at + len(word) - 1
            else:
                fitting = max(at + i for i, count in enumerate(word) if start + count <= budget)
            start, at = start + word[-1], at + len(word)
        return total, fitting


@lru_cache(maxsize=2)
def prefix_counter(model_path: str) -> PrefixCounter:
    return PrefixCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fitting_chars`` of ``docs (doc_id, text)``.

    ``fitting_chars`` is the length of the longest prefix within the limit.  A
    null or empty text has no tokens.  Every row is counted on its own, so
    null and repeated ids are returned as they come.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            tokens, fitting = zip(*[counter.measure(text, limit) for text in texts]) if texts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_()), pa.array(fitting, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    text = F.col("text").cast("string")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
            .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"))
