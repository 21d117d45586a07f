"""Token ids of byte-level BPE files, as the tokenizers library gives them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of texts that are encoded together.
BLOCK = 1 << 20
#: How byte-level pre-tokenizers split texts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of white space that overflow the stack of tiktoken's patterns are far longer than this.
_LONG_SPACE = re.compile(r"\s{10000}")
#: Without these, a text splits before each of its spaces.
_SPACE = r"[\t-\r\x{85}\p{Z}]"
UNLIKE_WORDS = rf"^ |^$|{_SPACE} | {_SPACE}| $"


def _byte_of_letter() -> dict[str, int]:
    """Vocabularies write printable bytes as their Latin-1 letter and the others, in order, as letters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteTokenizer:
    """Encodes with tiktoken, several times as fast as the library that the file is for.

    Both give the same ids where a file holds plain byte-level BPE whose ids
    rise in the order of merges.  Other files are left to their own library, and
    so are texts with the strings of special tokens or very long white space.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        spec = json.loads(self._library.to_str())
        self._special = [token["content"] for token in spec["added_tokens"]]
        self._fast = self._same_in_tiktoken(spec)

    def _same_in_tiktoken(self, spec: dict):
        from tiktoken import Encoding

        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split["use_regex"]
                 and not split["add_prefix_space"] and not spec["normalizer"] and not spec["truncation"]
                 and not spec["padding"] and not any(model.get(option) for option in (
                     "dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
        if not plain:
            return None
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        letters = _byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in model["vocab"].items()
                 if token not in self._special}
        if merged != sorted(merged) or len(ranks) != len(merged) + 256:
            return None
        self._leads = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._leads[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _left_to_library(self, text: str) -> bool:
        return self._fast is None or any(x in text for x in self._special) or bool(_LONG_SPACE.search(text))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without any that a template would add."""
        if self._left_to_library(text):
            ids = self._library.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, dtype="<u4")

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text; a word that texts of a block share is encoded once."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[np.ndarray]:
        unlike = pc.match_substring_regex(pa.array(texts, pa.string()), UNLIKE_WORDS).to_pylist()
        in_words = [not odd and not self._left_to_library(text) for text, odd in zip(texts, unlike)]
        by_words = self._encode_words([text for text, split in zip(texts, in_words) if split])
        for text, split in zip(texts, in_words):
            yield next(by_words) if split else self.encode(text)

    def _encode_words(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not texts:
            return
        words = pc.split_pattern(pa.array(texts, pa.string()), " ")
        edges, coded = words.offsets.to_numpy(), words.values.dictionary_encode()
        # Every word but a text's first takes the space before it; only there do tokens begin with one.
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")
        ids = np.array(self._fast.encode_ordinary(" " + distinct[0].as_py()), dtype="<u4")
        begins = np.flatnonzero(self._leads[ids])
        firsts = [self._fast.encode_ordinary(text.split(" ", 1)[0]) for text in texts]
        counts = np.concatenate([np.diff(begins, append=len(ids)), [len(first) for first in firsts]])
        ids = np.concatenate([ids, *[np.array(first, dtype="<u4") for first in firsts]])
        begins = np.cumsum(counts) - counts
        which = coded.indices.to_numpy().copy()
        which[edges[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        ends = np.cumsum(counts[which])
        places = np.repeat(begins[which] - ends + counts[which], counts[which]) + np.arange(ends[-1])
        yield from np.split(ids[places], ends[edges[1:-1] - 1])


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)
