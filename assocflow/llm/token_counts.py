"""Token counts of whole texts under a byte-level byte-pair vocabulary.

A text is cut into pre-tokens, and every distinct pre-token is merged once per worker.  The
merging is synchronous over many pre-tokens: their symbols lie in one ragged array, and each
step applies every sequence's own lowest-ranked pair wherever it occurs.  A merge can only
create pairs of a higher rank, so this gives the same symbols as merging one pair at a time.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from assocflow.llm.ragged import BLOCK_BYTES
from assocflow.llm.tables import documents, map_arrow

#: How byte-level vocabularies cut a text into pre-tokens before any merge.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
#: Distinct pre-tokens whose counts a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
_NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Merge ranks of a vocabulary, searchable for whole arrays of symbol pairs."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        ids = model["vocab"]
        self._size = max(ids.values()) + 1
        self._byte_ids = np.array([ids[s] for s in byte_symbols()], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * self._size + ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NO_RANK)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each piece once no pair of neighbours can be merged."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        symbols = self._byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            pair = np.flatnonzero(owner[:-1] == owner[1:])
            if not len(pair):
                break
            rank, of = self._rank(symbols[pair], symbols[pair + 1]), owner[pair]
            first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(of)]))
            chosen = (rank == lowest) & (rank != _NO_RANK)
            at, rank = pair[chosen], rank[chosen]
            # In a run of one repeated symbol the pairs overlap: every second one is merged.
            run = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(rank) != 0)][: len(at)])
            apart = (np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0
            at, rank = at[apart], rank[apart]
            symbols[at] = self._merged[rank]
            counts -= np.bincount(owner[at], minlength=len(pieces))
            growing = np.zeros(len(pieces), bool)
            growing[owner[at]] = True
            stay = growing[owner]
            stay[at + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return counts


def recent_letters() -> frozenset[str]:
    """Letters and numbers so new that libraries may still differ on whether they are any."""
    known = regex.compile(r"[\p{L}\p{N}]")
    unassigned = (chr(i) for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i)) == "Cn")
    return frozenset(filter(known.match, unassigned))


class TokenCounter:
    """Counts tokens of texts; remembers the pre-tokens it has merged."""

    def __init__(self, vocabulary: str) -> None:
        definition = json.loads(vocabulary)
        self._merges = MergeTable(definition)
        self._known: dict[str, int] = {}
        self._pre_token = regex.compile(PRE_TOKEN)
        self._recent = recent_letters()
        self._later = re.compile(f"[{min(self._recent)}-\U0010ffff]")
        self._library = ByteLevel(add_prefix_space=False)
        added = [t["content"] for t in definition["added_tokens"]]
        self._added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not self._later.search(text) or self._recent.isdisjoint(text):
            return self._pre_token.findall(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]

    def count(self, texts: list[str]) -> list[int]:
        whole, pieces = [0] * len(texts), []
        for i, text in enumerate(texts):
            if self._added and self._added.search(text):
                parts = self._added.split(text)
                whole[i] = len(parts) - 1
                pieces.append([p for part in parts for p in self._pieces(part)])
            else:
                pieces.append(self._pieces(text))
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set().union(*pieces).difference(self._known))
        if new:
            self._known.update(zip(new, self._merges.count([p.encode() for p in new]).tolist()))
        return [n + sum(map(self._known.__getitem__, p)) for n, p in zip(whole, pieces)]


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a byte-level vocabulary file.  Strings of its added tokens
    count as one token each wherever they stand in a text.  A null text counts as an empty one:
    0 bytes and 0 tokens.  Repeated rows and null ids are returned as they come.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(vocabulary)
        if counter is None:
            counter = _counters[vocabulary] = TokenCounter(shared.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            block, counts = np.cumsum(size) // BLOCK_BYTES, []
            for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(block)) + 1):
                if len(part):
                    counts += counter.count(texts.slice(part[0], len(part)).to_pylist())
            n = np.array(counts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(n), pa.array(n > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return map_arrow(docs.select("doc_id", "text"), step, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the documents, to plan context lengths and training budgets."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(documents(spark, folder), vocabulary)
