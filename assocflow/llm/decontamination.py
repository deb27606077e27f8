"""Benchmark decontamination: a prefix-filtered join of document words with benchmark windows.

A window is contained in a document only if its rarest shingle is, so that shingle alone serves
as the window's prefix.  Documents are searched for prefix shingles; each hit fixes where the
window would have to start, which must leave room for it inside the document, and the words
there are compared with the window's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.llm.ragged import NOT_ALPHANUMERIC, ByteHashes, mix, ranges, split_words, text_blocks
from assocflow.llm.tables import documents, map_arrow
from assocflow.sources.tables import read_table
from assocflow.workdir import cut_lineage

WINDOW_WORDS = 13
#: A document is contaminated if one word in this many, or more, lies in a benchmark window.
HIT_SHARE = 20
#: Benchmark text that is searched for at once; a larger benchmark takes further passes.
BLOCK_TEXT_BYTES = 8 << 20


def _words(block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block of texts, A-Z lower-cased, and the row of each."""
    starts, ends, row = split_words(block, NOT_ALPHANUMERIC)
    return ByteHashes(block, fold_case=True).of(starts, ends) if len(starts) else np.empty(0, np.uint64), row


def _shingles(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """A hash for every two neighbouring words; a text's last word stands alone."""
    after = np.zeros_like(words)
    if len(words):
        same = row[1:] == row[:-1]
        after[:-1][same] = words[1:][same]
    return mix(words ^ mix(after + np.uint64(1)))


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` that occur in ``sorted_keys``, and the first place of each there."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    found = np.flatnonzero(sorted_keys[at] == keys)
    return found, at[found]


@dataclass
class BenchmarkIndex:
    """The windows of some benchmark items, as positions in one array of their words."""

    item_ids: list[str]
    words: np.ndarray
    item: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray

    @staticmethod
    def build(item_ids: list[str], texts: list[str | None]) -> BenchmarkIndex:
        words, items, first = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        for block in text_blocks(pa.array(texts, pa.string())):
            found, row = _words(block)
            words.append(found)
            items.append(row + block.first)
        word, item = np.concatenate(words), np.concatenate(items)
        count = np.bincount(item, minlength=len(texts))
        begin = np.cumsum(count) - count
        length = np.minimum(count, WINDOW_WORDS)
        windows = np.where(count > 0, count - length + 1, 0)
        return BenchmarkIndex(item_ids, word, item, ranges(begin, windows), np.repeat(length, windows), _shingles(word, item))

    def with_prefixes(self, frequency: np.ndarray) -> WindowSearch:
        """Order the shingles of each window by rarity, to search for the rarest one.

        ``frequency`` tells how common the shingle at each word is.  A window's shingles are the
        pairs of neighbours inside it; a window of one word is searched for by that word.
        """
        pairs = np.maximum(self.lengths - 1, 1)
        position = ranges(self.starts, pairs)
        window = np.repeat(np.arange(len(pairs)), pairs)
        rarest = position[np.lexsort((position, frequency[position], window))][np.cumsum(pairs) - pairs]
        single = self.lengths == 1
        key = np.where(single, self.words[self.starts], self.shingles[rarest])
        order = np.lexsort((key, single))
        return WindowSearch(
            self, key[order], self.starts[order], self.lengths[order], (rarest - self.starts)[order], int((~single).sum())
        )


@dataclass
class WindowSearch:
    """Windows sorted by prefix: first those found by a shingle, then those of a single word."""

    index: BenchmarkIndex
    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    by_shingle: int

    def matches(self, words: np.ndarray, row: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin among ``words``, and which; ``ends`` closes the document of each row."""
        places, windows = [], []
        for lo, hi, keys in (
            (0, self.by_shingle, _shingles(words, row)),
            (self.by_shingle, len(self.keys), words),
        ):
            own = self.keys[lo:hi]
            at, first = _find(own, keys)
            same = np.searchsorted(own, keys[at], "right") - first
            window = ranges(first + lo, same)
            place = np.repeat(at, same) - self.offsets[window]
            # The window must begin and end within the document that holds its prefix.
            begin = np.concatenate([[0], ends[:-1]])[np.repeat(row[at], same)]
            fits = (place >= begin) & (place + self.lengths[window] <= np.repeat(ends[row[at]], same))
            place, window = place[fits], window[fits]
            for step in range(WINDOW_WORDS):
                inside = step < self.lengths[window]
                equal = ~inside
                equal[inside] = words[place[inside] + step] == self.index.words[self.starts[window[inside]] + step]
                place, window = place[equal], window[equal]
            places.append(place)
            windows.append(window)
        return np.concatenate(places), np.concatenate(windows)


def _frequencies(docs: DataFrame, index: BenchmarkIndex) -> np.ndarray:
    """How often the shingle at each word of the benchmark occurs in all documents."""
    distinct, of_word = np.unique(index.shingles, return_inverse=True)
    wanted = docs.sparkSession.sparkContext.broadcast(distinct)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                count += np.bincount(_find(wanted.value, _shingles(*_words(block)))[1], minlength=len(count))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some])], ["at", "n"])

    counted = map_arrow(docs.select("text"), step, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(distinct), np.int64)
    frequency[counted["at"].to_numpy()] = counted["n"].to_numpy()
    return frequency[of_word]


def _edges(hit: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every unbroken stretch of hit words within a document."""
    linked = hit[1:] & hit[:-1] & (row[1:] == row[:-1])
    return np.flatnonzero(hit & ~np.r_[False, linked]), np.flatnonzero(hit & ~np.r_[linked, False])


def _search(found: DataFrame, search: WindowSearch, final: bool) -> DataFrame:
    """Add the windows of one part of the benchmark to what was ``found`` before.

    The texts are returned only if another part follows, which has to read them again.
    """
    shared = found.sparkSession.sparkContext.broadcast(search)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = batch.slice(block.first, block.rows)
                words, row = _words(block)
                count = np.bincount(row, minlength=block.rows)
                ends = np.cumsum(count)
                begins = (ends - count).tolist()
                place, window = search.matches(words, row, ends)
                depth = np.bincount(place, minlength=len(words) + 1) - np.bincount(place + search.lengths[window], minlength=len(words) + 1)
                hit = np.cumsum(depth[: len(words)]) > 0
                items = [set(i) for i in rows.column("items").to_pylist()]
                for r, spans in enumerate(rows.column("spans").to_pylist()):
                    for s in spans:
                        hit[begins[r] + s["start"] : begins[r] + s["end"]] = True
                for r, i in {*zip(row[place].tolist(), search.index.item[search.starts[window]].tolist())}:
                    items[r].add(search.index.item_ids[i])
                spans = [[] for _ in range(block.rows)]
                first, last = _edges(hit, row)
                for r, a, b in zip(row[first].tolist(), first.tolist(), last.tolist()):
                    spans[r].append({"start": a - begins[r], "end": b + 1 - begins[r]})
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.nulls(block.rows, pa.string()) if final else rows.column("text"),
                        pa.array(count.astype(np.int64)),
                        pa.array(spans, span),
                        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                    ],
                    ["doc_id", "text", "n_words", "spans", "items"],
                )

    return map_arrow(found, step, "doc_id long, text string, n_words long, spans array<struct<start:long,end:long>>, items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans and items per document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  A window is 13 consecutive
    words of an item, or all words of a shorter one.  ``spans`` are the merged stretches of words
    (start, end) that lie in any occurrence of a window, ``n_hit`` counts those words and
    ``items`` lists the items with such windows, sorted as strings.  ``contaminated`` needs a
    hit word, and one in 20 words or more.

    Null and empty texts have no words, so as documents they are never contaminated and as items
    never found.  An item without item_id is listed as an empty string.  Repeated rows of either
    table are allowed.
    """
    parts = max(1, -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_TEXT_BYTES))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    found = docs.select(
        "doc_id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.expr("CAST(array() AS array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("CAST(array() AS array<string>)").alias("items"),
    )
    for part in range(parts):
        # As many parts as keep each one below the size limit: only one part is held at a time.
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        index = BenchmarkIndex.build(some["item_id"].to_pylist(), some["text"].to_pylist())
        if part:
            found = cut_lineage(found, "contamination")
        found = _search(found, index.with_prefixes(_frequencies(docs, index)), part + 1 == parts)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
        "spans",
        "items",
    )


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the documents that hold benchmark passages, so that a model never trains on them."""
    return find_contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
