"""Token ids of documents in ORC files, ordered by document id.

ORC keeps the ids of a stripe in run-length encoded integer streams, indexes every few thousand
rows by smallest and largest document id, and holds Bloom filters on the ids.  Readers can
therefore take stripes in parallel and skip those that cannot hold a wanted document.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from assocflow.llm.ragged import WHITE_SPACE, Block, ByteHashes, mix, ranges, split_words, text_blocks
from assocflow.llm.tables import documents, map_arrow
from assocflow.workdir import cut_lineage, new_folder

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
#: Distinct pieces whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Documents whose ids are read together when the files are indexed.
ROWS_AT_ONCE = 256
#: Text bytes that one task sorts, encodes and writes as one file.
FILE_BYTES = 256 << 20
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}


_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_MARK = np.array([b < 128 for b in range(256)]) & ~_LETTER & ~WHITE_SPACE
#: Words of these letters alone are one pre-token, whatever their case.
_PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def split_pieces(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every piece that can be encoded by itself, and whether case counts.

    White-space separated words are cut further between an ASCII letter and another ASCII
    character, as the vocabulary does.  Words with an apostrophe stay whole, since contractions
    are tokens of their own, and so do words that may hold an added token such as <|endoftext|>,
    the only ones in which case counts.
    """
    starts, ends, row = split_words(block, WHITE_SPACE)
    data = block.data
    if not len(starts):
        return starts, ends, row, np.empty(0, bool)
    opening = np.zeros(len(data) + 1, np.int64)
    opening[1:-1] = (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    added = np.cumsum(opening)
    exact = added[ends - 1] > added[starts]
    quoted = np.r_[0, np.cumsum(data == ord("'"))]
    whole = exact | (quoted[ends] > quoted[starts])
    letter, mark = _LETTER[data], _MARK[data]
    cuts = np.flatnonzero(letter[:-1] & mark[1:] | mark[:-1] & letter[1:]) + 1
    word = np.searchsorted(starts, cuts, "right") - 1
    cuts = cuts[(starts[word] < cuts) & (cuts < ends[word]) & ~whole[word]]
    begin = np.sort(np.r_[starts, cuts])
    of = np.searchsorted(starts, begin, "right") - 1
    return begin, np.sort(np.r_[ends, cuts]), row[of], exact[of]


class WordEncoder:
    """Encodes whole texts piece by piece, each distinct piece once.

    The vocabulary drops white space, ignores case and never merges across pre-tokens, so a
    text's ids are those of its pieces, one after the other.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        known = self._tokenizer.get_vocab()
        self._closes = np.zeros(max(known.values()) + 1, bool)
        self._closes[[i for token, i in known.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._ids = np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 14, np.int64)

    def _append(self, ids: np.ndarray, lengths: np.ndarray, hashes: list[int]) -> None:
        """Store the ids of new pieces behind those of the known ones."""
        first, count = len(self._slots), len(lengths)
        begin = self._ends[first]
        ends = begin + np.cumsum(lengths)
        while len(self._ends) <= first + count:
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ends[first + 1 : first + count + 1] = ends
        self._ids[begin : ends[-1]] = ids
        self._slots.update(zip(hashes, range(first, first + count)))

    def _learn(self, texts: list[str], hashes: list[int]) -> None:
        """Encode new pieces: plain words in one go, as each ends with its only closing token."""
        plain = [_PLAIN.fullmatch(t) is not None for t in texts]
        words = [t for t, p in zip(texts, plain) if p]
        if words:
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            self._append(ids, np.diff(np.r_[0, np.flatnonzero(self._closes[ids]) + 1]), [h for h, p in zip(hashes, plain) if p])
        others = [t for t, p in zip(texts, plain) if not p]
        if others:
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            lengths = np.array([len(e) for e in encoded])
            ids = np.fromiter((i for e in encoded for i in e), np.uint32, lengths.sum())
            self._append(ids, lengths, [h for h, p in zip(hashes, plain) if not p])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and how many each text has."""
        starts, ends, row, exact = split_pieces(block)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(block.rows, np.int64)
        hashes = ByteHashes(block, fold_case=True).of(starts, ends)
        if exact.any():
            hashes[exact] = mix(ByteHashes(block, fold_case=False).of(starts[exact], ends[exact]))
        distinct, first, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._slots) > REMEMBERED:
            self._forget()
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in self._slots]
        if new:
            data = block.data.tobytes()
            texts = [data[s:e].decode() for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            self._learn(texts, [keys[i] for i in new])
        slot = np.fromiter(map(self._slots.__getitem__, keys), np.int64, len(keys))[piece]
        lengths = self._ends[slot + 1] - self._ends[slot]
        counts = np.bincount(row, weights=lengths, minlength=block.rows).astype(np.int64)
        return self._ids[ranges(self._ends[slot], lengths)], counts


_encoders: dict[str, WordEncoder] = {}


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Write the ids of every row of ``docs`` (doc_id, text) as ORC files under ``path``.

    The files are in ascending order of doc_id (null first); each holds one range of ids and the
    number ``part`` of that range.  ``offset`` counts the ids written before a document within
    its part.  Every document ends with ``end_id``, so a null or empty text has that id alone.
    Rows with equal doc_id are all written, side by side.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One range of documents per task: the encoder must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(vocabulary)
        if encoder is None:
            encoder = _encoders[vocabulary] = WordEncoder(shared.value)
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, counts = encoder.encode(block)
                lengths = counts + 1
                ends = np.cumsum(lengths)
                out = np.full(ends[-1], end_id, np.int32)
                closing = np.zeros(ends[-1], bool)
                closing[ends - 1] = True
                out[~closing] = ids
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(out))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.rows),
                        pa.array(np.full(block.rows, part, np.int32)),
                        pa.array(written + ends - lengths),
                        lists,
                    ],
                    ["doc_id", "part", "offset", "ids"],
                )
                written += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange(_files(docs), "doc_id").sortWithinPartitions("doc_id")
    encoded = map_arrow(ordered, step, "doc_id long, part int, offset long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def _files(docs: DataFrame) -> int:
    """Ranges of documents: one for every ``FILE_BYTES`` of text, and work for every core."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(docs.sparkSession.sparkContext.defaultParallelism * 2, -(-size // FILE_BYTES))


@contextmanager
def _few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Read files and fill Arrow batches with fewer rows for a while, as each row holds a whole document's ids."""
    names = "spark.sql.orc.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, str(ROWS_AT_ONCE))
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files under ``path``.

    ``start`` is the number of ids in all documents before it, ``ids_crc32`` the checksum of the
    ids as little-endian unsigned 32-bit integers.
    """
    schema = T.StructType.fromDDL("doc_id long, part int, offset long, ids array<int>")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("offset"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "offset", "n_tokens", "ids_crc32"],
            )

    files = spark.read.schema(schema).orc(path)
    with _few_rows_at_once(spark):
        index = cut_lineage(map_arrow(files, step, "doc_id long, part int, offset long, n_tokens long, ids_crc32 long"), "token-index")
    # A row for each file: no more than there are tasks, whatever the number of documents.
    parts = files.groupBy("part").agg(F.max(F.col("offset") + F.size("ids")).alias("total")).orderBy("part").collect()
    totals = np.array([p.total for p in parts], dtype=np.int64)
    before = spark.createDataFrame(
        [(p.part, int(n)) for p, n in zip(parts, np.cumsum(totals) - totals)], "part int, before long"
    )
    return index.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids for training, and list where each document lies."""
    return tokenize_documents(documents(spark, folder), tokenizer_dir)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of ``docs`` in a new shared folder, and their index as read back from there."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    path = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, vocabulary, path)
    return read_token_index(docs.sparkSession, path)
