"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array keeps a suffix for every word.  Here only the suffixes that start at
content-selected positions are kept: where the hash of the next ten words is the smallest among
forty neighbouring positions.  Equal passages select equal positions, so every passage of fifty
words holds one.  The suffixes are sorted across the cluster, neighbours are compared, and each
match is extended to the right and to the left.

Where three suffixes or more begin with the same ten words, the best partner need not be a
neighbour.  There, all windows of fifty words around the ten are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocflow.llm.ragged import WHITE_SPACE, Block, ByteHashes, mix, split_words, text_blocks
from assocflow.llm.tables import documents, map_arrow
from assocflow.workdir import cut_lineage

PASSAGE_WORDS = 50
#: Words whose joint hash selects a position, and positions among which one is selected.
GRAM_WORDS, NEIGHBOURS = 10, 40
#: Words kept before the selected ones, and after them.  Further matches start within this reach.
REACH = 40
#: Suffixes with the same first words that one task compares; more are compared across the cluster.
CROWD = 20_000
#: Stands for a missing doc_id in comparisons.
NO_ID = np.iinfo(np.int64).min
SUFFIX = "suffix binary, doc_id long, position int, before binary"
GRAM = "gram long, n long"
MATCH = "doc_id long, start int, end int, other_id long, suffix binary, position int, before binary"
WINDOW = "window long, context long, back int, smallest long, largest long"


def _selected(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions among the words of a block, and the hash of the gram at each."""
    span = GRAM_WORDS + NEIGHBOURS - 1
    if len(words) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n = len(words) - GRAM_WORDS + 1
    gram = np.zeros(n, np.uint64)
    for k in range(GRAM_WORDS):
        gram = mix(gram + words[k : k + n])
    # The smallest hash of forty neighbours, the first one on ties: 1, 2, 4 ... 32, then 32 + 8.
    place = np.uint64((1 << max(20, int(n).bit_length())) - 1)
    least = (gram & ~place) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < NEIGHBOURS:
        shift = min(width, NEIGHBOURS - width)
        least = np.minimum(least[:-shift], least[shift:])
        width += shift
    within = row[: len(least)] == row[span - 1 : span - 1 + len(least)]
    at = np.unique(least[within] & place).astype(np.int64)
    return at, gram[at]


def _around(codes: np.ndarray, row: np.ndarray, at: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Codes of the words some steps away from each position; 0 beyond the document."""
    place = at[:, None] + steps[None, :]
    inside = (place >= 0) & (place < len(codes))
    place = np.clip(place, 0, len(codes) - 1)
    return np.where(inside & (row[place] == row[at][:, None]), codes[place], 0).astype(np.uint16)


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows).tobytes())])
    return data.cast(pa.binary())


def _hashed_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the row of every word of a block."""
    starts, ends, row = split_words(block, WHITE_SPACE)
    return ByteHashes(block, fold_case=True).of(starts, ends) if len(starts) else np.empty(0, np.uint64), row


def _suffixes(block: Block, doc_id: pa.Array) -> pa.RecordBatch:
    """The kept suffixes of a block of texts, with the words before each."""
    words, row = _hashed_words(block)
    at, gram = _selected(words, row)
    codes = (words % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
    after = _around(codes, row, at, np.arange(GRAM_WORDS, GRAM_WORDS + REACH)) if len(at) else np.empty((0, REACH), np.uint16)
    before = _around(codes, row, at, -np.arange(1, REACH + 1)) if len(at) else np.empty((0, REACH), np.uint16)
    suffix = np.concatenate([gram.astype(">u8").view(np.uint8).reshape(-1, 8), after.view(np.uint8)], axis=1)
    first = np.searchsorted(row, np.arange(block.rows)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [_binary(suffix), doc_id.take(pa.array(row[at])), pa.array((at - first[row[at]]).astype(np.int32)), _binary(before)],
        ["suffix", "doc_id", "position", "before"],
    )


def _fixed(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Leading words that two rows share."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _compare(suffixes: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Matches of fifty words and more between two suffixes each, seen from both documents."""
    suffix, before = _fixed(suffixes["suffix"], 8 + 2 * REACH), _fixed(suffixes["before"], 2 * REACH)
    doc = suffixes["doc_id"].fill_null(NO_ID).to_numpy()
    same = (suffix[left, :8] == suffix[right, :8]).all(axis=1) & (doc[left] != doc[right])
    left, right = left[same], right[same]
    after = np.ascontiguousarray(suffix[:, 8:]).view(np.uint16)
    before = before.view(np.uint16)
    onward, back = _common(after[left], after[right]), _common(before[left], before[right])
    long = onward + back + GRAM_WORDS >= PASSAGE_WORDS
    left, right, onward, back = left[long], right[long], onward[long], back[long]
    own, other = np.r_[left, right], np.r_[right, left]
    position = suffixes["position"].to_numpy()[own]
    return pa.table(
        {
            "doc_id": suffixes["doc_id"].take(pa.array(own)),
            "start": pa.array((position - np.r_[back, back]).astype(np.int32)),
            "end": pa.array((position + GRAM_WORDS + np.r_[onward, onward]).astype(np.int32)),
            "other_id": suffixes["doc_id"].take(pa.array(other)),
        }
    )


def _neighbours(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each suffix with the nearest one before it, and after it, of another document."""
    n = len(doc)
    new = np.r_[True, doc[1:] != doc[:-1]] if n else np.empty(0, bool)
    run = np.flatnonzero(new)
    of = np.cumsum(new) - 1
    previous = run[of] - 1
    following = np.r_[run[1:], n][of] if n else of
    every = np.arange(n)
    back, on = previous >= 0, following < n
    return np.r_[previous[back], every[on]], np.r_[every[back], following[on]]


def _grams(suffixes: pa.Table) -> np.ndarray:
    """The hash of the first ten words of each suffix, which leads the sort order."""
    return _fixed(suffixes["suffix"], 8 + 2 * REACH)[:, :8].copy().view(">u8").ravel().astype(np.uint64)


def _windows(suffixes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the fifty-word windows that hold a suffix's first ten words, and which of them exist.

    Column k is the window that begins k words before the suffix.
    """
    after = np.ascontiguousarray(_fixed(suffixes["suffix"], 8 + 2 * REACH)[:, 8:]).view(np.uint16)
    before = _fixed(suffixes["before"], 2 * REACH).view(np.uint16)
    onward, back = [_grams(suffixes)], [np.zeros(len(after), np.uint64)]
    for k in range(REACH):
        onward.append(mix(onward[-1] + after[:, k]))
        back.append(mix(back[-1] + before[:, k]))
    keys = np.stack([mix(back[k] ^ mix(onward[REACH - k] + np.uint64(k))) for k in range(REACH + 1)], axis=1)
    k = np.arange(REACH + 1)
    return keys, (k <= (before > 0).sum(axis=1)[:, None]) & (REACH - k <= (after > 0).sum(axis=1)[:, None])


def _compare_windows(suffixes: pa.Table) -> pa.Table:
    """Matches of each suffix with all others that share a window with it."""
    doc, gram = suffixes["doc_id"].fill_null(NO_ID).to_numpy(), _grams(suffixes)
    run = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    size = np.diff(np.r_[run, len(gram)])
    open_runs = (size > 2) & (np.minimum.reduceat(doc, run) < np.maximum.reduceat(doc, run))
    suffixes = suffixes.take(pa.array(np.flatnonzero(np.repeat(open_runs, size)))).combine_chunks()
    doc = suffixes["doc_id"].fill_null(NO_ID).to_numpy()
    keys, exists = _windows(suffixes)
    least, most, partner = np.full(len(doc), REACH), np.zeros(len(doc), np.int64), np.full(len(doc), -1)
    for k in range(REACH + 1):
        rows = np.flatnonzero(exists[:, k])
        if not len(rows):
            continue
        rows = rows[np.lexsort((doc[rows], keys[rows, k]))]
        key, of = keys[rows, k], doc[rows]
        new = np.r_[True, key[1:] != key[:-1]]
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        # The smallest document of each window, and the next one for that document itself.
        smallest = of == of[first][group]
        second = np.minimum.reduceat(np.where(smallest, len(rows), np.arange(len(rows))), first)[group]
        shared = second < len(rows)
        other = rows[np.where(smallest, second, first[group])[shared]]
        rows = rows[shared]
        least[rows], most[rows] = np.minimum(least[rows], k), k
        partner[rows] = np.where((partner[rows] < 0) | (doc[other] < doc[partner[rows]]), other, partner[rows])
    found = np.flatnonzero(partner >= 0)
    position = suffixes["position"].to_numpy()[found]
    return pa.table(
        {
            "doc_id": suffixes["doc_id"].take(pa.array(found)),
            "start": pa.array((position - most[found]).astype(np.int32)),
            "end": pa.array((position - least[found] + PASSAGE_WORDS).astype(np.int32)),
            "other_id": suffixes["doc_id"].take(pa.array(partner[found])),
        }
    )


def _commonest_grams(docs: DataFrame, crowd: int, parts: int) -> np.ndarray:
    """The ``parts`` commonest of the grams that begin more than ``crowd`` suffixes, by their hashes.

    Any other gram begins less than one in ``parts`` of all suffixes, so a single task can read it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                gram, n = np.unique(_selected(*_hashed_words(block))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    counts = map_arrow(docs.select("text"), count, GRAM).groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") > crowd).orderBy(F.desc("n"), "gram").limit(parts).collect()
    return np.array([row["gram"] for row in top], np.int64).view(np.uint64)


def _match_sorted(batches: Iterator[pa.RecordBatch], crowd: int, spread: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Compare the suffixes in one stretch of the sorted ones.

    Suffixes that begin with one of the ``spread`` grams, which lie in several stretches, or with one
    too common for one task, are returned as they are, for the comparison across the cluster.
    """
    kept = crowded = None
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("other_id", pa.int64()), ("suffix", pa.binary()), ("position", pa.int32()), ("before", pa.binary())])

    def out(table: pa.Table) -> Iterator[pa.RecordBatch]:
        n = table.num_rows
        columns = [table[f.name] if f.name in table.column_names else pa.nulls(n, f.type) for f in schema]
        yield from pa.table(columns, schema=schema).to_batches()

    def compared(whole: pa.Table) -> Iterator[pa.RecordBatch]:
        whole = whole.combine_chunks()
        yield from out(_compare(whole, *_neighbours(whole["doc_id"].fill_null(NO_ID).to_numpy())))
        yield from out(_compare_windows(whole))

    for batch in batches:
        here = pa.Table.from_batches([batch])
        if here.num_rows and len(spread):
            elsewhere = np.isin(_grams(here), spread)
            yield from out(here.filter(pa.array(elsewhere)))
            here = here.filter(pa.array(~elsewhere))
        if not here.num_rows:
            continue
        table = (here if kept is None else pa.concat_tables([kept, here])).combine_chunks()
        gram, kept = _grams(table), None
        head = 0 if crowded is None else int(np.searchsorted(gram, crowded, "right"))
        yield from out(table.slice(0, head))
        if head == len(gram):
            continue
        last = int(np.searchsorted(gram, gram[-1]))
        if last > head:
            yield from compared(table.slice(head, last - head))
        kept = table.slice(last)
        if kept.num_rows > crowd:
            yield from out(kept)
            kept, crowded = None, gram[-1]
    if kept is not None:
        yield from compared(kept)


def _match_crowded(suffixes: DataFrame) -> DataFrame:
    """Matches among suffixes of any number, by the hashes of the windows around them.

    Suffixes with the same words all around count as one until the end, so copies of a document
    add nothing to the windows.
    """
    suffixes = suffixes.withColumn("doc", F.coalesce("doc_id", F.lit(int(NO_ID)))).withColumn("context", F.xxhash64("suffix", "before"))
    contexts = suffixes.groupBy("context", "suffix", "before").agg(F.min("doc").alias("smallest"), F.max("doc").alias("largest"))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, exists = _windows(pa.Table.from_batches([batch]).combine_chunks())
            row, back = np.nonzero(exists)
            of = batch.select(["context", "smallest", "largest"]).take(pa.array(row))
            columns = [pa.array(keys[row, back].view(np.int64)), of["context"], pa.array(back.astype(np.int32)), of["smallest"], of["largest"]]
            yield pa.RecordBatch.from_arrays(columns, ["window", "context", "back", "smallest", "largest"])

    windows = cut_lineage(map_arrow(contexts, step, WINDOW), "passage-windows")
    ends = F.min("smallest").alias("smallest"), F.max("largest").alias("largest")
    shared = windows.groupBy("window").agg(*ends).where("smallest < largest")
    reach = F.min("back").alias("least"), F.max("back").alias("most")
    spans = windows.select("window", "context", "back").join(shared, "window").groupBy("context").agg(*reach, *ends)
    # Stored apart from the join, which can then split a context that very many documents have.
    spans = cut_lineage(spans, "shared-contexts")
    other = F.when(F.col("doc") == F.col("smallest"), F.col("largest")).otherwise(F.col("smallest"))
    return suffixes.join(spans, "context").select(
        "doc_id",
        (F.col("position") - F.col("most")).alias("start"),
        (F.col("position") - F.col("least") + PASSAGE_WORDS).alias("end"),
        F.when(other != int(NO_ID), other).alias("other_id"),
    )


def find_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """doc_id, start, end, n_words and other_id of every repeated passage in ``docs`` (doc_id, text).

    A passage is a stretch of words (``start`` up to ``end``, counted from 0) covered by matches
    of at least 50 words with other documents; ``other_id`` is the smallest of those.  Words are
    separated by white space and compared after lower-casing A-Z.  Null, empty and shorter texts
    hold no passage, nor do documents without a repeat, and rows of equal doc_id are one document.
    ``crowd`` limits how many suffixes with the same first words one task holds, not the result.
    """
    spark = docs.sparkSession

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                yield _suffixes(block, batch.column("doc_id").slice(block.first, block.rows))

    kept = map_arrow(docs.select("doc_id", "text"), suffixes, SUFFIX)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    spread = _commonest_grams(docs, crowd, parts)
    # Suffixes that begin alike meet in one task, but the commonest beginnings are spread by document.
    gram = F.substring("suffix", 1, 8)
    place = F.when(gram.isin([bytearray(int(g).to_bytes(8, "big")) for g in spread]), F.col("doc_id"))
    array = kept.repartitionByRange(parts, gram, place).sortWithinPartitions("suffix", "doc_id", "position")
    matches = cut_lineage(map_arrow(array, lambda batches: _match_sorted(batches, crowd, spread), MATCH), "suffix-matches")
    found = matches.where("start IS NOT NULL").select("doc_id", "start", "end", "other_id")
    found = found.union(_match_crowded(matches.where("start IS NULL").select("doc_id", "suffix", "position", "before")))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.groupBy("doc_id", "start", "end")
        .agg(F.min("other_id").alias("other_id"))
        .withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
        .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "other_id")
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words and more that documents share, to be cut from training data."""
    return find_repeats(documents(spark, folder))
