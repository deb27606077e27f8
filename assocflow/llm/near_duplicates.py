"""Near duplicates of texts by b-bit MinHash.

A document is the set of its word shingles.  Minima of 160 hash functions over that set form 32
band keys; documents that share one are candidates.  Only the low four bits of each minimum are
kept beyond that, packed into 10 integers: comparing them by bit counts, corrected for chance
agreement, estimates a pair's similarity and sorts out most false candidates.  What is left
falls into families, and links within these are confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocflow.llm.components import connect
from assocflow.llm.ragged import WHITE_SPACE, Block, ByteHashes, mix, split_words, text_blocks
from assocflow.llm.tables import documents, map_arrow
from assocflow.workdir import cut_lineage

SHINGLE_WORDS = 5
#: Percent of the joint shingles that two linked documents share at least.
SIMILARITY = 80
#: Two documents at the limit share no band with a probability of (1 - 0.8**5)**32 = 0.000003.
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
BITS = 4
PER_LONG = 64 // BITS
#: How far below the limit an estimate may lie: five standard errors over all hash functions.
MARGIN = 5 * (0.8 * 0.2 / HASHES) ** 0.5
LOWEST_BITS = np.uint64(sum(1 << (BITS * k) for k in range(PER_LONG)))
#: Members of buckets that one task compares by their bits.
TASK_MEMBERS = 50_000
#: Shingles that one task takes to confirm links; larger families are dealt into blocks.
TASK_SHINGLES = 1_000_000

_FACTORS = (mix(np.arange(1, HASHES + 1)) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFTS = mix(np.arange(1001, HASHES + 1001)).astype(np.uint32)[:, None]


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; fewer words than ``size`` form one shingle."""
    starts, ends, row = split_words(block, WHITE_SPACE)
    count = np.bincount(row, minlength=block.rows)
    words = ByteHashes(block, fold_case=True).of(starts, ends) if len(starts) else np.empty(0, np.uint64)
    first = np.cumsum(count) - count
    padded = np.r_[words, np.zeros(size, np.uint64)]
    shingle = np.zeros(len(words), np.uint64)
    whole = np.zeros(block.rows, np.uint64)
    for k in range(size):
        shingle = mix(shingle + padded[k : k + len(words)])
        short = count == k + 1
        whole[short] = shingle[first[short]]
    return [
        np.unique(shingle[f : f + n - size + 1]) if n >= size else whole[i : i + (n > 0)]
        for i, (f, n) in enumerate(zip(first.tolist(), count.tolist()))
    ]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for lo in range(0, len(short), 1024):
        np.minimum(least, (short[None, lo : lo + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """A key for each band of minima, one row a document."""
    rows = least.reshape(len(least), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(least), BANDS)).copy()
    for k in range(ROWS):
        key = mix(key + rows[:, :, k])
    return key


def pack(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, sixteen to an integer."""
    low = (least & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(least), -1, PER_LONG)
    return (low << (np.arange(PER_LONG, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel().view(np.int64)))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, band keys and packed bits of every document."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, size)
                least = np.stack([minima(s) for s in sets])
                digest = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.rows),
                        pa.array([len(s) for s in sets], pa.int64()),
                        _lists(digest),
                        _lists(band_keys(least)),
                        _lists(pack(least)),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands", "bits"],
                )

    schema = "doc_id long, n_shingles long, digest array<long>, bands array<long>, bits array<long>"
    found = map_arrow(docs.select("doc_id", "text"), step, schema)
    return found.select("doc_id", "n_shingles", F.col("digest")[0].alias("d0"), F.col("digest")[1].alias("d1"), "bands", "bits")


def estimates(one: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to each of many.

    Unequal groups of bits leave a one in their lowest place, which bit counts add up.  Groups
    of unequal minima agree by chance once in 2**BITS, and the estimate corrects for that.
    """
    both = bits ^ one
    both |= both >> np.uint64(2)
    both |= both >> np.uint64(1)
    differ = np.bitwise_count(both & LOWEST_BITS).sum(axis=1)
    return 1 - differ / HASHES / (1 - 2.0**-BITS)


def groups_of(rows: int, near: Callable[[int], np.ndarray], label: np.ndarray | None = None, asked: np.ndarray | None = None) -> np.ndarray:
    """A label for each row; rows that links lead to share one.  ``near`` marks the rows linked to one.

    Links within a group no longer matter, and of any two groups one is not the largest.  So only
    rows outside the largest group are compared with all others, and large families end early.
    ``label`` holds groups known before, and only ``asked`` rows are compared where given.
    """
    label = np.arange(rows) if label is None else label.copy()
    waiting = np.ones(rows, bool) if asked is None else asked.copy()
    sizes = np.bincount(label, minlength=rows)
    while True:
        left = np.flatnonzero(waiting & (label != sizes.argmax()))
        if not len(left):
            return label
        row = left[0]
        waiting[row] = False
        joined = np.unique(label[near(row)])
        if len(joined) and (len(joined) > 1 or joined[0] != label[row]):
            label[np.isin(label, joined)] = label[row]
            sizes = np.bincount(label, minlength=rows)


def similar_sets(sizes: np.ndarray, shingles: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function that marks the sets as similar to one of them as SIMILARITY asks for.

    ``shingles`` holds the sets one after the other.  Texts of a family differ little from its core,
    the shingles that most of them have, so only what each has beyond the core or lacks of it is
    compared.  Two sets differ where exactly one of them departs from the core.
    """
    rows = len(sizes)
    owner = np.repeat(np.arange(rows), sizes)
    number, count = np.unique(shingles, return_inverse=True, return_counts=True)[1:]
    core = np.flatnonzero(count * 2 > rows)
    place = np.full(len(count), -1)
    place[core] = np.arange(len(core))
    inside = place[number] >= 0
    lacks = np.ones((rows, len(core)), bool)
    lacks[owner[inside], place[number[inside]]] = False
    lacking, lacked = np.nonzero(lacks)
    owner, number = np.r_[owner[~inside], lacking], np.r_[number[~inside], core[lacked]]
    order = np.argsort(owner, kind="stable")
    owner, number = owner[order], number[order]
    departs = np.bincount(owner, minlength=rows)
    ends = np.cumsum(departs)
    marked = np.zeros(len(count), bool)

    def near(row: int) -> np.ndarray:
        own = number[ends[row] - departs[row] : ends[row]]
        marked[own] = True
        alike = np.bincount(owner[marked[number]], minlength=rows)
        marked[own] = False
        differ = departs[row] + departs - 2 * alike
        return (100 - SIMILARITY) * (sizes[row] + sizes) >= (100 + SIMILARITY) * differ

    return near


def _edges(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id of each group beside every other one."""
    order = np.lexsort((ids, label))
    first = np.flatnonzero(np.r_[True, np.diff(label[order]) != 0])
    least = np.repeat(ids[order][first], np.diff(np.r_[first, len(order)]))
    other = least != ids[order]
    return least[other], ids[order][other]


def _runs(keys: np.ndarray) -> Iterator[slice]:
    """Stretches of equal keys with more than one row."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    return (slice(a, b) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()) if b - a > 1)


def _as_edges(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    a, b = (np.concatenate([np.empty(0, np.int64), *(pair[side] for pair in found)]) for side in (0, 1))
    return pa.table({"a": a, "b": b})


def _families(classes: DataFrame) -> DataFrame:
    """Groups (id, component) within which all links lie: classes that share a bucket and look alike."""
    ids = classes.select("id", F.explode("bands").alias("band"))
    shared = ids.withColumn("members", F.count("*").over(Window.partitionBy("band"))).where("members > 1")
    shared = cut_lineage(shared.select("band", "id"), "shared-buckets")
    tasks = shared.count() // TASK_MEMBERS + 1
    members = shared.join(classes.select("id", "n_shingles", "bits"), "id").withColumn("task", F.pmod("band", F.lit(tasks)))

    def step(table: pa.Table) -> pa.Table:
        table = table.sort_by([("band", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, sizes = table["id"].to_numpy(), table["n_shingles"].to_numpy()
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(table), -1)
        found = []
        for run in _runs(table["band"].to_numpy()):
            n, own = sizes[run], bits[run]

            def near(row: int) -> np.ndarray:
                fits = np.minimum(n, n[row]) * 100 >= np.maximum(n, n[row]) * SIMILARITY
                return fits & (estimates(own[row], own) >= SIMILARITY / 100 - MARGIN)

            found.append(_edges(ids[run], groups_of(len(n), near)))
        return _as_edges(found)

    return connect(members.groupBy("task").applyInArrow(step, "a long, b long").distinct())


def _confirmed(members: DataFrame) -> DataFrame:
    """Links (a, b) between the sets that meet in a task and a family; one link joins a group to its smallest id.

    ``members`` has id, shingles, family, task, the group ``known`` of each and whether it is
    ``asked``, that is, compared with all others.
    """

    def step(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, known, asked = (table[c].to_numpy() for c in ("id", "known", "asked"))
        sets = table["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        flat, ends = sets.flatten().to_numpy(), np.cumsum(sizes)
        found = []
        for run in _runs(table["family"].to_numpy()):
            near = similar_sets(sizes[run], flat[ends[run.start] - sizes[run.start] : ends[run.stop - 1]])
            label = groups_of(run.stop - run.start, near, np.unique(known[run], return_inverse=True)[1], asked[run])
            found.append(_edges(ids[run], label))
        return _as_edges(found)

    return members.groupBy("task").applyInArrow(step, "a long, b long")


def _components(sets: DataFrame) -> DataFrame:
    """Groups (id, component) that confirmed links lead to, from ``sets`` (id, family, shingles).

    A family that fits one task is settled there.  A larger one is dealt into blocks, then the
    blocks' groups are joined by comparing their first members, and at last all members outside
    the largest group are compared with the whole family.
    """
    n = F.sum(F.size("shingles"))
    families = cut_lineage(sets.groupBy("family").agg(F.ceil(n / TASK_SHINGLES).alias("blocks"), n.alias("n")), "families")
    tasks = (families.agg(F.sum("n")).first()[0] or 0) // TASK_SHINGLES + 1
    dealt = sets.join(families.select("family", "blocks"), "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    together = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.xxhash64("family", "block"))
    alone = {"known": F.col("id"), "asked": F.lit(True)}
    labels = connect(_confirmed(dealt.withColumns(alone | {"task": together})))
    large = dealt.where("blocks > 1")
    if families.where("blocks > 1").isEmpty():
        return labels

    def known() -> DataFrame:
        found = large.join(labels, "id", "left")
        return found.withColumn("known", F.coalesce("component", "id")).drop("component")

    first = known().where("id = known").withColumn("asked", F.lit(True))
    few = first.groupBy("family").agg(F.ceil(n / TASK_SHINGLES).alias("shares"))
    first = first.join(few, "family").withColumn("task", F.xxhash64("family", F.pmod(F.xxhash64("id"), F.col("shares"))))
    labels = join_groups(labels, _confirmed(first))

    sizes = known().groupBy("family", "known").agg(F.count("*").alias("rows"), n.alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("known", "rows").alias("main"), F.sum("n").alias("n"), F.max_by("n", "rows").alias("n_main"))
    # As many blocks of outsiders as needed; every other member visits each of them.
    main = main.select("family", "main", F.ceil((F.col("n") - F.col("n_main")) / TASK_SHINGLES).alias("outer")).where("outer > 0")
    rows = known().join(main, "family").withColumn("outside", F.col("known") != F.col("main"))
    own = F.when(F.col("outside"), F.pmod(F.xxhash64("id"), F.col("outer")))
    visits = rows.withColumns({"own": own, "visited": F.explode(F.sequence(F.lit(0), F.col("outer") - 1))})
    # An outsider is asked in its own block of outsiders, once in each block of the family.
    guests = visits.withColumn("spread", F.when(F.col("own") == F.col("visited"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))
    met = guests.withColumn("at", F.explode("spread")).withColumns(
        {"asked": F.coalesce(F.col("own") == F.col("visited"), F.lit(False)), "task": F.xxhash64("family", "visited", "at")}
    )
    return join_groups(labels, _confirmed(met))


def join_groups(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (id, component) after further links."""
    return connect(labels.select(F.col("component").alias("a"), F.col("id").alias("b")).union(links.select("a", "b")))


def link_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked when they share 80% of their joint shingles or more.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks that document.
    Words are separated by white space and compared after lower-casing A-Z.  Texts without words,
    null included, have an empty set and stay alone.  Rows of equal doc_id get their own
    ``n_shingles``; one without doc_id is grouped only with documents of the same set.

    Equal sets count as one from the start.  Within buckets, packed bits tell which classes may be
    alike; these form families, whose full sets then meet and are compared exactly.  Tasks return
    one row a member, never pairs.  A pair at the limit is missed if it shares no bucket, about
    once in 300,000, and else found.
    """
    signed = cut_lineage(signatures(docs, shingle_words), "signatures")
    key = ["n_shingles", "d0", "d1"]
    classes = cut_lineage(
        signed.where("n_shingles > 0")
        .groupBy(*key)
        .agg(F.coalesce(F.min("doc_id"), F.first("d0")).alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "shingle-classes",
    )
    families = _families(classes)
    labels = _components(_sets(docs, families.withColumnRenamed("component", "family"), shingle_words))
    component = classes.select(*key, "id").join(labels, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    # Documents with an empty set find no class and stay alone.
    return signed.select("doc_id", *key).join(component, key, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNull() & F.col("component").eqNullSafe(F.col("d0")), None)
        .otherwise(F.coalesce("component", "doc_id"))
        .alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _sets(docs: DataFrame, families: DataFrame, size: int) -> DataFrame:
    """id, family and shingles of every class that may be linked, made from its document's text."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, size)
                ends = np.cumsum([len(s) for s in sets])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(np.concatenate(sets).view(np.int64)))
                own = [batch.column(name).slice(block.first, block.rows) for name in ("doc_id", "family")]
                yield pa.RecordBatch.from_arrays([*own, lists], ["id", "family", "shingles"])

    texts = docs.select("doc_id", "text").join(families.withColumnRenamed("id", "doc_id"), "doc_id")
    return cut_lineage(map_arrow(texts.select("doc_id", "family", "text"), step, "id long, family long, shingles array<long>"), "shingle-sets")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and the one to keep of each."""
    return link_near_duplicates(documents(spark, folder), shingle_words=2)
