"""Fill-in-the-middle training texts by rotating blocks in place.

Two cuts divide a text into prefix, middle and suffix.  Markers are inserted before the three
parts, and a rotation then moves the suffix forward: past the middle alone, or past prefix and
middle.  A rotation is three reversals inside one byte array, and the rotation by the remaining
length undoes it, so every text is restored exactly from its output.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.llm.ragged import BLOCK_BYTES
from assocflow.llm.tables import documents, map_arrow

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER = len(PREFIX)
#: The order of the parts in an output; PLAIN texts stay as they are.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class Rates:
    """Which texts are rearranged: percent of all texts, and percent of those with the suffix first."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1


def rotate(data: bytearray, start: int, cut: int) -> None:
    """Exchange the bytes from ``start`` to ``cut`` with those after ``cut``, by three reversals."""
    data[start:cut] = data[start:cut][::-1]
    data[cut:] = data[cut:][::-1]
    data[start:] = data[start:][::-1]


def _cuts(raw: bytes, draws: tuple[int, int]) -> tuple[int, list[tuple[int, int]]]:
    """The number of code points, and both cuts in order, each in code points and in bytes."""
    if raw.isascii():
        n, starts = len(raw), None
    else:
        # Every code point has one byte that is no continuation byte.
        starts = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
        n = len(starts)
    cuts = sorted(draw % (n + 1) for draw in draws)
    return n, [(c, c if starts is None else len(raw) if c == n else int(starts[c])) for c in cuts]


def rearrange(raw: bytes, key: str, rates: Rates) -> tuple[int, str, int | None, int | None, bytes]:
    """Length, form, length of prefix and middle (all in code points) and output of one text."""
    digest = hashlib.sha256(f"{rates.seed}:{key}".encode()).digest()
    first, second, form, order = struct.unpack(">4I", digest[:16])
    n, ((prefix, prefix_end), (middle, middle_end)) = _cuts(raw, (first, second))
    if not raw or form % 100 >= rates.rearranged or any(m in raw for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, raw
    data = bytearray(raw)
    data[middle_end:middle_end] = SUFFIX
    data[prefix_end:prefix_end] = MIDDLE
    data[0:0] = PREFIX
    suffix_first = order % 100 < rates.suffix_first
    rotate(data, 0 if suffix_first else MARKER + prefix_end, 2 * MARKER + middle_end)
    return n, SUFFIX_FIRST if suffix_first else PREFIX_FIRST, prefix, middle - prefix, bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text that an output was made from."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    start = 0 if form == SUFFIX_FIRST else output.index(SUFFIX)
    # What stood before the suffix now ends the output; rotating by its length moves it back.
    moved = len(output) - output.index(PREFIX if form == SUFFIX_FIRST else MIDDLE)
    rotate(data, start, len(data) - moved)
    for marker in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(marker)
        del data[at : at + MARKER]
    return bytes(data)


def _in_pieces(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Record batches of about a megabyte of text, so that long texts never pile up."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text]) + 64
        if size >= BLOCK_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def fill_in_middle(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output (UTF-8 bytes) of every row of ``docs``.

    Cuts and forms follow from a hash of the seed and doc_id, so reruns agree.  A text that is
    empty or null, or that holds one of the markers itself, stays plain.  Rows without doc_id
    share one draw, as do repeated ids; repeated rows are returned as they come.
    """
    out = pa.schema(
        [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
        + [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())]
    )

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            pairs = ((i.as_py(), t.as_py() or b"") for i, t in zip(ids, texts))
            yield from _in_pieces(((i, *rearrange(t, "" if i is None else str(i), rates)) for i, t in pairs), out, 5)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    return map_arrow(docs.select("doc_id", F.col("text").cast("binary").alias("text")), step, schema)


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``restored``, the original text rebuilt from output and form."""
    names = rearranged.columns

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form, output = batch.column("form"), batch.column("output")
            lo, size = 0, 0
            restored = []
            for at in range(batch.num_rows):
                restored.append(restore(output[at].as_py(), form[at].as_py()))
                size += len(restored[-1]) + 64
                if size >= BLOCK_BYTES or at + 1 == batch.num_rows:
                    part = batch.slice(lo, at + 1 - lo)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(restored, pa.binary())], [*names, "restored"])
                    lo, size, restored = at + 1, 0, []

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rearranged.schema)
    return map_arrow(rearranged, step, schema + ", restored binary")


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the rearranged documents and of the texts restored from them, to prove that nothing is lost."""
    both = restore_texts(fill_in_middle(documents(spark, folder)))
    return both.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
