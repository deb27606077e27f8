"""Operators with exactly defined results, against brute force on small made-up rows."""

import hashlib
import os
import zlib

import pytest
from tokenizers import Tokenizer

from assocflow.llm.chat import render_perspectives
from assocflow.llm.decontamination import find_contamination
from assocflow.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates_job, mark_exact_duplicates
from assocflow.llm.mixing import mix_sources
from assocflow.llm.near_duplicates import link_near_duplicates
from assocflow.llm.repeated_passages import find_repeats
from assocflow.llm.token_counts import count_tokens
from assocflow.llm.token_files import read_token_index, write_token_files
from assocflow.workdir import new_folder
from tests.oracle import assert_same

WORDS = [f"w{i}" for i in range(5000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long, digest string"

# Made-up texts: null, empty, white space alone, unusual characters, long ones and repeats.
ODD = [None, "", " \n\t", "one", "Don't!  x ́y ٣٤ 漢字😀", "<|endoftext|> hi<|endoftext|>", "A" * 20000, "one", "ONE", "a b " * 9000]


def _docs(spark, texts, sources=None):
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, -1, "x") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(spark, sf0001):
    assert_same(exact_duplicates_job(spark, sf0001), sf0001, EXACT_DUPLICATES_SQL)
    found = _by_id(mark_exact_duplicates(_docs(spark, ODD)))
    assert [found[i]["keep_id"] for i in range(len(ODD))] == [0, 0, 2, 3, 4, 5, 6, 3, 3, 9]
    assert found[8]["group_size"] == 3 and not found[8]["kept"] and found[3]["kept"]
    assert mark_exact_duplicates(_docs(spark, [])).count() == 0


def test_token_counts_equal_the_library(spark):
    path = _vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = _by_id(count_tokens(_docs(spark, ODD), path))
    for i, text in enumerate(ODD):
        assert found[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i]["n_bytes"] == len((text or "").encode())


def test_token_files_round_trip(spark):
    path, out = _vocabulary("word_bpe_49k.json"), new_folder(spark, "test-tokens")
    library = Tokenizer.from_file(path)
    write_token_files(_docs(spark, ODD).repartition(4), path, out)
    ids = {r["doc_id"]: r["ids"] for r in spark.read.orc(out).collect()}
    index, start = _by_id(read_token_index(spark, out)), 0
    for i, text in enumerate(ODD):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert ids[i] == want
        crc = zlib.crc32(b"".join(x.to_bytes(4, "little") for x in want))
        assert (index[i]["start"], index[i]["n_tokens"], index[i]["ids_crc32"]) == (start, len(want), crc)
        start += len(want)


def test_contamination(spark):
    item = " ".join(WORDS[:20])
    benchmark = spark.createDataFrame([("b", item), ("a", "Lone"), ("c", None), ("b", item)], "item_id string, text string")
    texts = [
        "x y " + " ".join(WORDS[3:17]).upper() + " z",  # fourteen words of the item: two windows
        " ".join(WORDS[:12]),  # one word short of a window
        "lone, " + "x " * 18,
        "lone " + "x " * 20,
        None,
        "",
    ]
    found = _by_id(find_contamination(_docs(spark, texts), benchmark))
    assert [found[i]["n_hit"] for i in range(6)] == [14, 0, 1, 1, 0, 0]
    assert [found[i]["contaminated"] for i in range(6)] == [True, False, True, False, False, False]
    assert found[0]["items_sha256"] == hashlib.sha256(b"b").hexdigest()
    assert found[4]["items_sha256"] == hashlib.sha256(b"").hexdigest()


def test_near_duplicates_join_a_group_through_its_members(spark):
    base = WORDS[:200]
    texts = [" ".join(base), " ".join(base[:190]), " ".join(base).upper(), " ".join(WORDS[300:500]), None, "", "one", "one"]
    found = _by_id(link_near_duplicates(_docs(spark, texts), shingle_words=2))
    assert [found[i]["component_id"] for i in range(8)] == [0, 0, 0, 3, 4, 5, 6, 6]
    assert [found[i]["n_shingles"] for i in range(8)] == [199, 189, 199, 199, 0, 0, 1, 1]
    # A large group: copies of one text, each with another stretch replaced.
    copies = [" ".join(base[:k] + [f"c{k}x{i}" for i in range(6)] + base[k + 6 :]) for k in range(0, 190, 4)]
    assert {r["component_id"] for r in link_near_duplicates(_docs(spark, copies), shingle_words=2).collect()} == {0}


def test_repeated_passages(spark):
    passage = WORDS[1000:1060]
    texts = [
        " ".join(WORDS[:70] + passage + WORDS[70:90]),
        " ".join(WORDS[200:230] + passage + WORDS[230:300]),
        " ".join(WORDS[400:500] + passage[:45]),
        None,
        "",
    ]
    found = [(r["doc_id"], r["start"], r["end"], r["other_id"]) for r in find_repeats(_docs(spark, texts)).collect()]
    assert sorted(found) == [(0, 70, 130, 1), (1, 30, 90, 0)]


@pytest.mark.parametrize("crowd", [20_000, 10])
def test_passages_that_end_in_a_common_line(spark, crowd):
    # Made-up texts: 30 pairs share 20 words and a line of 35 that 200 other texts hold as well.
    line = WORDS[:35]

    def text(i, shared):
        return " ".join([f"a{i}x{k}" for k in range(60)] + shared + line + [f"{'bcdefghi'[i % 8]}{i}x{k}" for k in range(60)])

    texts = [text(i, [f"p{i // 2}x{k}" for k in range(20)] if i < 60 else []) for i in range(260)]
    # One text repeats a word so often that its equal suffixes fill several batches; a later one holds it too.
    texts += [" ".join(["so"] * 30_000), " ".join(WORDS[100:200] + ["so"] * 55)]
    found = [(r["doc_id"], r["start"], r["end"], r["other_id"]) for r in find_repeats(_docs(spark, texts), crowd).collect()]
    assert sorted(found) == [(i, 60, 115, i ^ 1) for i in range(60)] + [(260, 0, 30_000, 261), (261, 100, 155, 260)]


def test_mix_reaches_targets(spark):
    texts = [" ".join(WORDS[: 5 + i % 40]) for i in range(900)] + [None, ""]
    sources = ["a" if i % 3 else "b" for i in range(850)] + ["c"] * 50 + [None, None]
    rows = mix_sources(_docs(spark, texts, sources)).collect()
    again = mix_sources(_docs(spark, texts, sources).repartition(5)).collect()
    assert sorted(rows) == sorted(again) and len(rows) == 902
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        by_source.setdefault(sources[r["doc_id"]], []).append(r)
    assert sum(v[0]["target"] for v in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 45
    # The small source is weighted most and stops at three times its size.
    assert by_source["c"][0]["target"] == 3 * by_source["c"][0]["source_size"]


def test_every_speaker_takes_the_assistants_part(spark):
    # A made-up dialogue of three speakers with a repeated row and missing values.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None), (None, 0, "x", "y")]
    rows = render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r["speaker"] for r in rows) == ["ann", "bob"]
    ann = next(r for r in rows if r["speaker"] == "ann")
    assert [ann["text"][s["start"] : s["end"]] for s in ann["trained"]] == ["Hi<|im_end|>\n"]
    assert "user name=bob\nHello" in ann["text"] and "user name=unknown\n<|im_end|>" in ann["text"] and ann["n_turns"] == 4


def test_long_dialogues_keep_silent_speakers_and_the_system(spark):
    # A made-up dialogue in parts of two turn numbers: bob is silent in the second, cat speaks in the last alone.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "bob", "Hi"), (1, 2, "ann", "Hello"), (1, 3, "ann", "Well?"), (1, 4, "system", "Be brief."), (1, 5, "cat", "Yes")]
    rows = render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=2).collect()
    found = {(r["part"], r["speaker"]): r for r in rows}
    assert sorted(found) == [(part, speaker) for part in range(3) for speaker in ("ann", "bob", "cat")] and len(rows) == 9
    assert all(r["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and r["n_turns"] == 2 for r in rows)
    assert [r["part"] for r in rows if "Be brief." in r["text"]] == [2, 2, 2]
    assert found[1, "bob"]["trained"] == [] and "user name=ann\nWell?" in found[1, "bob"]["text"]
    assert [found[1, "ann"]["text"][s["start"] : s["end"]] for s in found[1, "ann"]["trained"]] == ["Hello<|im_end|>\n", "Well?<|im_end|>\n"]
