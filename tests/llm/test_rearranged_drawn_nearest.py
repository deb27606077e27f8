"""Middle-filling, importance resampling and nearest vectors, against brute force on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from assocflow.llm.fill_in_middle import fill_in_middle, restore_texts
from assocflow.llm.importance_resampling import resample
from assocflow.llm.top_k_search import find_nearest

# Made-up texts: null, empty, markers, unusual characters, very long ones and repeats.
ODD = [None, "", " \n\t", "a", "<P> in the text", "<<S", "漢字😀 and é" * 30, "one two three " * 2000, "x" * 300_000, "Ab ab AB"]
SCHEMA = "doc_id long, text string, n long, output string, rank string, weight string, restored string"


def _docs(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, 7, "x", "x", "x", "x") for i, t in zip(ids, texts)], SCHEMA)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_middles_are_moved_and_restored(spark):
    texts = ODD + [f"tëxt {i} < > S>" * (i % 7) for i in range(300)]
    ids = [None, *range(1, len(texts))]
    found = restore_texts(fill_in_middle(_docs(spark, texts, ids))).collect()
    assert len(found) == len(texts)
    forms = Counter()
    for row in found:
        text = texts[row["doc_id"] or 0] or ""
        digest = hashlib.sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        n = len(text)
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            want = ("plain", None, None, text)
        elif h4 % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"].decode()) == want
        assert row["n"] == n and row["restored"].decode() == text
        forms[row["form"]] += 1
    assert min(forms.values()) > 20 and len(forms) == 3
    assert restore_texts(fill_in_middle(_docs(spark, []))).count() == 0


def test_drawn_documents_equal_plain_sums(spark):
    rng = random.Random(5)
    common, rare = [f"w{i}" for i in range(300)], [f"ünit{i}" for i in range(40)]
    texts = ODD + [" ".join(rng.choices(common + rare * (i % 3), k=rng.randint(5, 400))) for i in range(400)]
    target = [" ".join(rng.choices(rare, k=50)) for _ in range(9)] + [None]
    bucket = lambda w: zlib.crc32(w.encode()) % 10000
    s, t = Counter(bucket(w) for x in texts for w in _words(x)), Counter(bucket(w) for x in target for w in _words(x))
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    want = {}
    for i, text in enumerate(texts):
        words = _words(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in map(bucket, words))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[: 10 * len(able) // 100], 1):
        want[i][3] = rank
    found = resample(_docs(spark, texts), _docs(spark, target)).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == want
    assert len(found) == len(texts)


def test_drawing_from_odd_tables(spark):
    repeated = _docs(spark, ["a b c " * 10] * 40 + [None], [3] * 20 + [None] * 21)
    found = resample(repeated, _docs(spark, [])).collect()
    assert len(found) == 41 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
    assert resample(_docs(spark, []), repeated).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<float>, v string, rank int")


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_nearest_vectors_equal_brute_force(spark, spread):
    rng = random.Random(8)
    centers = [[rng.gauss(0, 0.2) for _ in range(19)] for _ in range(6)]
    # Made-up vectors around a few centres, a third of them equal; some unusable, one short.
    rows = [(i, [x + rng.gauss(0, 0.2) * spread for x in centers[i % 6]] if i % 3 else centers[0]) for i in range(3000)]
    rows += [(5000, None), (5020, [0.1, None]), (5040, [float("nan")] * 19), (5060, [float("inf")] * 19), (5080, [1.0]), (None, [1.0] * 19)]
    whole = {}
    for r in _vectors(spark, rows).collect():
        v = r["embedding"]
        if r["vec_id"] is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[r["vec_id"]] = [math.floor(64 * x) for x in v]
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    found = find_nearest(_vectors(spark, rows).repartition(5), "vec_id % 20 = 0", 20)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)


def test_nearest_vectors_of_few_rows(spark):
    assert find_nearest(_vectors(spark, []), "vec_id % 20 = 0", 20).count() == 0
    twice = _vectors(spark, [(0, [1.0, 0.0]), (0, [0.5, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [])])
    found = sorted(tuple(r) for r in find_nearest(twice, "vec_id % 20 = 0", 20).collect())
    assert found == [(0, 1, 1, 2048), (0, 2, 1, 2048), (0, 3, 2, 0)]
