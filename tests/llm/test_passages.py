"""Repeated passages against brute force over all windows of fifty words."""

import random

from assocflow.llm.repeated_passages import find_repeats


def _brute(texts):
    """Words of each made-up text that lie in a window of fifty which another text has too."""
    windows = {}
    for doc, words in texts.items():
        for i in range(len(words) - 49):
            windows.setdefault(tuple(w.lower() for w in words[i : i + 50]), set()).add(doc)
    return {
        doc: {i + k for i in range(len(words) - 49) if len(windows[tuple(w.lower() for w in words[i : i + 50])]) > 1 for k in range(50)}
        for doc, words in texts.items()
    }


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    common, line = fresh(120), fresh(25)
    texts = {}
    for i in range(0, 90, 3):
        cut = rng.randrange(60)
        texts[i] = fresh(rng.randrange(80)) + common[cut : cut + rng.randrange(45, 61)] + fresh(rng.randrange(80))
        texts[i + 1] = fresh(60) + line + fresh(30)
        texts[i + 2] = list(texts[i]) if i % 2 else fresh(40)
    texts |= {200: common, 201: common, 202: [w.upper() for w in common], 203: fresh(60), 204: [], 205: common[:49], 206: common[:49]}
    docs = spark.createDataFrame([(i, " ".join(w), "x") for i, w in texts.items()] + [(300, None, "x")], "doc_id long, text string, digest string")
    for crowd in (20_000, 5):
        found = find_repeats(docs, crowd).collect()
        covered = {i: set() for i in texts}
        for r in found:
            assert r["n_words"] == r["end"] - r["start"] >= 50 and r["other_id"] != r["doc_id"]
            covered[r["doc_id"]] |= set(range(r["start"], r["end"]))
        assert covered == _brute(texts)
