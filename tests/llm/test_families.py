"""Near duplicates against brute force: small families, large ones that need several tasks, and odd rows."""

import random

import pytest

from assocflow.llm import near_duplicates
from assocflow.llm.near_duplicates import link_near_duplicates


def _edited(rng, words, n):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"x{rng.randrange(10**9)}"
    return words


def _brute(texts):
    sets = [set(zip(words, words[1:])) for words in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    return component


@pytest.mark.parametrize("task_shingles", [near_duplicates.TASK_SHINGLES, 15_000])
def test_no_link_is_lost(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", task_shingles)
    rng = random.Random(11)
    # Made-up texts: one family of close copies, one of copies near the limit, pairs, and texts of their own.
    base = [[f"{name}{i}" for i in range(160)] for name in "abcdefgh"]
    texts = [_edited(rng, base[0], rng.randint(0, 5)) for _ in range(250)] + [_edited(rng, base[1], 6) for _ in range(150)]
    texts += [_edited(rng, texts[-i], 3) for i in range(1, 40)] + [_edited(rng, base[2 + i % 6], i % 9) for i in range(60)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in link_near_duplicates(docs, shingle_words=2).collect()}
    want = _brute(texts)
    assert 20 < len(set(want)) < len(texts)
    assert found == dict(enumerate(want))
