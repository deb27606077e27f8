"""Sums over label paths, document scores and source targets against plain loops."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from assocflow.llm.language import forward_backward
from assocflow.llm.mixing import source_targets
from assocflow.llm.ragged import text_blocks
from assocflow.llm.toxicity import FEATURES, SentenceModel, Sentences, score_toxicity


def test_label_probabilities_equal_sums_over_all_paths():
    rng = np.random.default_rng(3)
    lengths = np.array([5, 3, 3, 1])
    starts = np.array([3, 0, 8, 11])
    scores, transitions = rng.normal(size=(12, 3)), rng.normal(size=(3, 3))
    want, steps = np.zeros((12, 3)), np.zeros((3, 3))
    for start, length in zip(starts, lengths):
        paths = list(itertools.product(range(3), repeat=length))
        mass = [np.exp(sum(scores[start + t, a] for t, a in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:]))) for p in paths]
        for path, share in zip(paths, np.array(mass) / sum(mass)):
            for t, label in enumerate(path):
                want[start + t, label] += share
            for a, b in zip(path, path[1:]):
                steps[a, b] += share
    expected = np.zeros((3, 3))
    assert np.allclose(forward_backward(scores, transitions, starts, lengths, expected), want)
    assert np.allclose(expected, steps)


def test_document_scores_are_the_noisy_or_of_sentence_scores(spark):
    # Made-up texts and weights; a document is toxic unless each of its sentences is not.
    rng = random.Random(8)
    weights = {f"w{i}": rng.uniform(-2, 2) for i in range(30)}
    texts = [[[rng.choice(list(weights)) for _ in range(rng.randrange(1, 9))] for _ in range(rng.randrange(6))] for _ in range(60)]
    model = SentenceModel(np.zeros(FEATURES), -1.5)
    for word, weight in weights.items():
        place = Sentences.of(next(text_blocks(pa.array([word])))).words[0]
        assert model.weights[place] == 0
        model.weights[place] = weight
    docs = [(i, " ".join(" ".join(s).upper() + "." for s in text)) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()}
    for i, text in enumerate(texts):
        clean = [1 / (1 + np.exp(sum(weights[w] for w in s) - 1.5)) for s in text]
        assert found[i]["score"] == pytest.approx(1 - np.prod(clean), abs=1e-9)
        assert [s["sentence"] for s in found[i]["offending"]] == [k for k, c in enumerate(clean) if c <= 0.5]


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i:02}": rng.choice([0, 1, 10, 1000]) * rng.randrange(1, 9) for i in range(14)} | {None: 50}
    weight = {s: i % 3 + 1 for i, s in enumerate(sizes)}
    target, left = {}, float(sum(sizes.values()))
    while True:
        open_sources = [s for s in sizes if s not in target]
        each = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if each * weight[s] > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
    target |= {s: each * weight[s] for s in open_sources}
    rows = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert found == pytest.approx(target)
