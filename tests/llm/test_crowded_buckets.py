"""Near duplicates among many texts that lie just below the limit with each other."""

import random

from assocflow.llm.near_duplicates import link_near_duplicates


def test_links_are_found_in_crowded_buckets(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]

    def edited(words, n):
        words = list(words)
        for i in rng.sample(range(len(words)), n):
            words[i] = f"x{rng.randrange(10**9)}"
        return words

    # Made-up texts: 300 variants of one text, and a closer variant of every tenth of them.
    texts = [edited(base, 7) for _ in range(300)]
    texts += [edited(words, 5) for words in texts[::10]]
    sets = [set(zip(words, words[1:])) for words in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in link_near_duplicates(docs, shingle_words=2).collect()}
    assert 100 < len(set(component)) < len(texts)
    assert found == dict(enumerate(component))
