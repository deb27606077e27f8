"""Languages of words in running text by a linear-chain conditional random field.

Each word gets a score for every language from its spelling (the word itself, its beginnings and
endings, its three-byte pieces), and learned transitions tie neighbouring words together.
Forward-backward over a sentence then gives every word's language probabilities, also where a
text switches between languages.  A document's language is the one that most of its words have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.llm.ragged import Block, ByteHashes, mix, ranges, sentence_starts, split_words, text_blocks
from assocflow.llm.tables import documents, held_out, map_arrow

#: Labelled documents that the model is fitted on (about), shared equally among the languages.
TRAINING_DOCUMENTS = 800
#: However many languages there are, each may have so many of them.
LANGUAGE_DOCUMENTS = 200
FEATURES = 1 << 18
#: Longer sentences are labelled in stretches of so many words.
CHAIN_WORDS = 48
STEPS = 30
LEARNING_RATE = 0.15
UNDETERMINED = "und"
#: Words are runs of ASCII letters and characters beyond ASCII.
NOT_LETTER = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])


def spelling(hashes: ByteHashes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word, and where those of each word begin."""
    length = ends - starts
    pieces = np.maximum(length - 2, 1)
    begin = ranges(starts, pieces)
    groups = [hashes.of(starts, ends)]
    groups += [mix(hashes.of(starts, np.minimum(starts + k, ends)) + np.uint64(k)) for k in (1, 2, 3)]
    groups += [mix(hashes.of(np.maximum(ends - k, starts), ends) + np.uint64(10 + k)) for k in (1, 2, 3, 4)]
    inner = mix(hashes.of(begin, np.minimum(begin + 3, np.repeat(ends, pieces))) + np.uint64(20))
    count = pieces + len(groups)
    first = np.cumsum(count) - count
    out = np.empty(int(count.sum()), np.uint64)
    for k, group in enumerate(groups):
        out[first + k] = group
    out[ranges(first + len(groups), pieces)] = inner
    return (out % np.uint64(FEATURES)).astype(np.int64), first


@dataclass
class Chains:
    """Distinct words of a block and the sentences that they form, longest sentence first."""

    features: np.ndarray
    first_feature: np.ndarray
    word: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(block: Block) -> Chains:
        starts, ends, row = split_words(block, NOT_LETTER)
        if not len(starts):
            return Chains(*[np.empty(0, np.int64)] * 6)
        hashes = ByteHashes(block, fold_case=True)
        _, first, word = np.unique(hashes.of(starts, ends), return_index=True, return_inverse=True)
        features, first_feature = spelling(hashes, starts[first], ends[first])
        sentence = sentence_starts(block, starts, row)
        length = np.diff(np.r_[sentence, len(starts)])
        parts = -(-length // CHAIN_WORDS)
        begin = ranges(np.zeros(len(parts), np.int64), parts) * CHAIN_WORDS + np.repeat(sentence, parts)
        length = np.minimum(np.repeat(sentence + length, parts) - begin, CHAIN_WORDS)
        order = np.argsort(-length, kind="stable")
        return Chains(features, first_feature, word, row, begin[order], length[order])


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities of every word, given its scores and those of neighbouring labels.

    ``starts`` and ``lengths`` delimit the chains, longest first; all chains advance together.
    ``expected``, if given, receives the expected number of each transition.
    """
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    forward = local.copy()
    forward[starts] /= forward[starts].sum(axis=1, keepdims=True)
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        value = (forward[at - 1] @ step) * local[at]
        forward[at] = value / value.sum(axis=1, keepdims=True)
    backward = np.ones_like(local)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        later = local[at] * backward[at]
        if expected is not None:
            norm = np.einsum("ni,ij,nj->n", forward[at - 1], step, later)
            expected += step * ((forward[at - 1] / norm[:, None]).T @ later)
        value = later @ step.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Spelling weights (a column for each language) and transitions between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, chains: Chains) -> np.ndarray:
        """Language probabilities of each word of a block, in text order."""
        if not len(chains.word):
            return np.empty((0, len(self.languages)))
        scores = np.add.reduceat(self.weights[chains.features], chains.first_feature, axis=0)
        return forward_backward(scores[chains.word], self.transitions, chains.starts, chains.lengths)


def fit_languages(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Fit spelling weights and transitions to documents of known language.

    Labelled documents hold one language each, which says nothing about switches.  Every other
    chain is therefore joined to one of another document, so that the model sees both.
    """
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages or [UNDETERMINED], np.zeros((FEATURES, 1)), np.zeros((1, 1)))
    label = np.searchsorted(languages, labels)
    features, first_feature, word, truth, starts, lengths = ([] for _ in range(6))
    n_features = n_distinct = n_words = 0
    for block in text_blocks(texts):
        c = Chains.of(block)
        features.append(c.features)
        first_feature.append(c.first_feature + n_features)
        word.append(c.word + n_distinct)
        truth.append(label[c.row + block.first])
        starts.append(c.starts + n_words)
        lengths.append(c.lengths)
        n_features, n_distinct, n_words = n_features + len(c.features), n_distinct + len(c.first_feature), n_words + len(c.word)
    feature, begin = np.concatenate(features), np.concatenate(first_feature)
    start, length = np.concatenate(starts), np.concatenate(lengths)
    order = np.random.default_rng(0).permutation(len(start))
    start, length = start[order], length[order]
    # Words in the order of the shuffled chains: neighbours two by two form one chain.
    moved = ranges(start, length)
    word, truth = np.concatenate(word)[moved], np.concatenate(truth)[moved]
    begins = np.cumsum(length) - length
    joined = np.ones(len(length), bool)
    joined[1 : len(length) // 2 : 2] = False
    start = begins[joined]
    length = np.diff(np.r_[start, len(word)])
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]

    columns, feature = np.unique(feature, return_inverse=True)
    owner = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(feature)]))
    k = len(languages)
    seen = np.zeros((len(begin), k))
    np.add.at(seen, (word, truth), 1)
    inside = np.ones(len(word), bool)
    inside[start] = False
    at = np.flatnonzero(inside)
    steps_seen = np.zeros((k, k))
    np.add.at(steps_seen, (truth[at - 1], truth[at]), 1)
    weights, transitions = np.zeros((len(columns), k)), np.zeros((k, k))
    squares = [np.zeros_like(weights), np.zeros_like(transitions)]
    for _ in range(STEPS):
        scores = np.add.reduceat(weights[feature], begin, axis=0)
        steps_expected = np.zeros((k, k))
        probability = forward_backward(scores[word], transitions, start, length, steps_expected)
        wrong = np.stack([np.bincount(word, weights=probability[:, i], minlength=len(begin)) for i in range(k)], axis=1) - seen
        slope = np.stack([np.bincount(feature, weights=wrong[owner, i], minlength=len(columns)) for i in range(k)], axis=1)
        for values, gradient, square in ((weights, slope + 0.1 * weights, squares[0]), (transitions, steps_expected - steps_seen, squares[1])):
            square += gradient**2
            values -= LEARNING_RATE * gradient / np.sqrt(square + 1e-6)
    table = np.zeros((FEATURES, k), np.float32)
    table[columns] = weights
    return LanguageModel(languages, table, transitions)


def train_languages(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on documents of known language outside the held-out fifth.

    Each language has its own sample: all its documents, or about as many as its equal part of
    ``limit`` (``LANGUAGE_DOCUMENTS`` at least).  So a rare language is learned in a table of any size.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    sizes = known.groupBy("lang").count().toArrow()
    most = max(LANGUAGE_DOCUMENTS, limit // max(1, sizes.num_rows))
    shares = docs.sparkSession.createDataFrame([(lang, most / n) for lang, n in zip(*sizes.to_pydict().values())], "lang string, share double")
    place = F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    known = known.join(F.broadcast(shares), "lang").where(place < F.col("share"))
    sample = known.select("lang", "text").toArrow()
    return fit_languages(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred, score and shares for every row of ``docs`` (doc_id, text).

    ``shares`` gives the part of the text's words in each language, ``score`` that of the
    largest.  A text without a letter, null included, is "und" with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                chains = Chains.of(block)
                of_word = model.word_probabilities(chains)
                count = np.bincount(chains.row, minlength=block.rows)
                mass = np.stack([np.bincount(chains.row, weights=p, minlength=block.rows) for p in of_word.T], axis=1)
                share = mass / np.maximum(count, 1)[:, None]
                best = share.argmax(axis=1)
                letters = count > 0
                # Characters beyond ASCII need not be letters: look at texts that have nothing else.
                ascii_letters = np.r_[0, np.cumsum(~NOT_LETTER[block.data] & (block.data < 128))]
                for i in np.flatnonzero(letters & (np.diff(ascii_letters[block.bounds]) == 0)).tolist():
                    text = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode()
                    letters[i] = any(map(str.isalpha, text))
                names = np.array(model.languages, dtype=object)[best]
                names[~letters] = UNDETERMINED
                score = np.where(letters, share[np.arange(block.rows), best], 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.rows),
                        pa.array(names, pa.string()),
                        pa.array(np.minimum(score, 1.0)),
                        pa.array([dict(zip(model.languages, s)) for s in share.tolist()], pa.map_(pa.string(), pa.float64())),
                    ],
                    ["doc_id", "lang_pred", "score", "shares"],
                )

    found = map_arrow(docs.select("doc_id", "text"), step, "doc_id long, lang_pred string, score double, shares map<string,double>")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the main language of every document."""
    docs = documents(spark, folder)
    return identify_languages(docs, train_languages(docs))
