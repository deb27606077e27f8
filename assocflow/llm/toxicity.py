"""Toxicity of documents by multiple-instance learning over their sentences.

Only documents are labelled, not sentences.  A document is toxic if any of its sentences is, so
its score is the noisy-or of theirs: 1 - product(1 - score).  Fitting that score to the document
labels teaches the sentence model which sentences are to blame, and they can then be pointed out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.llm.ragged import NOT_ALPHANUMERIC, Block, ByteHashes, sentence_starts, split_words, text_blocks
from assocflow.llm.tables import about, documents, held_out, map_arrow
from assocflow.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most (about).
TRAINING_DOCUMENTS = 12_000
FEATURES = 1 << 18
#: A word enters the model only if so many training documents hold it.
LEAST_DOCUMENTS = 8
STEPS = 120
LEARNING_RATE = 0.1
PENALTY = 0.5
OFFENDING = 0.5


@dataclass
class Sentences:
    """Word features of the sentences of a block of texts."""

    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    first: np.ndarray
    row: np.ndarray

    @staticmethod
    def of(block: Block) -> Sentences:
        starts, ends, row = split_words(block, NOT_ALPHANUMERIC)
        first = sentence_starts(block, starts, row)
        hashes = ByteHashes(block, fold_case=True).of(starts, ends) if len(starts) else starts
        return Sentences(starts, ends, (hashes % FEATURES).astype(np.int64), first, row[first])


@dataclass
class SentenceModel:
    """A weight for every word feature, and a bias."""

    weights: np.ndarray
    bias: float

    def logits(self, sentences: Sentences) -> np.ndarray:
        if not len(sentences.first):
            return np.empty(0)
        return np.add.reduceat(self.weights[sentences.words], sentences.first) + self.bias


def fit_sentences(texts: pa.Array, labels: np.ndarray, seed_bias: float = -6.0) -> SentenceModel:
    """Fit the noisy-or of sentence scores to document labels.

    With A the sum of softplus(logit) over a document's sentences, its score is 1 - exp(-A).  A
    penalty on absolute weights keeps words that tell nothing at zero.  Without both labels
    among the documents no sentence gets blamed.
    """
    model = SentenceModel(np.zeros(FEATURES), seed_bias)
    if not labels.any() or labels.all():
        return SentenceModel(np.zeros(FEATURES), 20.0 if len(labels) and labels.all() else -20.0)
    words, first, rows, n = [], [], [], 0
    for block in text_blocks(texts):
        s = Sentences.of(block)
        words.append(s.words)
        first.append(s.first + n)
        rows.append(s.row + block.first)
        n += len(s.words)
    word, begin, row = np.concatenate(words), np.concatenate(first), np.concatenate(rows)
    sentence = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(word)]))
    held = np.unique(row[sentence] * FEATURES + word) % FEATURES
    used = np.bincount(held, minlength=FEATURES) >= LEAST_DOCUMENTS
    keep = used[word]
    columns = np.flatnonzero(used)
    word, sentence = np.searchsorted(columns, word[keep]), sentence[keep]
    theta = np.zeros(len(columns) + 1)
    theta[-1] = seed_bias
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        logit = np.bincount(sentence, weights=theta[word], minlength=len(begin)) + theta[-1]
        total = np.maximum(np.bincount(row, weights=np.logaddexp(0, logit), minlength=len(labels)), 1e-9)
        slope = np.where(labels, -1 / np.expm1(np.minimum(total, 50)), 1.0)[row] / (1 + np.exp(-np.clip(logit, -50, 50)))
        gradient = np.r_[np.bincount(word, weights=slope[sentence], minlength=len(columns)), slope.sum()]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        scale = np.sqrt(square / (1 - 0.99**step)) + 1e-3
        theta -= LEARNING_RATE * mean / (1 - 0.9**step) / scale
        # The absolute penalty in the same metric as the step.
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - LEARNING_RATE * PENALTY / scale[:-1], 0)
    model.weights[columns], model.bias = theta[:-1], float(theta[-1])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Fit on about ``limit`` labelled documents outside the held-out fifth."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # No more rows than the limit, so their ids and labels can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(about(known, limit)), "doc_id").select("toxic", "text").toArrow()
    texts = sample["text"].combine_chunks()
    return fit_sentences(texts, sample["toxic"].to_numpy() > 0)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """doc_id, held_out, score, predicted and offending for every row of ``docs`` (doc_id, text).

    ``offending`` lists the sentences that score 0.5 or more, with their numbers and scores.  A
    text without words, null included, has no sentence to blame and scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("sentence", pa.int32()), ("score", pa.float64()), ("text", pa.string())]))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                s = Sentences.of(block)
                logit = shared.value.logits(s)
                score = -np.expm1(-np.bincount(s.row, weights=np.logaddexp(0, logit), minlength=block.rows))
                number = np.arange(len(s.row)) - np.searchsorted(s.row, s.row)
                last = np.r_[s.first[1:], len(s.words)] - 1
                found: list[list] = [[] for _ in range(block.rows)]
                for i in np.flatnonzero(logit >= np.log(OFFENDING / (1 - OFFENDING))).tolist():
                    text = block.data[s.starts[s.first[i]] : s.ends[last[i]]].tobytes().decode()
                    found[s.row[i]].append({"sentence": int(number[i]), "score": float(1 / (1 + np.exp(-logit[i]))), "text": text})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.rows), pa.array(score.astype(float)), pa.array(found, kind)],
                    ["doc_id", "score", "offending"],
                )

    scored = map_arrow(
        docs.select("doc_id", "text"), step, "doc_id long, score double, offending array<struct<sentence:int,score:double,text:string>>"
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and name the sentences behind the score."""
    docs = documents(spark, folder)
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, folder, "labels")))
