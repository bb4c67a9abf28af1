"""Toxicity by subword embeddings averaged into a linear softmax, in numpy.

Words are bags of character n-grams with their ends marked, each n-gram a
learned vector in a hashed table. Vectors are averaged over short overlapping
passages that cover the whole text, and a linear softmax, trained jointly with
the vectors, gives each passage a probability; the most toxic passage speaks
for the text, so length doesn't dilute a few words. A misspelling shares most
n-grams with the word it comes from.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.samples import held_out, joined, score_texts, training_texts
from aerolog.llm.textbytes import LOWER, U64, mix

BUCKETS = 1 << 17
NGRAMS = (3, 4, 5)
WIDTH = 8
# Passages of 32 bytes, one beginning every 16.
HALF_PASSAGE = 16
# How steeply the first guess turns an n-gram's log-odds into a probability.
SHARPNESS = 8.0
PER_LABEL = 2000
LABEL_BYTES = 8 << 20

# Letters, digits and non-ASCII bytes stay; anything else ends a word.
_SYMBOL = np.where([chr(b).isalnum() or b >= 128 for b in range(256)], LOWER, 32).astype(np.uint8)


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket and first byte of every n-gram inside a word or touching one of its ends.

    Texts are laid out with a separator on either side; positions refer to
    that layout, in which text i begins at ``offsets[i] + i + 1``.
    """
    laid = np.full(len(data) + len(offsets), 32, np.uint8)
    laid[np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = _SYMBOL[data]
    gap = np.r_[0, np.cumsum(laid == 32)]
    code = laid.astype(U64)
    rolled, buckets, positions = code.copy(), [], []
    for n in range(2, max(NGRAMS) + 1):
        rolled = (rolled[:-1] * U64(257)) + code[n - 1:]
        if n in NGRAMS:
            # No separator but at the ends.
            at = np.flatnonzero(gap[n - 1: len(laid)] - gap[1: len(laid) - n + 2] == 0)
            buckets.append((mix(rolled[at]) & U64(BUCKETS - 1)).astype(np.int32))
            positions.append(at)
    return np.concatenate(buckets), np.concatenate(positions)


def _passages(offsets: np.ndarray) -> np.ndarray:
    """First half-passage of each text; texts take two at least."""
    return np.r_[0, np.cumsum(np.maximum(2, -(-np.diff(offsets) // HALF_PASSAGE)))]


def _half_of(positions: np.ndarray, offsets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The half-passage each n-gram begins in."""
    begin = offsets[:-1] + np.arange(1, len(offsets))
    text = np.searchsorted(begin - 1, positions, "right") - 1
    last = first[text + 1] - first[text] - 1
    return first[text] + np.clip((positions - begin[text]) // HALF_PASSAGE, 0, last)


class SubwordSoftmax:
    """N-gram vectors and the softmax over their passage means."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed).normal
        self.vectors = draw(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32)
        self.weights = draw(0, 0.5, (WIDTH, 2)).astype(np.float32)
        self.offset = np.zeros(2, np.float32)

    def _begin(self, prepared: list, truth: np.ndarray) -> None:
        """Start one dimension at each n-gram's log-odds of standing in a toxic text.

        Otherwise the first choice of a text's most toxic passage is chance.
        """
        counts = np.zeros((2, BUCKETS))
        for (buckets, _), label in zip(prepared, truth, strict=True):
            counts[int(label), np.unique(buckets)] += 1
        share = (counts + 0.5) / (np.bincount(truth, minlength=2)[:, None] + 1)
        seen = counts.sum(0)
        self.vectors[:, 0] = (np.log(share[1] / share[0]) * seen / (seen + 5)).clip(-1, None)
        self.weights[0] = -SHARPNESS / 2, SHARPNESS / 2

    def fit(self, texts: list[bytes], truth: np.ndarray, passes: int = 6, batch: int = 32, rate: float = 0.05):
        """Adagrad on whole texts; each text learns through its most toxic passage."""
        order = np.random.default_rng(2)
        seen = {"v": np.full(BUCKETS, 1e-6, np.float32), "w": np.full((WIDTH, 2), 1e-6), "o": np.full(2, 1e-6)}
        prepared = []
        for text in texts:
            data, offsets = joined([text])
            buckets, positions = _subwords(data, offsets)
            first = _passages(offsets)
            half = _half_of(positions, offsets, first)
            by = np.argsort(half, kind="stable")
            prepared.append((buckets[by], np.searchsorted(half[by], np.arange(first[-1] + 1))))
        self._begin(prepared, truth)
        for _ in range(passes):
            shuffled = order.permutation(len(texts))
            score = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
            for i in range(0, len(texts), batch):
                bags, sizes, labels = [], [], []
                for row in shuffled[i: i + batch]:
                    buckets, cuts = prepared[row]
                    total = np.r_[0, np.cumsum(score[buckets])][cuts]
                    size = cuts[2:] - cuts[:-2]
                    best = int(np.argmax((total[2:] - total[:-2]) / np.maximum(size, 1)))
                    bag = buckets[cuts[best]: cuts[best + 2]]
                    if len(bag):
                        bags.append(bag)
                        sizes.append(len(bag))
                        labels.append(int(truth[row]))
                if not bags:
                    continue
                flat, sizes, labels = np.concatenate(bags), np.array(sizes), np.array(labels)
                means = np.add.reduceat(self.vectors[flat], np.r_[0, np.cumsum(sizes)[:-1]], axis=0) / sizes[:, None]
                logits = means @ self.weights + self.offset
                error = np.exp(logits - logits.max(1, keepdims=True))
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(labels)), labels] -= 1
                d_means, d_weights, d_offset = error @ self.weights.T, means.T @ error, error.sum(0)
                seen["w"] += d_weights ** 2
                seen["o"] += d_offset ** 2
                self.weights -= (rate * d_weights / np.sqrt(seen["w"])).astype(np.float32)
                self.offset -= (rate * d_offset / np.sqrt(seen["o"])).astype(np.float32)
                used, place = np.unique(flat, return_inverse=True)
                each = np.repeat(d_means / sizes[:, None], sizes, axis=0)
                step = np.stack([np.bincount(place, each[:, d]) for d in range(WIDTH)], axis=1)
                seen["v"][used] += (step ** 2).mean(1)
                self.vectors[used] -= (rate * step / np.sqrt(seen["v"][used])[:, None]).astype(np.float32)
                score[used] = self.vectors[used] @ (self.weights[:, 1] - self.weights[:, 0])
        return self

    def scorer(self):
        """Probability of toxicity per text, from one number per n-gram: the softmax is linear in the means."""
        margin = (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float64)
        offset = float(self.offset[1] - self.offset[0])

        def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            buckets, positions = _subwords(data, offsets)
            first = _passages(offsets)
            half = _half_of(positions, offsets, first)
            total, size = np.bincount(half, margin[buckets], first[-1]), np.bincount(half, minlength=first[-1])
            mean = (total[:-1] + total[1:]) / np.maximum(size[:-1] + size[1:], 1)
            mean = np.append(mean, -np.inf)
            mean[first[1:] - 1] = -np.inf  # a passage never spans two texts
            return 1 / (1 + np.exp(-(np.maximum.reduceat(mean, first[:-1]) + offset)))

        return score


def score_toxicity(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", threshold: float = 0.3, per_label: int = PER_LABEL) -> DataFrame:
    """Append held_out, score (probability of label 1) and predicted to every document.

    Learns from at most ``per_label`` texts of each label 0 and 1, whole
    ones of ``LABEL_BYTES`` in all, outside the held-out quarter of ids;
    then reads every text whole. Null and empty texts are scored as empty ones.
    Without usable labels of both kinds the score is the share of label 1 seen,
    or 0.5. Rows and other columns pass through; columns named as the new ones
    are replaced.
    """
    texts, truth = training_texts(documents, labels.where(F.col(label).isin(0, 1)), label, doc_id=doc_id, text=text,
                                  per_label=per_label, label_bytes=LABEL_BYTES)
    share = float(np.mean(truth)) if truth else 0.5
    model = SubwordSoftmax().fit(texts, np.array(truth, int)).scorer() if len(set(truth)) == 2 else None

    def score(data, offsets):
        return [np.full(len(offsets) - 1, share) if model is None else model(data, offsets)]

    kept = documents.drop("held_out", "score", "predicted")
    return (score_texts(kept, text, "score double", score).withColumn("held_out", held_out(doc_id))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
