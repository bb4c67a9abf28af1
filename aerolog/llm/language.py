"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often each hashed byte n-gram occurs. A softmax over
families decides where a text belongs; linear support vector machines, one for
each pair of languages of that family, then vote. Related languages share most
n-grams, so each machine only has to weigh what tells its two apart.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.samples import held_out, joined, score_texts, training_texts
from aerolog.llm.textbytes import LOWER, U64, mix

# Families of common languages by ISO 639-1 code. A code not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk tr uz",
    "uralic": "et fi hu",
    "semitic": "ar he mt",
}
BUCKETS = 1 << 12
PER_LANGUAGE = 250
LABEL_BYTES = 2 << 20
_SYMBOL = np.where([chr(b).isalpha() or b >= 128 for b in range(256)], LOWER, 32).astype(np.uint8)


def _ngrams(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the n-gram beginning at each byte, for n = 1, 2, 3; anything but letters counts as a space."""
    code = _SYMBOL[data].astype(U64)
    rolled, out = code + U64(1), []
    for n in (1, 2, 3):
        if n > 1:
            rolled = rolled[:-1] * U64(257) + code[n - 1:]
        out.append((mix(rolled) & U64(BUCKETS - 1)).astype(np.int32))
    return out


def _frequencies(texts: list[bytes]) -> np.ndarray:
    rows = [sum(np.bincount(g, minlength=BUCKETS) for g in _ngrams(joined([t])[0])) for t in texts]
    return np.array([r / max(1, r.sum()) for r in rows], np.float32)


def _descend(gradient, shape: tuple, steps: int = 120, rate: float = 0.05) -> np.ndarray:
    """Adam on a full-batch gradient."""
    w, mean, square = (np.zeros(shape, np.float32) for _ in range(3))
    for i in range(1, steps + 1):
        g = gradient(w)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        w -= rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-6)
    return w


def _softmax(x: np.ndarray, label: np.ndarray, classes: int, penalty: float = 1e-3) -> np.ndarray:
    truth = np.eye(classes, dtype=np.float32)[label]

    def gradient(w):
        z = x @ w
        p = np.exp(z - z.max(1, keepdims=True))
        return x.T @ (p / p.sum(1, keepdims=True) - truth) / len(x) + penalty * w

    return _descend(gradient, (x.shape[1], classes))


def _support_vectors(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss."""
    def gradient(w):
        slack = np.maximum(0, 1 - sign * (x @ w))
        return -(x.T @ (slack * sign)) * 2 / len(x) + penalty * w

    return _descend(gradient, (x.shape[1],))


class FamilyTree:
    """The fitted tables: a column of n-gram weights per family and per pair of related languages."""

    def __init__(self, texts: list[bytes], languages: list[str], families: dict[str, str]):
        of = {code: name for name, codes in families.items() for code in codes.split()}
        self.languages = sorted(set(languages))
        family = [of.get(lang, lang) for lang in self.languages]
        self.families = sorted(set(family))
        self.members = [[i for i, f in enumerate(family) if f == name] for name in self.families]
        self.pairs = [p for m in self.members for p in combinations(m, 2)]
        label = np.array([self.languages.index(lang) for lang in languages])
        x = _frequencies(texts)
        # Common and rare n-grams weigh alike; the constant column is the offset.
        scale = 1 / (x.std(axis=0) + 1e-5) / np.sqrt(BUCKETS)
        x = np.hstack([x * scale, np.ones((len(x), 1), np.float32)])
        group = np.array([self.families.index(f) for f in family])[label]
        columns = [_softmax(x, group, len(self.families))]
        for a, b in self.pairs:
            rows = np.flatnonzero((label == a) | (label == b))
            columns.append(_support_vectors(x[rows], np.where(label[rows] == a, 1, -1).astype(np.float32))[:, None])
        weights = np.hstack(columns)
        self.table, self.offset = weights[:-1] * scale[:, None], weights[-1]

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and how sure that is."""
        total = np.zeros((len(offsets) - 1, self.table.shape[1]))
        count = np.zeros(len(offsets) - 1)
        for n, buckets in enumerate(_ngrams(data), 1):
            # n-grams that begin in a text and end in it.
            ends = np.maximum(offsets[1:] - n + 1, offsets[:-1])
            count += ends - offsets[:-1]
            for k in range(self.table.shape[1]):
                sums = np.r_[0, np.cumsum(self.table[:, k][buckets], dtype=np.float64)]
                total[:, k] += sums[np.minimum(ends, len(buckets))] - sums[np.minimum(offsets[:-1], len(buckets))]
        value = total / np.maximum(count, 1)[:, None] + self.offset
        z = value[:, : len(self.families)]
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        votes = np.zeros((len(count), len(self.languages)))
        for k, (a, b) in enumerate(self.pairs, len(self.families)):
            first = 1 / (1 + np.exp(-4 * value[:, k]))
            votes[:, a] += first
            votes[:, b] += 1 - first
        for f, members in enumerate(self.members):
            if len(members) == 1:
                votes[:, members[0]] = 1
            else:
                votes[:, members] *= 2 / (len(members) * (len(members) - 1))
            votes[:, members] += 2.0 * (z.argmax(1) == f)[:, None]  # only the chosen family's languages stand
        best = votes.argmax(1)
        rows = np.arange(len(best))
        return [self.languages[i] for i in best], np.clip(p.max(1) * (votes[rows, best] - 2), 0, 1)


def identify_language(documents: DataFrame, labelled: DataFrame | None = None, *, doc_id: str = "doc_id",
                      text: str = "text", language: str = "lang", families: dict[str, str] | None = None,
                      per_language: int = PER_LANGUAGE) -> DataFrame:
    """Append held_out, lang_pred and score to every document.

    Learns from at most ``per_language`` texts of each known language, whole
    ones of ``LABEL_BYTES`` in all, outside the held-out quarter of ids, and
    reads every text whole. ``und`` with score 0 where the text is null or has
    no letter, or where no language could be learned. ``families`` maps family
    names to codes separated by spaces. Other columns pass through; columns named
    as the new ones are replaced.
    """
    labelled = documents if labelled is None else labelled
    texts, known = training_texts(labelled, labelled, language, doc_id=doc_id, text=text,
                                  per_label=per_language, label_bytes=LABEL_BYTES)
    tree = FamilyTree(texts, known, families or FAMILIES) if texts else None

    def score(data, offsets):
        if tree is None:
            return [["und"] * (len(offsets) - 1), np.zeros(len(offsets) - 1)]
        return tree.predict(data, offsets)

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    kept = documents.drop("held_out", "lang_pred", "score")
    return (score_texts(kept, text, "lang_pred string, score double", score)
            .withColumn("score", F.when(letters, F.col("score")).otherwise(0.0))
            .withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise("und"))
            .withColumn("held_out", held_out(doc_id)))
