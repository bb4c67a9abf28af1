"""Text quality by a small convolutional network over raw bytes, in numpy.

Bytes are embedded, learned filters slide over them, and each filter's largest
response is kept in every chunk of the text. Chunks overlap by half and cover
the whole document. Each chunk gets a logit from its pooled responses, and the
mean over chunks gives the document's probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.samples import held_out, joined, score_texts, training_texts

HALF_CHUNK = 128
FILTER_BYTES, STRIDE = 8, 2
STEPS = HALF_CHUNK // STRIDE
PADDING = 256
# At most this many texts of each label are learned from, and bytes of them where the longest can be left out.
PER_LABEL = 900
LABEL_BYTES = 4 << 20


class ByteNetwork:
    """Embedding (257 x 8), 32 filters of 8 bytes, and a hidden layer over pooled chunks and how full they are."""

    def __init__(self, seed: int = 7, width: int = 8, filters: int = 32, hidden: int = 16):
        draw = np.random.default_rng(seed).normal
        self.params = {
            "embed": draw(0, 0.5, (257, width)), "filters": draw(0, 0.15, (FILTER_BYTES * width, filters)),
            "offset": np.zeros(filters), "inner": draw(0, 0.2, (filters + 1, hidden)), "inner_offset": np.zeros(hidden),
            "out": draw(0, 0.3, hidden), "out_offset": np.zeros(1)}
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}
        self.params["embed"][PADDING] = 0

    @staticmethod
    def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts padded to whole half-chunks, two at least, and each text's first half-chunk."""
        halves = np.maximum(2, -(-np.diff(offsets) // HALF_CHUNK))
        first = np.r_[0, np.cumsum(halves)]
        out = np.full(first[-1] * HALF_CHUNK + FILTER_BYTES, PADDING, np.int16)
        out[np.arange(len(data)) + np.repeat(first[:-1] * HALF_CHUNK - offsets[:-1], np.diff(offsets))] = data
        return out, first

    @staticmethod
    def _filled(offsets: np.ndarray, first: np.ndarray, chunk: np.ndarray) -> np.ndarray:
        """The share of each chunk that holds text, so that a short text isn't taken for a monotonous one."""
        begin = np.repeat(first[:-1], np.diff(first))[chunk]
        length = np.repeat(np.diff(offsets), np.diff(first))[chunk]
        return np.clip((length - (chunk - begin) * HALF_CHUNK) / (2 * HALF_CHUNK), 0, 1).astype(np.float32)[:, None]

    def _patches(self, symbols: np.ndarray) -> np.ndarray:
        embedded = self.params["embed"][symbols]
        windows = np.lib.stride_tricks.sliding_window_view(embedded.reshape(-1), FILTER_BYTES * embedded.shape[1])
        return windows[:: STRIDE * embedded.shape[1]][: (len(symbols) - FILTER_BYTES) // STRIDE]

    def _pooled(self, symbols: np.ndarray, first: np.ndarray):
        """Each chunk's largest response per filter; chunk i is half-chunks i and i + 1 of one text."""
        response = (self._patches(symbols) @ self.params["filters"]).reshape(-1, STEPS, len(self.params["offset"]))
        best = response.max(axis=1)
        chunk = np.delete(np.arange(first[-1]), first[1:] - 1)
        return response, best, chunk, np.maximum(best[chunk], best[chunk + 1])

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbols, first = self._padded(data, offsets)
        p = self.params
        _, _, chunk, pooled = self._pooled(symbols, first)
        active = np.hstack([np.maximum(pooled + p["offset"], 0), self._filled(offsets, first, chunk)])
        hidden = np.maximum(active @ p["inner"] + p["inner_offset"], 0)
        each = hidden @ p["out"] + p["out_offset"]
        starts = first[:-1] - np.arange(len(first) - 1)
        return np.add.reduceat(each, starts) / np.diff(np.r_[starts, len(each)])

    def gradients(self, data: np.ndarray, offsets: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; pooling passes each gradient to the position that won."""
        p = self.params
        symbols, first = self._padded(data, offsets)
        response, best, chunk, pooled = self._pooled(symbols, first)
        active = np.hstack([np.maximum(pooled + p["offset"], 0), self._filled(offsets, first, chunk)])
        inner = active @ p["inner"] + p["inner_offset"]
        hidden = np.maximum(inner, 0)
        each = hidden @ p["out"] + p["out_offset"]
        starts = first[:-1] - np.arange(len(first) - 1)
        sizes = np.diff(np.r_[starts, len(each)])
        error = 1 / (1 + np.exp(-np.add.reduceat(each, starts) / sizes)) - truth
        d_each = np.repeat(error / sizes / len(truth), sizes).astype(np.float32)
        d_inner = d_each[:, None] * p["out"] * (inner > 0)
        d_active = ((d_inner @ p["inner"].T) * (active > 0))[:, :-1]
        half = np.where(best[chunk] >= best[chunk + 1], chunk[:, None], chunk[:, None] + 1)
        column = np.arange(half.shape[1])
        step = response.argmax(axis=1)[half, column]
        at = ((half * STEPS + step) * STRIDE)[:, :, None] + np.arange(FILTER_BYTES)
        seen = symbols[at]
        width = p["embed"].shape[1]
        weights = p["filters"].T.reshape(len(column), FILTER_BYTES, width)
        d_seen = (d_active[:, :, None, None] * weights).reshape(-1, width)
        d_embed = np.stack([np.bincount(seen.reshape(-1), d_seen[:, i], 257) for i in range(width)], axis=1)
        d_embed[PADDING] = 0
        return {"embed": d_embed, "offset": d_active.sum(0), "inner": active.T @ d_inner,
                "filters": np.einsum("cf,cfw->wf", d_active, p["embed"][seen].reshape(*seen.shape[:2], -1)),
                "inner_offset": d_inner.sum(0), "out": hidden.T @ d_each, "out_offset": d_each.sum(keepdims=True)}

    def fit(self, texts: list[bytes], truth: np.ndarray, passes: int = 6, batch: int = 24, rate: float = 0.004):
        """Adam over shuffled batches of whole texts, smaller ones where texts are few."""
        batch = max(1, min(batch, len(texts) // 32))
        order = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        square = {k: np.zeros_like(v) for k, v in self.params.items()}
        step, steps = 0, passes * -(-len(texts) // batch)
        for _ in range(passes):
            shuffled = order.permutation(len(texts))
            for i in range(0, len(texts), batch):
                rows = shuffled[i: i + batch]
                step += 1
                now = rate * (1 - 0.9 * step / steps)
                for k, g in self.gradients(*joined([texts[r] for r in rows]), truth[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.params[k] -= (now * (mean[k] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self


def score_quality(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", threshold: float = 0.7, per_label: int = PER_LABEL) -> DataFrame:
    """Append held_out, score (probability of label 1) and predicted to every document.

    The network learns from at most ``per_label`` texts of each label 0 and 1,
    whole ones of ``LABEL_BYTES`` in all, outside the held-out quarter of
    ids; then it reads every text whole. Null and empty texts are scored as
    empty ones. Without usable labels of both kinds the score is the share of
    label 1 seen, or 0.5. Rows and other columns pass through; columns named as
    the new ones are replaced.
    """
    texts, truth = training_texts(documents, labels.where(F.col(label).isin(0, 1)), label, doc_id=doc_id, text=text,
                                  per_label=per_label, label_bytes=LABEL_BYTES)
    truth = np.array(truth, np.float32)
    network = ByteNetwork().fit(texts, truth) if len(set(truth.tolist())) == 2 else None
    share = float(truth.mean()) if len(truth) else 0.5

    def score(data, offsets):
        if network is None:
            return [np.full(len(offsets) - 1, share)]
        return [1 / (1 + np.exp(-network.logits(data, offsets).astype(np.float64)))]

    kept = documents.drop("held_out", "score", "predicted")
    return (score_texts(kept, text, "score double", score).withColumn("held_out", held_out(doc_id))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
