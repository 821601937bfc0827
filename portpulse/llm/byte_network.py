"""Quality score of whole texts: a convolutional network over bytes, in numpy.

Learned filters of a few bytes' width run over every byte of a text.  The
text is cut into chunks that overlap by the filters' width, so no window is
missed; each chunk keeps every filter's strongest response, and the mean of
the chunks' scores makes one probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.text_blocks import TextBlock, map_texts

WIDTH, CHUNK = 5, 256
#: Training uses at most this many labelled texts of each class, and so many chunks of each.
TEXTS, CHUNKS = 1500, 4


class ByteNetwork:
    def __init__(self, filters: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.w = {"filter": rng.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32),
                  "shift": np.zeros(filters, np.float32),
                  "mix": rng.normal(0, 0.5, filters).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _respond(self, x: np.ndarray) -> np.ndarray:
        """Filter responses at each place of byte arrays padded by WIDTH - 1."""
        n = x.shape[-1] - WIDTH + 1
        out = self.w["filter"][0][x[..., :n]]
        for k in range(1, WIDTH):
            out += self.w["filter"][k][x[..., k:n + k]]
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02,
            seed: int = 0) -> None:
        """Train on chunks (texts, chunks, CHUNK + WIDTH - 1) and labels 0 or 1."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows = order[at:at + batch]
                part = x[rows]
                raw = self._respond(part)
                top = raw.argmax(2)
                best = np.take_along_axis(raw, top[:, :, None], 2)[:, :, 0] + self.w["shift"]
                pooled = np.tanh(best)
                p = 1 / (1 + np.exp(-((pooled @ self.w["mix"]).mean(1) + self.w["bias"])))
                slope = (p - y[rows]) / len(rows)
                d_pool = slope[:, None, None] / x.shape[1] * self.w["mix"] * (1 - pooled ** 2)
                grad = {"filter": np.zeros_like(self.w["filter"]), "shift": d_pool.sum((0, 1)),
                        "mix": (slope[:, None] * pooled.mean(1)).sum(0), "bias": slope.sum(keepdims=True)}
                text, chunk, own = np.indices(top.shape)
                for k in range(WIDTH):
                    np.add.at(grad["filter"][k], (part[text, chunk, top + k], own), d_pool)
                step += 1
                for k, g in grad.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)

    def score(self, data: np.ndarray) -> float:
        """Probability of label 1 for the bytes of one whole text."""
        total, chunks = 0.0, 0
        span = 128 * CHUNK
        for at in range(0, max(1, len(data)), span):
            part = data[at:at + span + WIDTH - 1]
            missing = min(len(data) - at, span) + WIDTH - 1 - len(part)
            part = np.concatenate([part, np.zeros(max(missing, WIDTH - len(part)), np.uint8)])
            raw = self._respond(part)
            best = np.maximum.reduceat(raw, np.arange(0, len(raw), CHUNK), axis=0)
            scores = np.tanh(best + self.w["shift"]) @ self.w["mix"]
            total, chunks = total + float(scores.sum()), chunks + len(scores)
        return float(1 / (1 + np.exp(-(total / chunks + float(self.w["bias"][0])))))


def _chunk(text: bytes, seed: int) -> np.ndarray:
    size = CHUNK + WIDTH - 1
    rng = np.random.default_rng(seed)
    out = np.zeros((CHUNKS, size), np.uint8)
    for k in range(CHUNKS):
        at = int(rng.integers(0, max(1, len(text) - size + 1)))
        part = text[at:at + size]
        out[k, :len(part)] = np.frombuffer(part, np.uint8)
    return out


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
          text: str = "text") -> ByteNetwork:
    """Train on at most TEXTS labelled texts of each class, chosen by a hash of
    the id, and CHUNKS chunks from anywhere in each.  Without both classes the
    network stays as it began."""
    known = labels.where(F.col(id_column).isNotNull()).select(id_column, label).distinct()
    picked = None
    for value in (0, 1):
        own = known.where(F.col(label) == value).orderBy(F.xxhash64(id_column), id_column).limit(TEXTS)
        picked = own if picked is None else picked.unionByName(own)
    # The sample has a fixed bound, so it may be sent to every task.
    rows = docs.select(id_column, text).join(F.broadcast(picked), id_column).select(text, label)

    def cut(batches):
        import pyarrow as pa
        for batch in batches:
            block = TextBlock(batch.column(0))
            chunks = [_chunk(block.raw(i), len(block.raw(i))).tobytes() for i in range(block.n)]
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.binary()), batch.column(1).cast(pa.int32())],
                                             names=["chunks", "label"])

    sample = sorted((r.chunks, r.label) for r in rows.mapInArrow(cut, "chunks binary, label int").collect())
    network = ByteNetwork()
    if len({y for _, y in sample}) == 2:
        x = np.frombuffer(b"".join(bytes(c) for c, _ in sample), np.uint8).reshape(len(sample), CHUNKS, -1)
        network.fit(x, np.array([y for _, y in sample], np.float32))
    return network


def held_out(id_column: str | Column = "doc_id") -> Column:
    """A fixed fifth of the ids, never trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def scored(docs: DataFrame, keep: list[str], network: ByteNetwork, text: str = "text") -> DataFrame:
    """Columns ``keep`` and the score of each whole text; null is an empty text."""
    def start():
        return lambda block: [[network.score(block.data[a:b]) for a, b in
                               zip(block.offsets[:-1], block.offsets[1:], strict=True)]]

    return map_texts(docs, keep, "score double", start, text)
