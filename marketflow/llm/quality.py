"""Quality classification by voting of the nearest labelled documents.

Labelled texts become latent-semantic vectors: hashed trigram counts, weighted by rarity and
projected on their leading singular directions.  The vectors are broadcast; every document is
compared with all of them in blocks, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import below_share, in_fold, map_text, table, text_bytes
from marketflow.llm.grams import SLAB, Grams

BITS = 11
ECHOES, REACH = 64, 20
#: Texts whose term counts are held at once.
BLOCK = 256


@dataclass
class QualityModel:
    """Term weights, the projection, and the labelled unit vectors with their labels."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _terms(texts: pa.Array, grams: Grams) -> np.ndarray:
    """Damped term counts of each text, as rows of unit length (zero for an empty text).

    Terms are the trigrams and, in ``ECHOES`` more columns, those that come again within ``REACH``
    bytes, which tells a text that repeats its words from prose in the same words.
    """
    data, offsets = text_bytes(texts)
    width = grams.size + ECHOES
    counts = np.zeros(len(texts) * width)
    for start, codes in grams.slabs(data, offsets, REACH):
        inside = np.clip(offsets, start, start + len(codes))
        row = np.repeat(np.arange(len(texts)) * width, np.diff(inside))
        term = row + codes
        n = min(SLAB, len(codes))
        echo = np.zeros(n, bool)
        for lag in range(2, REACH + 1):
            same = term[: max(0, min(n, len(term) - lag))] == term[lag : n + lag]
            echo[: len(same)] |= same
        echo &= codes[:n] > 0
        echoed = row[:n][echo] + grams.size + codes[:n][echo] % ECHOES
        counts += np.bincount(np.concatenate([term[:n], echoed]), minlength=len(counts))
    counts = np.log1p(counts.reshape(len(texts), width)).astype(np.float32)
    counts[:, 0] = 0
    return _unit(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _no_fold() -> np.ndarray:
    return np.arange(256, dtype=np.uint8)


def train_quality(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_labelled: int = 5000, dimensions: int = 48,
) -> QualityModel:
    """Fit on about ``max_labelled`` labelled documents, chosen by a hash of their key.

    Null labels teach nothing; a labelled null text counts as empty.  Without any labelled
    document the model knows no neighbour.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    total = known.count()
    chosen = known.where(below_share("key", min(1.0, max_labelled / max(total, 1))))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # At most about max_labelled keys and numbers.
    sample = texts.join(F.broadcast(chosen), "key")
    grams = Grams(_no_fold(), BITS)
    rows = map_text(
        sample, "text", ["key", "label"], "terms binary",
        lambda batch: [pa.array([x.astype(np.float16).tobytes() for i in range(0, len(batch), BLOCK) for x in _terms(batch[i : i + BLOCK], grams)])],
    ).toArrow().sort_by("key")
    terms = np.frombuffer(b"".join(rows.column("terms").to_pylist()), np.float16).astype(np.float32).reshape(-1, grams.size + ECHOES)
    rarity = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + 1
    terms = terms * rarity
    directions = np.linalg.eigh(terms.T @ terms)[1][:, ::-1][:, :dimensions].astype(np.float32)
    return QualityModel(rarity, directions, _unit(terms @ directions), rows.column("label").to_numpy().astype(np.float32))


def vote(vectors: np.ndarray, model: QualityModel, neighbours: int) -> np.ndarray:
    """Mean label of each row's nearest labelled vectors, weighted by a power of their cosine."""
    likeness = np.maximum(vectors @ model.vectors.T, 0)
    k = min(neighbours, likeness.shape[1])
    near = np.argpartition(likeness, likeness.shape[1] - k, axis=1)[:, -k:]
    weight = np.take_along_axis(likeness, near, 1) ** 8 + 1e-9
    return (weight * model.labels[near]).sum(1) / weight.sum(1)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str, keep: list[str], neighbours: int = 15, threshold: float = 0.3,
) -> DataFrame:
    """Append ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to the kept columns.

    Null and empty texts have no neighbours and get the mean label of the labelled documents;
    so does a text that shares no term with them.  A model without labelled documents gives 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    grams = Grams(_no_fold(), BITS)

    def results(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        scores = np.full(len(texts), model.labels.mean() if len(model.labels) else 0.5)
        for i in range(0, len(texts) if len(model.labels) else 0, BLOCK):
            vectors = _unit((_terms(texts[i : i + BLOCK], grams) * model.rarity) @ model.directions)
            some = np.flatnonzero(np.abs(vectors).max(1) > 0)
            scores[i + some] = vote(vectors[some], model, neighbours)
        scores = np.clip(scores, 0, 1)
        return [pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))]

    return map_text(docs, text, keep, "score double, predicted int", results)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four of five parts of the labelled ones.

    ``held_out`` marks the documents of the fifth part, which taught the model nothing.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = in_fold("doc_id", 5, 0)
    model = train_quality(docs, labels.where(~held_out), "doc_id", "text", "quality")
    scored = score_quality(docs, model, "text", ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
