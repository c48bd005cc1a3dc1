"""Language identification as inference of a mixture.

A text is cut into short pieces.  Each learned language gives every piece a likelihood from
its byte trigrams.  Expectation-maximisation estimates the text's language proportions, and
a penalised likelihood decides how many languages the text is taken to hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import below_share, in_fold, map_text, table, text_bytes
from marketflow.llm.grams import Grams, letters_only

PIECE = 64
BITS = 16
STEPS = 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log probability of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray


def train_languages(labelled: DataFrame, key: str, text: str, lang: str, docs_per_language: int = 2000) -> LanguageModel:
    """Learn trigram likelihoods from about ``docs_per_language`` texts of each language.

    The texts are chosen by a hash of their key.  Rows without text or language teach nothing;
    with no labelled row at all the model knows no language.
    """
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = known.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, docs_per_language / n))])
    grams = Grams(letters_only(), BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for name in dict.fromkeys(languages):
                data, offsets = text_bytes(batch.column("text").filter(pa.array(languages == name)))
                total = seen.setdefault(name, np.zeros(grams.size, np.int64))
                for _, codes in grams.slabs(data, offsets):
                    total += np.bincount(codes, minlength=grams.size)
        for name, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(total[at])], names=["lang", "gram", "n"])

    counts = (
        known.where(below_share("key", share[F.col("lang")])).select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(set(counts.column("lang").to_pylist()))
    n = np.zeros((grams.size, len(languages)))
    column = np.array([languages.index(x) for x in counts.column("lang").to_pylist()], np.int64)
    n[counts.column("gram").to_numpy(), column] = counts.column("n").to_numpy()
    weights = np.log((n + 0.5) / (n.sum(0) + 0.5 * grams.size))
    # Texts' ends and runs of blanks say nothing about a language.
    blank = grams.of(np.full(3, 32, np.uint8))
    weights[[0, *blank.tolist()]] = 0
    return LanguageModel(languages, weights.astype(np.float32))


def _pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every piece of every text, and each text's number of pieces."""
    n = -(-np.diff(offsets) // PIECE)
    first = np.cumsum(n) - n
    return np.repeat(offsets[:-1] - first * PIECE, n) + np.arange(n.sum()) * PIECE, n


def _mixture(like: np.ndarray, n: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per text by expectation-maximisation over its allowed languages, and the log-likelihood."""
    first = np.cumsum(n) - n
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        each = like * np.repeat(shares, n, 0)
        each /= each.sum(1, keepdims=True)
        shares = np.add.reduceat(each, first) / n[:, None]
    total = (like * np.repeat(shares, n, 0)).sum(1)
    return shares, np.add.reduceat(np.log(np.maximum(total, 1e-300)), first)


def infer_mixtures(scores: np.ndarray, n: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the chosen languages of each text, and the confidence in the largest.

    ``scores`` holds the pieces' log-likelihoods by language, ``n`` (all positive) the pieces of
    each text.  One more language is accepted while the log-likelihood gains more than ``penalty``
    plus half the logarithm of the number of pieces.
    """
    first = np.cumsum(n) - n
    scores = (scores - scores.max(1, keepdims=True)).astype(np.float64)
    like = np.exp(np.maximum(scores, -600))
    alone = np.add.reduceat(scores, first)
    best = alone.argmax(1)
    shares = np.eye(scores.shape[1])[best]
    price = penalty + 0.5 * np.log(n + 1)
    # No mixture is likelier than each piece in its own best language, whose scores are 0.
    open_ = np.flatnonzero(-alone.max(1) > price)
    if len(open_):
        rows = np.isin(np.repeat(np.arange(len(n)), n), open_)
        part, sizes = like[rows], n[open_]
        full, _ = _mixture(part, sizes, np.ones((len(open_), scores.shape[1])))
        order = np.argsort(-full, 1, kind="stable")
        reached = alone.max(1)[open_]
        growing = np.ones(len(open_), bool)
        for k in range(2, scores.shape[1] + 1):
            allowed = np.zeros(full.shape)
            np.put_along_axis(allowed, order[:, :k], 1, 1)
            mixed, likelihood = _mixture(part, sizes, allowed)
            growing &= likelihood - reached > price[open_]
            if not growing.any():
                break
            shares[open_[growing]] = mixed[growing]
            reached = np.where(growing, likelihood, reached)
    top = shares.argmax(1)
    sure = like / like.sum(1, keepdims=True)
    return shares, np.add.reduceat(sure[np.arange(len(sure)), np.repeat(top, n)], first) / n


def identify_languages(docs: DataFrame, model: LanguageModel, text: str, keep: list[str], penalty: float = 3.0) -> DataFrame:
    """Append ``lang_pred``, ``score``, ``languages`` and ``proportions`` to the kept columns.

    ``languages`` lists the text's languages, largest proportion first.  A null text, or one
    without any letter, is ``und`` with score 0 and no languages; so is every text under a
    model that knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    grams = Grams(letters_only(), BITS)

    def results(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        letters = np.array([x is not None and (x.isalpha() or any(map(str.isalpha, x))) for x in texts.to_pylist()], bool)
        names = np.array(model.languages, object)
        out: list = [(UNKNOWN, 0.0, [], [])] * len(texts)
        if letters.any() and len(names):
            data, offsets = text_bytes(texts.filter(pa.array(letters)))
            starts, n = _pieces(offsets)
            scores = np.zeros((len(starts), len(names)), np.float32)
            for start, codes in grams.slabs(data, offsets):
                at = np.searchsorted(starts, [start, start + len(codes)])
                cuts = np.concatenate([[0], starts[at[0] : at[1]] - start])
                sums = np.add.reduceat(model.weights[codes], cuts) if len(cuts) > 1 else model.weights[codes].sum(0, keepdims=True)
                if len(cuts) > 1 and cuts[1] == 0:
                    sums[0] = 0
                scores[at[0] : at[1]] += sums[1:]
                if at[0]:
                    scores[at[0] - 1] += sums[0]
            # Overlapping trigrams count each letter three times.
            shares, sure = infer_mixtures(scores / 3, n, penalty)
            for row, share, score in zip(np.flatnonzero(letters), shares, sure, strict=True):
                held = np.argsort(-share, kind="stable")[: np.count_nonzero(share > 0.005) or 1]
                out[row] = names[held[0]], min(1.0, float(score)), names[held].tolist(), share[held].tolist()
        kinds = pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())
        return [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)]

    return map_text(docs, text, keep, "lang_pred string, score double, languages array<string>, proportions array<double>", results)


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document, learned from three of four parts of the labelled ones.

    ``held_out`` marks the documents of the fourth part, which taught the model nothing.
    """
    docs = table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train_languages(docs.where(~held_out), "doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), model, "text", ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "proportions")
