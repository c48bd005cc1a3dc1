"""Spelling variants: words that differ from a far more frequent word by one edit.

A word is a point whose coordinates count its letters.  One edit moves that point by an L1 distance
of at most two: an inserted letter adds one to a coordinate, a deleted one takes one away, a
replaced one does both.  A small k-d tree, learned from a sample of the words, deals all words out
to boxes of bounded size; each word also visits the boxes that one edit can reach.  Within a box,
k-d trees per length find the few words with nearly the same letters, and these are compared
letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.common import below_share, saved

#: A run of letters of the Latin alphabets.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters whose code points agree modulo this number are counted together, which only brings points nearer.
AXES = 32
#: Words that one box of the shared tree should hold, and the largest sample that the tree is learned from.
BOX = 16_384
MAX_SAMPLE = 65_536
#: Words in a leaf of the trees within a box, and queries compared with a leaf at once.
LEAF = 48
BLOCK = 8192


def letter_runs(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row ``run`` for every maximal run of letters of whole texts, A-Z lower-cased, with the ``keep`` columns."""
    upper = "".join(map(chr, range(65, 91)))
    runs = F.regexp_extract_all(F.translate(F.col(text), upper, upper.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select(*[c for c in keep if c.lower() != "run"], F.explode(runs).alias("run"))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Points of words of one length, given as a row of code points each."""
    cells = np.arange(len(codes))[:, None] * AXES + codes % AXES
    return np.bincount(cells.ravel(), minlength=len(codes) * AXES).reshape(-1, AXES).astype(float)


def by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, code points) for the words of each length."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        letters = "".join(words.take(pa.array(rows)).to_pylist()).encode("utf-32-le")
        yield length, rows, np.frombuffer(letters, np.uint32).reshape(len(rows), length)


class LetterTree:
    """A k-d tree over letter counts, cut at medians of the most varied letter down to ``leaf`` points a box."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        self.boxes: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf: int) -> tuple | int:
        here = points[rows]
        if len(rows) > leaf and (varied := here.var(0)).any():
            axis = int(varied.argmax())
            values = here[:, axis]
            limit = min(math.floor(np.median(values)), values.max() - 1)
            low = values <= limit
            return axis, limit, self._grow(points, rows[low], leaf), self._grow(points, rows[~low], leaf)
        self.boxes.append(rows)
        return len(self.boxes) - 1

    def reached(self, points: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """(box, rows of ``points``) wherever adding up to ``more`` letters and removing up to ``fewer`` can lead into the box."""
        none = np.zeros(len(points))
        open_nodes = [(self.root, np.arange(len(points)), none, none, {})]
        while open_nodes:
            node, rows, added, removed, bounds = open_nodes.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            axis, limit, low, high = node
            values, (least, most) = points[rows, axis], bounds.get(axis, (-np.inf, np.inf))
            fall = removed + np.maximum(values - limit, 0) - np.maximum(values - most, 0)
            rise = added + np.maximum(limit + 1 - values, 0) - np.maximum(least - values, 0)
            below, above = fall <= fewer, rise <= more
            open_nodes.append((low, rows[below], added[below], fall[below], bounds | {axis: (least, limit)}))
            open_nodes.append((high, rows[above], rise[above], removed[above], bounds | {axis: (limit + 1, most)}))


def one_edit(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one inserted, deleted or replaced letter, row by row."""
    if one.shape[1] == two.shape[1]:
        return (one != two).sum(1) == 1
    short, long = sorted((one, two), key=lambda codes: codes.shape[1])
    front = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return front + back >= short.shape[1]


def near_words(asked: pa.Array, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``asked`` and of ``words`` that are one edit apart."""
    trees = {}
    for length, rows, codes in by_length(words):
        points = letter_counts(codes)
        trees[length] = rows, codes, points, LetterTree(points, LEAF)
    for length, rows, codes in by_length(asked):
        points = letter_counts(codes)
        for step in (-1, 0, 1):
            if length + step not in trees:
                continue
            their_rows, their_codes, their_points, tree = trees[length + step]
            for box, reaching in tree.reached(points, more=int(step >= 0), fewer=int(step <= 0)):
                inside = tree.boxes[box]
                for top in range(0, len(reaching), BLOCK):
                    block = reaching[top : top + BLOCK]
                    here, there = points[block], their_points[inside]
                    # Among words of these lengths an L1 distance of at most two is a squared distance of at most two.
                    apart = (here**2).sum(1)[:, None] + (there**2).sum(1) - 2 * here @ there.T
                    i, j = np.nonzero(apart <= 2)
                    i, j = block[i], inside[j]
                    near = one_edit(codes[i], their_codes[j])
                    yield rows[i[near]], their_rows[j[near]]


def _search(box: pa.Table) -> pa.Table:
    """For each word that visits a box: its near words there, and the most frequent of them."""
    box = box.combine_chunks()
    own = box.filter(box["own"])
    # The most frequent words first, ties in code-point order.
    order = sorted(range(len(own)), key=list(zip((-own["n"].to_numpy()).tolist(), own["word"].to_pylist(), strict=True)).__getitem__)
    own = own.take(pa.array(order, pa.int64())).combine_chunks()
    plain = lambda table: table["word"].combine_chunks() if table["word"].num_chunks != 1 else table["word"].chunk(0)
    count, first = np.zeros(len(box), np.int64), np.full(len(box), len(own))
    for asked, found in near_words(plain(box), plain(own)) if len(own) else ():
        np.add.at(count, asked, 1)
        np.minimum.at(first, asked, found)
    met = pa.array(np.flatnonzero(count))
    best = own.take(pa.array(first[count > 0]))
    return pa.table({"word": box["word"].take(met), "n_near": pa.array(count[count > 0]), "near": best["word"], "near_n": best["n"]})


def near_word_counts(words: DataFrame) -> DataFrame:
    """Of a stored table (word, n) of distinct words, those with near words: (word, n_near, best), ``best`` as (less, near).

    ``less`` is the negative frequency of ``near``, the most frequent near word.
    """
    total = words.count()
    sample = words.where(below_share("word", min(1.0, MAX_SAMPLE / max(total, 1)))).select("word").toArrow()["word"].combine_chunks()
    points = np.vstack([np.zeros((0, AXES)), *[letter_counts(codes) for _, _, codes in by_length(pa.array(sorted(sample.to_pylist()), pa.string()))]])
    tree = words.sparkSession.sparkContext.broadcast(LetterTree(points, max(1, BOX * len(points) // max(total, 1))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, codes in by_length(batch["word"]):
                points = letter_counts(codes)
                home = np.empty(len(rows), int)
                for box, inside in tree.value.reached(points, 0, 0):
                    home[inside] = box
                for box, reaching in tree.value.reached(points, 1, 1):
                    found = batch.take(pa.array(rows[reaching]))
                    yield pa.RecordBatch.from_arrays(
                        [*found.columns, pa.array(np.full(len(found), box), pa.int32()), pa.array(home[reaching] == box)],
                        names=["word", "n", "box", "own"],
                    )

    visits = words.select("word", "n").mapInArrow(visit, "word string, n long, box int, own boolean")
    found = visits.groupBy("box").applyInArrow(_search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def spelling_variants(words: DataFrame, word: str, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Distinct words with the form that each is probably a variant of: (word, form, root, n, n_near, form_n).

    ``words`` has one row for each occurrence.  Words of fewer than ``min_length`` code points or
    ``min_count`` occurrences (``n``) are left out.  A word's ``form`` is the most frequent word one
    edit away, of equally frequent ones the first in code-point order, if it occurs at least
    ``ratio`` times as often; else null.  ``root`` is where following the forms ends, the word itself
    if it has none.  Null words are ignored; other columns of ``words`` don't matter.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in circles")
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = saved(counted.where(F.col("n") >= min_count), "words")
    found = counted.join(near_word_counts(counted), "word", "left")
    form_n = -F.col("best.less")
    taken = form_n >= ratio * F.col("n")
    judged = saved(found.select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, form_n).alias("form_n"),
    ), "variants")
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is so much more frequent that few follow one another; a round doubles the steps taken.
    most = counted.agg(F.max("n")).first()[0] or 1
    steps = 1
    while steps * math.log(ratio) <= math.log(most):
        roots = saved(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
