"""Spelling variants against a plain search over all possible edits, on invented words."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from marketflow.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters}
    return (found | {a + x + b[1:] for a, b in cuts if b for x in letters}) - {word}


def plain(counts: dict[str, int], ratio: int) -> set[tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {word: edits(word, letters) & counts.keys() for word in counts}
    best = {word: min(found, key=lambda x: (-counts[x], x)) for word, found in near.items() if found}
    form = {word: other for word, other in best.items() if counts[other] >= ratio * counts[word]}
    def root(word):
        return root(form[word]) if word in form else word
    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


@pytest.mark.parametrize("box", [4, spelling.BOX])
def test_variants_equal_a_search_over_all_edits(spark, monkeypatch, box):
    monkeypatch.setattr(spelling, "BOX", box)
    monkeypatch.setattr(spelling, "LEAF", 3)
    random.seed(4)
    words = {"".join(random.choices("abéπ", k=random.randint(3, 6))): random.choice([2, 3, 7, 20, 90]) for _ in range(250)}
    words |= {"a" * 5000: 2, "a" * 4999 + "b": 30, "chain": 2, "chains": 10, "chairs": 50, "stairs": 2, "once": 1, "ab": 99}
    rows = [(word, 0) for word, n in words.items() for _ in range(n)] + [(None, 0)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int"), "word", min_length=3, min_count=2)
    wanted = {word: n for word, n in words.items() if n >= 2 and len(word) >= 3}
    long = {word: wanted.pop(word) for word in list(wanted) if len(word) > 100}
    got = {tuple(row) for row in found.collect()}
    assert {row for row in got if len(row[0]) < 100} == plain(wanted, 5)
    assert {row for row in got if len(row[0]) > 100} == {("a" * 5000, "a" * 4999 + "b", "a" * 4999 + "b", 2, 1, 30), ("a" * 4999 + "b", None, "a" * 4999 + "b", 30, 1, None)}
    assert ("chain", "chains", "chairs", 2, 1, 10) in got


def test_one_edit():
    words = ["".join(x) for n in range(1, 5) for x in itertools.product("ab", repeat=n)]
    table = pa.array(words)
    found = {(words[i], words[j]) for a, b in spelling.near_words(table, table) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    assert found == {(a, b) for a in words for b in edits(a, "ab") if b in words}
    assert not spelling.one_edit(np.array([[1, 2]]), np.array([[1, 2]])).any()


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ABC d'Œuf x2Y", "r"), (2, None, "r"), (3, "", "r"), (4, "1 2", "r")], "id int, text string, Run string")
    assert sorted(spelling.letter_runs(docs, "text", ["id", "Run"]).collect()) == sorted((1, x) for x in ["Été", "abc", "d", "uf", "x", "y"])
    assert spelling.spelling_variants(spelling.letter_runs(docs.limit(0), "text", []), "run").count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, "text", ratio=1)
