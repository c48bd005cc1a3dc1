"""Mixing, packing and token matrices, and the pipeline over them."""

import base64
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketflow.llm.common import table, word_count
from marketflow.llm.mixing import document_mixture, plan_mixture, position, source_targets
from marketflow.llm.packing import pack_documents, pack_group, packed_documents, text_cluster
from marketflow.llm.token_matrices import PATTERN, RANKS, Encoder, best_fit_rows, token_matrices

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def filled(sizes, weights, total, most):
    """Targets by sharing out again and again until none is above its limit."""
    target, full = {}, set()
    while True:
        left = total - sum(most * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        target = {i: most * sizes[i] for i in full} | {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        above = {i for i in free if target[i] > most * sizes[i]}
        if not above:
            return [target[i] for i in range(len(sizes))]
        full |= above


def test_targets_share_out_the_excess(spark):
    rng = random.Random(4)
    sizes = [rng.randrange(1, 10 ** rng.randrange(1, 6)) for _ in range(23)]
    rows = spark.createDataFrame([(None if i == 22 else f"s{i:02}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = [r["target"] for r in source_targets(rows).orderBy("rank").collect()]
    assert np.allclose(found, filled(sizes, [(3, 1, 2)[i % 3] for i in range(23)], 1.5 * sum(sizes), 2))


def test_positions_invert_the_integrated_schedule(spark):
    shares = [i / 50 for i in range(51)]
    for schedule in ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.0, 1.0, 3.0), (0.0, 0.0, 1.0)):
        at = spark.createDataFrame([(x,) for x in shares], "x double").select(position(F.col("x"), F.array(*map(F.lit, schedule)))).collect()
        t = np.array([r[0] for r in at])
        grid = np.linspace(0, 1, 20001)
        weight = np.interp(grid, [0, 0.5, 1], schedule)
        area = np.concatenate([[0], np.cumsum((weight[1:] + weight[:-1]) / 2)])
        assert np.allclose(np.interp(t, grid, area / area[-1]), shares, atol=1e-3) and (np.diff(t) >= 0).all()


def test_mixture_reaches_its_targets(spark, sf_dir):
    plan = document_mixture(spark, sf_dir)
    found = plan.join(table(spark, sf_dir, "documents").select("doc_id", "source"), "doc_id").toPandas()
    by_source = found.groupby("source").agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all() and (by_source["size"] == by_source["source_size"]).all()
    assert (found["taken"] <= 2 * found["size"]).all()
    first = [r["positions"][0] for r in plan.where("taken > 0").collect()]
    assert first == sorted(first) and plan.collect() == document_mixture(spark, sf_dir).collect()


def test_mixture_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", None, 0), (1, "a b", "x", None, 0), (2, None, "x", "s", 0), (3, " ", "x", "s", 0)], DOCS)
    found = {r["doc_id"]: r for r in plan_mixture(docs, "doc_id", "source", "text").collect()}
    assert found[2]["taken"] == found[3]["taken"] == 0 and found[1]["source_size"] == 4 and found[2]["positions"] == []
    assert plan_mixture(docs.limit(0), "doc_id", "source", "text").count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    # Bins have room 4, 3 and 1 after the first three; the last item may not join its own source or cluster.
    placed = pack_group([6, 7, 9, 3], ["a", "b", "c", "b"], [1, 2, 3, 4], 10)
    assert {item: (number, place) for item, _, _, number, place in placed}[3] == (2, 6)
    placed = pack_group([6, 7, 9, 3], ["a", "b", "c", "d"], [1, 2, 3, 1], 10)
    assert {item: (number, place) for item, _, _, number, place in placed}[3] == (1, 7)


def test_packed_bins_hold_every_word_once(spark, sf_dir):
    docs = table(spark, sf_dir, "documents")
    docs = docs.union(docs.limit(20)).union(docs.limit(1).withColumns({"text": F.lit(None), "doc_id": F.lit(-1).cast("long")}))
    items = docs.select("doc_id", "source", "text", word_count("text").alias("size")).toPandas()
    packed = pack_documents(docs, "doc_id", "source", word_count("text"), text_cluster("text"), capacity=500).toPandas()
    assert packed.groupby("doc_id")["words"].sum().to_dict() == items.groupby("doc_id")["size"].sum().to_dict()
    source, text = items.set_index("doc_id")["source"].to_dict(), items.set_index("doc_id")["text"].to_dict()
    for _, rows in packed.dropna(subset=["bin"]).groupby("bin"):
        rows = rows.sort_values("place")
        assert (rows["place"].to_numpy()[1:] == (rows["place"] + rows["words"]).to_numpy()[:-1]).all() and rows["words"].sum() <= 500
        assert rows["doc_id"].map(source).is_unique and rows["doc_id"].map(text).is_unique
    assert packed[packed["doc_id"] == -1]["bin"].isna().all()
    assert pack_documents(docs.limit(0), "doc_id", "source", word_count("text"), text_cluster("text")).count() == 0


def test_near_copies_never_share_a_bin(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for i in range(60):
        # Made-up texts of random words; the copy has one word changed and comes from another source.
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(100, 400))]
        rows += [(2 * i, " ".join(words), None, f"s{i}", 0), (2 * i + 1, " ".join([*words[:50], "other", *words[51:]]), None, f"t{i}", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    packed = packed_documents(spark, str(tmp_path)).toPandas()
    assert packed["doc_id"].nunique() == 120 and packed["bin"].nunique() < 60
    assert not packed.assign(pair=packed["doc_id"] // 2).duplicated(["bin", "pair"]).any()


def test_rows_take_the_smallest_sufficient_room():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 90, 400)
    rooms = []  # by plain search; which of several equal rooms is taken doesn't change the rooms
    for n in sorted((min(32, n - s) for n in lengths.tolist() for s in range(0, n, 32)), reverse=True):
        fit = min((r for r in rooms if r >= n), default=None)
        if fit is None:
            rooms.append(32 - n)
        else:
            rooms[rooms.index(fit)] = fit - n
    rows = best_fit_rows(lengths, 32)
    assert sorted(32 - sum(n for _, _, n in row) for row in rows) == sorted(rooms)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def test_remembered_parts_encode_like_the_whole(ranks):
    encode = Encoder(ranks)
    assert PATTERN
    for text in ["a b", " a b ", "it's we'll  x", "a\n b", "a \nb c", "été 12ab c d", "  ", "x　 y", "a " * 50 + "<|endoftext|>"]:
        assert encode(text).tolist() == encode.whole(text) == encode(text).tolist()


def test_matrices_give_all_tokens_back(spark, ranks):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices("one of these tokens été 42".split(), k=rng.choice([0, 1, 30, 700])))) for i in range(60)] + [(60, None), (61, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    parts, encode = defaultdict(list), Encoder(ranks)
    for m in token_matrices(frame, "doc_id", "text", ranks, length=128, height=4).collect():
        ids = np.frombuffer(m["ids"], f"<u{m['id_bytes']}")
        assert len(ids) == m["n_rows"] * 128 == m["cu_seqlens"][-1] and m["position_resets"] == m["cu_seqlens"][:-1]
        for a, b, segment in zip(m["cu_seqlens"], m["cu_seqlens"][1:], m["segments"], strict=False):
            assert a // 128 == (b - 1) // 128
            if segment["doc"] is None:
                assert (ids[a:b] == encode.padding).all()
            else:
                parts[segment["doc"]].append((segment["start"], ids[a:b].tolist()))
    assert {k: sum((ids for _, ids in sorted(v)), []) for k, v in parts.items()} == {k: encode.whole(t) for k, t in docs if t}


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000", "\r\n"])
def test_three_million_blanks_give_the_text_back(ranks, blank):
    with open(ranks, "rb") as lines:
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    encode = Encoder(ranks)
    for text in ("a" + blank * (3_000_000 // len(blank)) + "b c", blank * 250_000, "a b  c" + blank * 100_000 + " d"):
        assert b"".join(tokens[i] for i in encode(text).tolist()).decode() == text


def test_segments_of_repeated_ids_and_empty_tables(spark, ranks):
    docs = spark.createDataFrame([(1, "one text " * 90), (1, "another one " * 90), (None, "third"), (1, "one text " * 90)], "doc_id long, text string")
    found = [s for m in token_matrices(docs, "doc_id", "text", ranks, length=128).collect() for s in m["segments"] if s["row"] is not None]
    assert len({(s["row"], s["start"]) for s in found}) == len(found) and len({s["row"] for s in found}) == 4
    assert sorted(str(doc) for _, doc in {(s["row"], s["doc"]) for s in found}) == ["1", "1", "1", "None"]
    assert token_matrices(docs.limit(0), "doc_id", "text", ranks).count() == 0


def test_documents_with_letters_stay_without_language_labels(spark):
    docs = spark.createDataFrame([(1, "plain words", None, "s", 11), (2, "12 34", None, "s", 5), (3, None, None, "s", 0), (4, "été", None, "s", 3)], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()) == [1, 4]


def test_rows_that_repeat_an_id_are_judged_by_their_texts(spark):
    words = [" ".join(random.Random(i).choices("abcdefgh", k=60)) for i in range(4)]
    rows = [(7, words[0], "en", "s", 1), (7, words[1], "en", "s", 2), (7, words[1], "en", "s", 2), (8, words[0], "en", "t", 3)]
    rows += [(None, words[1], "en", "s", 4), (None, words[2], "en", "s", 5), (None, words[2], "en", "s", 5), (None, words[3], None, None, 6)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.saved(corpus_pipeline.drop_near_copies(spark, docs, ""), "kept")
    assert {tuple(row) for row in kept.collect()} == {rows[0], rows[1], rows[5], rows[7]} and kept.count() == 4
    # Each goes into the mixture by its own source.
    mixed = corpus_pipeline.mix_sources(spark, kept, "").collect()
    assert {row.text for row in mixed} <= set(words) and {tuple(row) for row in mixed} <= {tuple(row) for row in kept.collect()}
    assert len(mixed) > 4


def test_repeated_ids_are_packed_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr("marketflow.llm.packing.GROUP", 50)
    docs = spark.createDataFrame([(1, f"text {i}", str(i % 9)) for i in range(400)], "doc_id long, text string, source string")
    packed = pack_documents(docs, "doc_id", "source", word_count("text"), text_cluster("text"), capacity=20).toPandas()
    assert len(packed) == 400 and packed["words"].sum() == 800 and (packed["bin"] // (1 << 32)).nunique() == 8


def test_pipeline_stages(spark, odd_dir):
    docs = table(spark, odd_dir, "documents").withColumn("score", F.lit("kept"))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.saved(stage(spark, docs, odd_dir), "stage")
        assert docs.count() > 0
        if name != "packing":
            assert docs.columns == before.columns and docs.where("score <> 'kept'").isEmpty()
        if name == "near copies":
            assert docs.groupBy("doc_id", "text").count().where("count > 1").isEmpty()
    texts = before.select("doc_id", "source").distinct()
    assert docs.join(texts, "doc_id").dropna(subset=["bin"]).groupBy("bin", "source").count().where("count > 1").isEmpty()
    nothing = table(spark, odd_dir, "documents").limit(0)
    assert all(stage(spark, nothing, odd_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)
