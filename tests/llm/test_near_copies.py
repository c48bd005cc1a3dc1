"""SimHash groups, components, content-defined chunks and neighbours against brute force."""

import random
from hashlib import sha256

import numpy as np
from xxhash import xxh64_intdigest

from marketflow.llm.chunks import chunk_ends, chunk_set, edited, fingerprint_documents, likeness
from marketflow.llm.components import connected_components
from marketflow.llm.neighbours import nearest_neighbours
from marketflow.llm.simhash import add_fingerprints, fingerprint, fingerprint_links, near_duplicates


def groups(n, linked):
    """Smallest member of each item's component, by plain search."""
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_fingerprint_bits():
    text = "The quick\tBROWN fox  jumps\n over ÉTÉ the lazy dog the lazy dog"
    words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text.encode(), 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(b" \n", 3) == 0 and fingerprint(b"Two  words", 3) == xxh64_intdigest("two words", 42)


def test_near_copies_match_brute_force(spark):
    rng = random.Random(5)
    bits = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):  # chains and dense groups of fingerprints a few bits apart
        bits.append(rng.choice(bits[:12] + bits[-3:]) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.6) * (1 << rng.randrange(64)))
    bits += bits[:30] + [0, 0]
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    found = near_duplicates(spark.createDataFrame(list(enumerate(signed)), "id long, bits long"), "id").orderBy("id").collect()
    linked = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2]
    assert [r["component_id"] for r in found] == groups(len(bits), linked)


def test_crowded_meeting_points_are_split(spark):
    rng = random.Random(8)
    base = rng.getrandbits(64)
    # Fingerprints that differ only in 20 of their bits, in few of them or in many.
    places = rng.sample(range(64), 20)
    bits = sorted({base ^ sum(1 << p for p in rng.sample(places, rng.randrange(10))) for _ in range(500)})
    prints = spark.createDataFrame([(x,) for x in np.array(bits, np.uint64).view(np.int64).tolist()], "bits long")
    linked = {(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2}
    at = {x: i for i, x in enumerate(np.array(bits, np.uint64).view(np.int64).tolist())}
    for most in (20, 4096):
        found = {(at[r["a"]], at[r["b"]]) for r in fingerprint_links(prints, 2, most).distinct().collect()}
        assert groups(len(bits), found) == groups(len(bits), linked)


def test_near_copies_of_odd_rows(spark):
    docs = spark.createDataFrame([(3, None), (2, ""), (5, "a b"), (5, "a b"), (6, "A  b")], "doc_id long, text string")
    prints = add_fingerprints(docs, "text", ["doc_id"])
    assert sorted(r["component_id"] for r in near_duplicates(prints, "doc_id").collect()) == [2, 2, 5, 5, 5]
    assert near_duplicates(prints.limit(0), "doc_id").count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    root = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    chain, star = set(range(61)), set(range(100, 140))
    assert root.keys() == chain | star and all(len({root[x] for x in part}) == 1 and root[max(part)] in part for part in (chain, star))


def test_chunks_resist_shifts():
    rng = random.Random(1)
    text = " ".join(rng.choice("été für das Haus world stream of words 数据 x".split()) + str(rng.randrange(99)) for _ in range(4000))
    raw = text.encode()
    ends = chunk_ends(raw)
    assert ends[-1] == len(raw) and all(b - a <= 255 for a, b in zip([0, *ends], ends, strict=False))
    assert "".join(raw[a:b].decode() for a, b in zip([0, *ends], ends, strict=False)) == text
    own = chunk_set(text)
    assert likeness(own, chunk_set("inserted " + text)) > 0.98 and likeness(own, own) == 1
    assert likeness(chunk_set(""), chunk_set("")) == 1 and likeness(own, chunk_set("")) == 0


def test_edited_copies_follow_the_order_of_keys(spark):
    rng = random.Random(2)
    docs = [(7 * i - 30, rng.choice([None, "", "ab", "word é " * rng.randrange(60), str(rng.random()) * 9])) for i in range(97)]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r for r in fingerprint_documents(frame, "doc_id", "text").collect()}
    order = sorted((k, t or "") for k, t in docs)
    assert len(found) == 97
    for (key, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        changed = edited(text, after)
        assert found[key]["edited_sha256"] == sha256(changed.encode()).hexdigest() and found[key]["n_chars"] == len(text)
        assert found[key]["near_edited"] == likeness(chunk_set(text), chunk_set(changed))
    alone = fingerprint_documents(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), "doc_id", "text").collect()
    assert len(alone) == 1 and alone[0]["near_next"] == 1
    assert fingerprint_documents(frame.limit(0), "doc_id", "text").count() == 0


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[700:760] = vectors[0]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (2080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), "vec_id", "embedding").toPandas()
    exact = vectors.astype(np.float32).astype(float)
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert len(group) == 20 and np.allclose(group.sort_values("rank")["score"], scores[group.sort_values("rank")["vec_id"]])
        hits += len(set(best) & set(group["vec_id"]))
        if query == 0:
            ranked = group.sort_values(["score", "vec_id"], ascending=[False, True])["vec_id"].tolist()
            assert group.sort_values("rank")["vec_id"].tolist() == ranked and len(set(ranked) & set(range(700, 720))) >= 19
    assert found["query_id"].nunique() == 75 and hits / (75 * 20) > 0.9
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert nearest_neighbours(few, few.where("vec_id = 0"), "vec_id", "embedding").count() == 2
    assert nearest_neighbours(few.limit(0), few, "vec_id", "embedding").count() == 0
