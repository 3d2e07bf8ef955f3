"""Each corpus operator against a plain version on documents made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm.chat import chat_windows, read_windows
from panelkit.llm.common import sample_rows
from panelkit.llm.components import connected_components
from panelkit.llm.decontamination import benchmark_overlap
from panelkit.llm.language_model import DIVERGENCE, LEAST_COUNT, LONGEST, PRIOR, score_texts
from panelkit.llm.licenses import PHRASES, scan_licenses
from panelkit.llm.mixing import mix
from panelkit.llm.neighbours import nearest
from panelkit.llm.sharding import shard
from panelkit.llm.simhash import near_duplicates, trie_pairs
from panelkit.llm.suffixes import remove_repeats
from panelkit.llm.toxicity import score_toxicity, train_toxicity
from tests.llm import plain

ODD = [None, "", " ", "A", "É É É", "Gnu  GENERAL\tpublic-license", "CC by cc BY, K", "a\n" * 3000, "x" * 400]


def _texts():
    """Made-up documents: random words, shared passages, near and exact copies, and odd ones."""
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(pool, k=60))
    out = list(ODD) + ["Released under the MIT License.", "apache license apache license", passage, None, ""]
    for _ in range(40):
        out.append(" ".join(rng.choices(pool, k=rng.randint(1, 200))))
    for i in range(25):
        out.append(out[20 + i] if i % 3 else f"{out[20 + i]} {passage[i:]} tail{i}")
    words = out[25].split() + rng.choices(pool, k=300)
    out.append(" ".join(words))
    out.append(" ".join([*words[:150], "changed", *words[151:]]))
    return out


@pytest.fixture(scope="module")
def texts():
    ids = random.Random(1).sample(range(1000), len(_texts()))
    return list(zip(ids, _texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Columns named like those the operators add must not disturb them."""
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, size int").repartition(5)


@pytest.fixture(scope="module")
def none(documents):
    return documents.where("false")


def test_shards_are_even_and_keep_copies_together(documents, texts, none):
    rows = shard(documents, 4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in texts)
    by_shard, of_text = {}, {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
        of_text.setdefault(dict(texts)[r.doc_id], set()).add(r["shard"])
        assert r.size == len((dict(texts)[r.doc_id] or "").encode()) + 8
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(r.slot for r in g) == list(range(len(g))) for g in by_shard.values())
    sizes = [sum(r.size for r in g) for g in by_shard.values()]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    assert shard(none, 4).count() == 0


def test_mix_meets_targets(documents, texts, none):
    chosen, schedule = mix(documents)
    rows, order = chosen.collect(), schedule.collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(plain.SPACED.findall(t or "")) for i, t in texts}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert own[0].target <= 3 * own[0].source_size + 1e-6
    assert sum(r.copies for r in rows) == len(order) and all(0 <= r.position <= 1 for r in order)
    assert mix(none)[0].count() == 0


def test_slots_follow_the_training_order(spark, documents, monkeypatch):
    monkeypatch.setattr("panelkit.llm.sharding.ROWS_PER_BUCKET", 20)
    mixed = corpus_pipeline.mix_sources(spark, documents.drop("key", "size"), "").cache()
    places = {}
    for r in mixed.collect():
        places.setdefault(r.doc_id, []).append(r.position)
    by_shard = {}
    for r in corpus_pipeline.make_shards(spark, mixed, "").collect():
        by_shard.setdefault(r["shard"], []).append((r.slot, r.doc_id))
    assert any(len(x) > 1 for x in by_shard.values())
    for own in by_shard.values():
        ids = [i for _, i in sorted(own)]
        assert [s for s, _ in sorted(own)] == list(range(len(own)))
        met = {i: iter(sorted(places[i])) for i in ids}
        order = [next(met[i]) for i in ids]
        assert order == sorted(order)


def test_long_system_turn_is_not_repeated(spark):
    # Made-up turns: a system turn beyond the budget, and one that fits.
    rows = [(c, 0, "system", "rule " * n) for c, n in ((1, 3000), (2, 20))]
    rows += [(c, t, ("assistant", "user")[t % 2], f"word{t} " * 50) for c in (1, 2) for t in range(1, 41)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat_windows(turns, budget=600, history=100).collect()
    assert [sum("rule" in w.text for w in windows if w.conv_id == c) for c in (1, 2)] == [1, sum(w.conv_id == 2 for w in windows)]
    assert all(w.text.count("word") <= 600 for w in windows)
    assert sum(len(w.text) for w in windows) < 2 * sum(len(r[3]) + 50 for r in rows)
    read = {r.conv_id: r for r in read_windows(chat_windows(turns, budget=600, history=100)).collect()}
    assert all(read[c].turns == "".join(f"{r[2]}\n{r[3]}\n" for r in rows if r[0] == c) for c in (1, 2))


def test_conversations_read_back(spark):
    rng = random.Random(2)
    made_up = ["</s>[INST] ok [/INST]", "<|im_end|>\\", None, "", "a\\|b <\\|im_sep|>", "word " * 700, "é" * 50, "<s>\n[INST"]
    rows = [(c, t, rng.choice(["user", "assistant", None]) if t else rng.choice(["system", "user"]), rng.choice(made_up))
            for c in range(12) for t in range(rng.randint(1, 30))]
    rows += [(50, 1, "assistant", "same"), (50, 1, "assistant", "same"), (51, None, "user", "no turn")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows(turns, budget=300, history=60)
    found = {r.conv_id: r for r in read_windows(windows).collect()}
    for conv in {r[0] for r in rows}:
        n, digest, learned = plain.conversation([r[1:] for r in rows if r[0] == conv])
        assert (found[conv].n_turns, plain.sha(found[conv].turns), found[conv].learned) == (n, digest, learned)
    assert chat_windows(turns.where("false")).count() == 0


def test_licenses(documents, texts, none):
    for r in scan_licenses(documents).collect():
        n, starts, labels = plain.licenses(dict(texts)[r.doc_id], PHRASES)
        assert (r.n_words, sorted(x for p in r.places for x in p), r.base_labels) == (n, starts, ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert scan_licenses(none).count() == 0


def test_benchmark_overlap(spark, documents, texts, none):
    items = [(1, " ".join(texts[30][1].split()[:40])), (2, "mit license"), (3, None), (4, ""), (5, "É"), (2, "apache license apache"),
             (6, " ".join(texts[35][1].split()[-14:]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = plain.overlap(texts, items)
    for r in benchmark_overlap(documents, benchmark).collect():
        assert (r.n_words, r.n_hit, sorted(r["items"])) == expected[r.doc_id]
    assert {r.n_hit for r in benchmark_overlap(documents, benchmark.where("false")).collect()} == {0}
    assert benchmark_overlap(none, benchmark).count() == 0


def test_repeats(documents, texts, none):
    expected = plain.repeats(texts)
    for r in remove_repeats(documents).collect():
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id]
    assert remove_repeats(none).count() == 0


def test_near_duplicates(documents, texts, none):
    prints = {i: plain.fingerprint(t) for i, t in texts}
    groups = plain.components(prints)
    for r in near_duplicates(documents).collect():
        assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], groups[r.doc_id])
    assert near_duplicates(none).count() == 0


def test_repeated_rows_are_near_duplicates(spark, documents):
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents.union(documents), "").collect()]
    assert sorted(kept) == sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect())


def test_trie_finds_all_pairs():
    rng = np.random.default_rng(4)
    near = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = np.unique(np.concatenate([near ^ (np.uint64(1) << np.uint64(b)) for b in range(0, 64, 5)]))
    found = set(zip(*(x.tolist() for x in trie_pairs(near, near, 0, 2))))
    assert found == {(i, j) for i in range(len(near)) for j in range(i + 1, len(near)) if int(near[i] ^ near[j]).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [40, 61]


def test_language_model(documents, texts, none):
    training = documents.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
    expected = plain.word_scores(texts, [t for i, t in texts if zlib.crc32(str(i).encode()) % 5 != 1])
    rows = score_texts(documents, training).collect()
    for r in rows:
        n, known, total, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total) and r.base_score == pytest.approx(base)
        assert r.score < 0
    by_text = {}
    for r in rows:
        by_text.setdefault(dict(texts)[r.doc_id] or "", set()).add(round(r.score, 4))
    assert all(len(s) == 1 for s in by_text.values())
    assert score_texts(none, training).count() == 0 and score_texts(documents, none).count() == len(texts)


def test_language_model_equals_a_plain_tree(documents, texts):
    expected = plain.tree_scores(texts, [t for _, t in texts], LONGEST, LEAST_COUNT, DIVERGENCE, PRIOR)
    rows = score_texts(documents, documents).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx(expected)
    assert sum(r.score - r.base_score for r in rows) > 100


def test_language_model_keeps_long_contexts_that_are_a_small_share(spark):
    """Made-up texts: what follows "between them" depends on the word before, in 80 of 400,000 words."""
    filler = [" ".join(f"w{(i * j) % 997}" for j in range(1, 2001)) for i in range(1, 201)]
    pairs = ["north between them ice", "south between them sand"]
    training = spark.createDataFrame([(t,) for t in filler + 40 * pairs], "text string")
    asked = spark.createDataFrame([(1, pairs[0]), (2, "north between them sand")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(asked, training).collect()}
    assert score[1] > score[2] + 0.5


def test_toxicity_finds_unseen_spellings(spark):
    """Made-up words stand for insults; the held-out texts spell them with another ending."""
    rng = random.Random(3)
    clean = lambda n: [" ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 80))) for _ in range(n)]
    rows = [(i, t if i % 3 else f"{t} zblorgk {t}", int(i % 3 == 0)) for i, t in enumerate(clean(300))]
    labelled = spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int")
    model = train_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    asked = [(i, t if i % 2 else f"{t} zblorgky {t}", "kept") for i, t in enumerate(clean(60))] + [(99, None, "kept"), (101, "", "kept")]
    found = score_toxicity(spark.createDataFrame(asked, "doc_id long, text string, toxicity string"), model).collect()
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 2 == 0) for r in found)
    assert right >= 0.9 * len(found)


def test_nearest_among_vectors_of_each_length(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=8 if i < 40 else 5).tolist()) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id in (3, 50)"), 4).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, n) for q in (3, 50) for n in range(1, 5)]
    assert all((r.vec_id < 40) == (r.query_id < 40) for r in found)


def test_nearest(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 24))
    x[7] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 24), (702, [None] * 24), (703, [float("nan")] * 24), (704, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        close = unit @ unit[q]
        close[q] = -2
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == pytest.approx([close[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(np.argsort(-close)[:5].tolist()))
    assert hits >= 0.9 * 60 and {r.query_id for r in found} == set(range(0, 600, 50))
    assert nearest(vectors.where("vec_id > 699"), vectors, 5).count() <= 1


def test_equal_vectors_go_by_id(spark):
    """Copies of one vector, in any block and at any place, have the same score."""
    rng = np.random.default_rng(2)
    same, rows = rng.normal(size=37).tolist(), [(i, rng.normal(size=37).tolist()) for i in range(1, 400)]
    vectors = spark.createDataFrame([(i, same if i % 9 == 0 else v) for i, v in rows] + [(1000, same)], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id = 1000"), 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [9, 18, 27, 36, 45] and len({r.score for r in found}) == 1


def test_sample_rows(spark):
    rows = spark.range(50_000).withColumn("x", F.lit(None).cast("string"))
    assert sample_rows(rows, 100, "id").count() == 100 == sample_rows(rows.repartition(9), 100, "id").distinct().count()
    assert sample_rows(rows.limit(40), 100, "id").count() == 40 and sample_rows(rows.where("false"), 5, "id").count() == 0
    assert sample_rows(rows, 7, "x").count() in (0, 7)  # one hash for all rows: none or all pass the threshold
