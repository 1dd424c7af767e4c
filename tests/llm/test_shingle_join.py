"""The shingle join against a comparison of every pair."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import shingle_join
from tillroll.llm import text_arrays as ta

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def plain_set(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_groups(texts):
    sets = list(map(plain_set, texts))
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def odd_and_similar_texts():
    """Made-up texts: nulls, blanks, short ones, copies with edits at the limit, and a passage that many share."""
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one", "a b c d", "a b  c D", "a b c d e", "a a a a a a a a", "a a a a a", "a " * 4000]
    base, passage = made_up(rng, 120), made_up(rng, 60)
    for k in range(90):
        words = list(base)
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = "x"
        texts.append(" ".join(words[k % 7 :]))
    return texts + [" ".join(passage + made_up(rng, 5 + k % 40)) for k in range(60)] + [" ".join(made_up(rng, 50)) for _ in range(30)]


def test_components_of_similar_texts(spark):
    texts = odd_and_similar_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(4)
    found = sorted(map(tuple, shingle_join.similar_documents(docs).collect()))
    assert found == plain_groups(texts)


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(made_up(random.Random(1), 50))
    rows = [(None, text), (4, text + " more"), (3, text), (3, text), (None, "alone here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, shingle_join.similar_documents(docs).collect()), key=repr)
    assert found == sorted([(None, 46, 3), (4, 47, 3), (3, 46, 3), (3, 46, 3), (None, 1, None), (None, 0, None)], key=repr)
    assert shingle_join.similar_documents(docs.where("false")).count() == 0


def test_long_texts_have_the_same_shingles_in_blocks(monkeypatch):
    rng = random.Random(3)
    text = "\n ".join(made_up(rng, 3000)[k % 700] for k in range(3000))
    (*_, whole), = shingle_join.shingle_sets(pa.array([text]))
    monkeypatch.setattr(ta, "PIECE_BYTES", 100)
    monkeypatch.setattr(ta.word_blocks, "__defaults__", (100,))
    (*_, blocks), = shingle_join.shingle_sets(pa.array([text]))
    assert len(whole) == len(plain_set(text)) and np.array_equal(whole, blocks)


def test_counts_of_a_pair_add_up_over_shingles_of_different_components(spark):
    # Nodes 1 and 2 share their third to fifth columns; the fourth is also that of node 9.
    entries = [(node, 20, place, place, 10 * node) for node in (1, 2) for place in (2, 3, 4)] + [(9, 1000, 0, 3, 5)]
    pairs = shingle_join._product(spark.createDataFrame(entries, "node long, n long, place int, shingle long, component long"), 80)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]


def test_only_texts_still_to_compare_are_moved(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, " ".join(made_up(rng, 9))) for i in range(2000)], "doc_id long, text string")
    rows = docs.select("doc_id", shingle_join._row().alias("row"), "text")
    wanted = rows.where("doc_id % 100 = 0").select("row", F.col("doc_id").alias("node"))
    passed = {r["doc_id"] for r in shingle_join._likely(rows, "row", wanted).select("doc_id").collect()}
    assert passed >= set(range(0, 2000, 100)) and len(passed) < 30
    sets = {r["node"]: len(r["shingles"]) for r in shingle_join._whole_sets(docs, wanted, 5).collect()}
    assert sets == dict.fromkeys(range(0, 2000, 100), 5)


def test_few_pairs_are_formed_among_copies_of_a_text_that_is_missing(spark, monkeypatch):
    # Made-up copies.  Those with four words replaced are just too far from the first, which differs in its last word.
    rng = random.Random(11)
    base = made_up(rng, 150)
    texts = [" ".join(base[:-1] + ["last"])]
    for k in range(300):
        places = rng.sample(range(9, 140, 6), 3)
        words = list(base)
        for at in places + [0] if k % 3 == 0 else places[: k % 3 + 1]:
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    formed = []

    def counting(pairs_of):
        def counted(*args):
            pairs = shingle_join.stored(pairs_of(*args))
            formed.append(pairs.count())
            return pairs

        return counted

    for name in ("_product", "_pairs_around_centres"):
        monkeypatch.setattr(shingle_join, name, counting(getattr(shingle_join, name)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(map(tuple, shingle_join.similar_documents(docs).collect()))
    assert found == plain_groups(texts)
    assert sum(formed) < 10 * len(texts)


def test_counters_of_many_tasks_add_up(spark):
    rng = random.Random(13)
    docs = spark.createDataFrame([(" ".join(made_up(rng, 30)),) for _ in range(100)] * 3, "text string")
    assert np.array_equal(shingle_join.commonness(docs.repartition(20)), shingle_join.commonness(docs.coalesce(1)))


def test_few_links_are_joined_by_few_tasks(spark):
    conf = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    context = spark.sparkContext
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        context.setJobGroup("few links", "components of one chain")
        found = shingle_join.components(chain).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("few links") for stage in tracker.getJobInfo(job).stageIds}
    assert sorted(map(tuple, found)) == [(node, 0) for node in range(201)]
    assert sum(info.numCompletedTasks for stage in stages if (info := tracker.getStageInfo(stage))) < 1000
