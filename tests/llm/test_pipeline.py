"""The pipeline's stages on the sample tables: every stage keeps the documents' columns and clean documents."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tillroll.session import checkpoint_root, few_tasks, materialize


def test_stages_hand_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001))
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_run_packs_what_the_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, sf0001, tmp_path, monkeypatch):
    ran = []

    def stage(name, fails=False):
        def apply(spark, docs, root):
            ran.append(name)
            if fails and ran.count(name) == 1:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id % {len(name) + 1} > 0")

        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("bb"), stage("ccc", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf0001, str(tmp_path))
    kept = corpus_pipeline.run(spark, sf0001, str(tmp_path))
    assert ran == ["a", "bb", "ccc", "ccc"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert kept.count() == documents.where("doc_id % 2 > 0 and doc_id % 3 > 0 and doc_id % 4 > 0").count()


def test_small_tables_between_the_steps_are_written_by_few_tasks(spark, sf0001):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    known = set(folder.rglob("part-*"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        corpus_pipeline.drop_shared_lines(spark, documents, sf0001)
        corpus_pipeline.drop_near_copies(spark, documents, sf0001)
        few = few_tasks(spark)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = Counter(path.parent for path in set(folder.rglob("part-*")) - known)
    assert len(files) > 2
    assert max(files.values()) <= few < 64
