"""The stages of the corpus pipeline on made-up documents, and the whole run with a stop in between."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """100 texts of plain words, 50 of junk, ten copies of the first and one that quotes a test item."""
    rng, root = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(60)) for _ in range(100)]
    texts += ["!! ".join(f"zq{rng.randrange(20)}xx" for _ in range(60)) for _ in range(50)]
    texts += [texts[0]] * 10
    item = " ".join(f"t{i}" for i in range(20))
    texts.append(f"{texts[1]} {item} {item}")
    docs = [(i, t, ["en", "de", None][i % 3], f"s{i % 5}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(not 100 <= i < 150), 0) for i in range(len(texts)) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_each_stage_removes_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    good = [*range(100), *range(150, 161)]
    assert _ids(corpus_pipeline.keep_good(spark, docs, corpus)) == good
    assert _ids(corpus_pipeline.keep_distinct(spark, docs.where("doc_id < 100 or doc_id >= 150"), corpus)) == [*range(100), 160]
    assert _ids(corpus_pipeline.keep_uncontaminated(spark, docs, corpus)) == list(range(160))
    mixed = corpus_pipeline.keep_mixture(spark, docs, corpus)
    assert mixed.columns == docs.columns and 0.7 * 161 <= mixed.count() <= 0.9 * 161
    sharded = corpus_pipeline.shard(spark, docs, corpus)
    sizes = [r["count"] for r in sharded.groupBy("shard").count().collect()]
    assert _ids(sharded) == list(range(161)) and max(sizes) - min(sizes) <= 1


def test_a_stopped_run_goes_on_where_it_was(spark, corpus, scratch, monkeypatch):
    calls = []

    def counted(name, stage):
        def run(*args):
            calls.append(name)
            if name == "mixture" and calls.count(name) == 1:
                raise RuntimeError("stop")
            return stage(*args)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError, match="stop"):
        corpus_pipeline.run(spark, corpus, scratch)
    result = corpus_pipeline.run(spark, corpus, scratch)
    assert calls == ["quality", "near duplicates", "decontamination", "mixture", "mixture", "shards"]
    assert set(_ids(result)) <= set(range(100)) and 60 <= result.count() <= 100
    assert _ids(corpus_pipeline.run(spark, corpus, scratch)) == _ids(result) and len(calls) == 6
    assert result.where(F.col("shard").isNull()).isEmpty()
