import corpus_pipeline
from shelfwise.llm.simhash import keep_one


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    before, texts = {r.doc_id for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf001).cache()
        kept = {r.doc_id: r.text for r in docs.collect()}
        gone = before - set(kept)
        assert docs.columns == columns and set(kept) <= before
        if name in ("quality", "toxicity"):
            bad = lambda i: not labels[i].quality if name == "quality" else labels[i].toxic
            assert sum(not bad(i) for i in gone if i in labels) <= 0.02 * len(before)
            assert sum(bool(bad(i)) for i in gone if i in labels) > 0.6 * sum(bool(bad(i)) for i in before if i in labels)
        elif name == "near duplicates":
            assert gone and len(set(kept.values())) == len(kept)
        else:
            assert not gone and sum(map(len, kept.values())) < sum(map(len, texts.values()))
        before, texts = set(kept), kept
    packed = corpus_pipeline.training_sequences(spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == before


def test_odd_documents_pass_through(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (2, "a b c d", 2), (2, "a b c d", 3), (None, "a b c d", 4), (None, "else there is this", 5),
            (None, "else there is this", 6), (9, None, 7), (8, "", 8)]
    got = keep_one(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "else there is this"), (2, "a b c d"), (8, "")]
