from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import combine, compare_versions, fingerprint_parts, likeness, parts_of


def test_versions_are_compared_in_order(spark):
    rows = [(0, 1, False, 7, "One.Two.", "Two.One."), (0, 2, False, 5, "Three.", "Four."), (0, 3, True, 3, "Three.", ""),
            (1, 1, False, 3, "Three.", ""), (1, 2, True, 7, "One.Two.", "Two.One.")]
    df = spark.createDataFrame(rows, "bucket int, place int, guest boolean, id long, text string, edited string")
    got = {r.doc_id: r for r in compare_versions(df).collect()}
    assert got.keys() == {7, 5, 3} and [got[i].n_chars for i in (7, 5, 3)] == [8, 6, 6]
    assert got[5].near_next == 1 and got[5].fingerprint == got[3].fingerprint != got[5].edited_fingerprint
    assert got[7].near_edited == 1 > got[7].near_next and got[3].near_next < 1


def test_parts_can_be_added_and_removed_in_any_order(spark):
    texts = {"all": "One. Two.\nThree, four", "first": "Two.\n", "rest": "One.Three, four", "turned": "Three, fourOne.Two.\n"}
    df = spark.createDataFrame([("all", "One.Two.\nThree, four"), *[(k, v) for k, v in texts.items() if k in ("first", "rest")]],
                               "name string, text string")
    prints = fingerprint_parts(df.select("name", F.explode(parts_of(F.col("text"))).alias("part")).where("part != ''"),
                               ["name"], "part")
    row = prints.groupBy().pivot("name", ["all", "first", "rest"]).agg(F.first("fingerprint")).select(
        (combine(F.col("first"), F.col("rest")) == F.col("all")).alias("added"),
        (combine(F.col("all"), F.col("first"), -1) == F.col("rest")).alias("removed"),
        likeness(F.col("all"), F.col("all")).alias("same"), likeness(F.col("first"), F.col("rest")).alias("apart")).first()
    assert row.added and row.removed and row.same == 1 and row.apart < 0.5
