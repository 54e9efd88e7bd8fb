import os

from pyspark.sql import functions as F

import corpus_pipeline
from saaslens.session import shared_dir
from tests.conftest import data_root


def test_pipeline_shards_clean_documents_and_keeps_only_its_result(spark):
    rows = corpus_pipeline.run(spark, os.path.join(data_root(), "sf0.001")).select("doc_id", "text", "shard", "slot").collect()
    assert rows and all(r.text and 0 <= r.shard < 40 for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    work = os.path.join(shared_dir(spark).removeprefix("file:"), "saaslens")
    names = [name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES]
    left = {name for name in names for folder in os.listdir(work) if folder.startswith(f"{name}-")}
    assert left == {names[-1]}


def test_documents_that_are_no_copies_stay_in_place(spark, make_docs):
    texts = [f"{i} a text of its own {i * i} with words {i + 1} and {i + 2}" for i in range(40)]
    docs = make_docs([*texts, texts[7], texts[8], texts[9]])
    repeated = docs.where("doc_id in (5, 6)").withColumn("text", F.lit("another text"))
    without_id = docs.where("doc_id in (7, 8)").withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.orderBy(F.desc("doc_id")).coalesce(1).unionByName(repeated).unionByName(without_id)
    kept = [row.doc_id for row in corpus_pipeline.drop_near_copies(spark, rows, "").collect()]
    single = [i for i in kept if i not in (5, 6, None)]
    assert single == [i for i in range(39, -1, -1) if i not in (5, 6)]
    assert sorted(map(str, kept)) == sorted([*map(str, range(40)), "None", "None"])
