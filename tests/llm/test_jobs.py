"""The corpus jobs over a folder: what they learn from, and what they return for every document."""

import os
import zlib

from crustline.llm import jobs
from crustline.tables import read_table


def test_a_third_of_the_documents_is_held_out(spark):
    ids = [0, 1, 7, 42, -5, 10**12]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", jobs.held_out().alias("out")).collect()
    assert {r.doc_id: r.out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in ids}


def test_quality_rules_do_not_learn_from_held_out_labels(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    turned = labels.withColumn("quality", jobs.F.when(jobs.held_out(), 1 - jobs.F.col("quality")).otherwise(jobs.F.col("quality")))
    turned.write.parquet(f"{tmp_path}/labels.parquet")
    for job in (jobs.document_rules, jobs.document_quality):
        found = [sorted(job(spark, where).collect()) for where in (folder, str(tmp_path))]
        assert found[0] == found[1] and len(found[0]) == documents.count()
