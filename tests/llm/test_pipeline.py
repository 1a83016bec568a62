"""The corpus pipeline over the smallest tables and over odd rows."""

import corpus_pipeline
import pytest
from orderlake.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_narrow_the_corpus(spark, tables, scratch):
    docs = read_table(spark, data_dir(tables), "documents")
    columns, counts = docs.columns, [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir(tables)).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        counts.append(docs.count())
        if k < 4:
            assert docs.columns == columns
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0
    mixed = spark.read.parquet(f"{scratch}/3").select("doc_id").distinct().count()
    assert docs.select("doc_id").distinct().count() == mixed
