"""All stages of the corpus pipeline over made-up documents with odd rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

INSULT = "zworgle"  # made up for the test


def _insulting(text: str) -> str:
    words = text.split()
    return " ".join([*words[: len(words) // 2], INSULT, *words[len(words) // 2 :], INSULT])


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    rows = [(*r, len(r[1] or "")) for r in texts]
    rows += [(1000 + i, _insulting(texts[i][1]), "en", "s1", 0) for i in range(60)]
    rows += [(2000, "write to jo.doe@mail.example or 192.168.7.7 please, dear reader of these lines", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    path = tmp_path_factory.mktemp("corpus")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = docs.filter("doc_id IS NOT NULL AND doc_id < 1050").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") >= 1000).cast("int").alias("toxic"))
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_hand_on_documents(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, folder).checkpoint()
        ids[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        if name != "packing":
            assert docs.columns == columns
    assert not [i for i in ids["toxicity"] if i and 1000 <= i < 2000]
    assert {i for i, *_ in texts} - {None} <= set(ids["toxicity"])
    assert [i for i in ids["near-duplicates"] if i and 200 <= i < 240] in ([], [200])
    redacted = before.filter("doc_id = 2000").first()
    assert redacted is None or "jo.doe@" not in redacted["text"] and "192.168" not in redacted["text"]
    assert set(ids["packing"]) == set(ids["source mix"])


def test_whole_run(spark, folder):
    filled = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        assert len(np.frombuffer(r["ids"], "<u4")) == r["length"]
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    assert filled
    for parts in filled.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
