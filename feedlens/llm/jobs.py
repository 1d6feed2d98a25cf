"""The training-data jobs: each applies one operator to a whole table.

Every job is ``(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import codes, fingerprints, knn, language, likelihood, links, mixing, packing, personal, simhash, toxicity, warc
from feedlens.llm.hot_keys import join_summary
from feedlens.llm.neighbours import in_key_order
from feedlens.llm.sampling import text_id
from feedlens.session import new_work_dir, work_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike is each document to an edited copy of itself, and to the next document?

    The edited copy has its second half replaced by the opening of the next
    document in id order (after the last comes the first).
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed, order = in_key_order(docs, "doc_id", "text")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    sketched = (
        placed.withColumn("next_text", F.lead("text").over(order))
        .withColumn("fp", fingerprints.sketch(F.col("text")))  # after the shuffle, which then carries texts only
        .withColumn("next_fp", F.lead("fp").over(order))
        .filter(~F.col("_copy"))
        .select(
            "doc_id", n.cast("long").alias("n_chars"), "fp", "next_fp",
            F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
        )
        .withColumn("edited_fp", fingerprints.sketch(F.col("edited")))
    )
    fp, edited, following = F.col("fp"), F.col("edited_fp"), F.col("next_fp")
    return sketched.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.encode(fp).alias("fingerprint"), fingerprints.encode(edited).alias("edited_fingerprint"),
        fingerprints.resemblance(fp, edited).alias("near_edited"),
        fingerprints.resemblance(fp, following).alias("near_next"),
        fingerprints.containment(fp, edited).alias("kept_in_edited"),
        fingerprints.distinct_shingles(fp).alias("distinct_shingles"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words does a weighted mix of the sources take of each document?"""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), F.col("_taken").alias("taken"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-duplicates? One row each, with its fingerprint and group."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _sound(x):
    """Vectors without null, NaN or infinite components."""
    return x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar vectors for every twentieth vector, by inner product of components in 64ths."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    x = F.col("embedding")
    vectors = rows.filter(F.col("vec_id").isNotNull() & _sound(x)).select(
        F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * 64)).alias("v")
    )
    return knn.top_k(vectors, F.col("id") % 20 == 0, 20).withColumnRenamed("id", "vec_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each piece of each tokenized document lie in the training sequences?"""
    work_root(spark)
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint())


def warc_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and lists their records."""
    folder = new_work_dir(spark, "warc")
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    index = warc.write(warc.with_roles(pages), folder)
    return warc.read(index, folder).drop("payload", "url")


def _fold(n: int = 5):
    """The part of the data a document belongs to, from its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in? A fifth of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(_fold() != 0))
    found = language.predict(docs, model)
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score")


def _toxic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = _table(spark, data_dir, "labels").filter(F.col("toxic").isin(0, 1))
    return labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is each document? A fifth of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs.select("*", text_id()).join(_toxic_labels(spark, data_dir).filter(_fold() != 0), "doc_id"))
    found = toxicity.scores(docs, model)
    return found.select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable is each document to a model of the others? A fifth is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return likelihood.scores(docs, _fold() != 1).withColumn("held_out", _fold() == 1)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold personal data? Counts and a digest cover the certain spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", personal.spans(F.col("text"), personal.fit(docs)).alias("spans"))
    sure = F.filter("spans", lambda s: s["certain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


#: Which addresses to allow or block: verdict, host, path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used? By listed rules, else by the links between hosts."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return links.judged_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes for all vectors, with components in 1024ths, and how much they lose, also by label."""
    x = F.col("embedding")
    vectors = _table(spark, data_dir, "embeddings").filter(_sound(x)).select(
        F.col("vec_id").alias("id"), "label", F.transform(x, lambda v: F.floor(v.cast("double") * 1024)).alias("v")
    )
    books = codes.codebooks(vectors)
    work_root(spark)
    coded = codes.encode(vectors, books).checkpoint()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")).checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_summary(coded, by_label, ["label"], "n", F.col("id")).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
