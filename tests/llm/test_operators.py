"""Each operator against a plain version of what it computes, on small rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import (
    fingerprints, knn, language, likelihood, mixing, packing, personal, sampling, simhash, toxicity, warc,
)
from feedlens.llm.neighbours import in_key_order


def _words(text):
    return (text or "").encode().split()


def test_fingerprints_estimate_resemblance(docs):
    pairs = docs.select("text").crossJoin(docs.select(F.col("text").alias("other")).limit(20))
    a, b = fingerprints.sketch(F.col("text")), fingerprints.sketch(F.col("other"))
    near = pairs.withColumn("a", a).withColumn("b", b).select(
        "text", "other", fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.distinct_shingles(F.col("a"))
    )
    for text, other, found, n in near.collect():
        sets = []
        for w in (_words(text), _words(other)):
            sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
        exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0
        assert found == pytest.approx(exact, abs=0.15)
        assert n == pytest.approx(len(sets[0]), rel=0.3)


def test_the_next_row_in_key_order(docs, texts):
    placed, order = in_key_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "text", 16)
    got = placed.withColumn("next", F.lead("text").over(order)).filter("not _copy").select("doc_id", "text", "next").collect()
    rows = sorted(((i if i is not None else 2**63, t or "") for i, t, *_ in texts))
    want = [(i if i < 2**63 else None, t, rows[(k + 1) % len(rows)][1]) for k, (i, t) in enumerate(rows)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_mixing_meets_each_source_target(docs, texts):
    rows = mixing.mix(docs).select("source", "_size", "_source_size", "_target", "_taken").collect()
    taken, sizes = defaultdict(int), Counter()
    for r in rows:
        taken[r["source"], r["_target"]] += r["_taken"]
        assert 0 <= r["_taken"] <= 2 * r["_size"]
    for _, text, _, source in texts:
        sizes[source] += len(_words(text))
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(sizes.values()))
    for (source, target), n in taken.items():
        assert target <= 2 * sizes[source] + 1e-6 and abs(n - target) <= 3
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(_words(r["text"])) for r in mixed.collect()) == sum(taken.values())


def test_simhash_groups_are_the_connected_fingerprints(docs):
    rows = [(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    label = list(range(len(rows)))
    for _ in rows:
        before = list(label)
        for i, a in enumerate(rows):
            label[i] = min(label[j] for j, b in enumerate(rows) if (a[1] ^ b[1]).bit_count() <= 4)
        if before == label:
            break
    for i, r in enumerate(rows):
        ids = [x[0] for j, x in enumerate(rows) if label[j] == label[i] and x[0] is not None]
        assert r[2] == min(ids, default=None)
    kept = [r["doc_id"] for r in simhash.deduplicated(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({r[2] for r in rows if r[2] is not None})


def test_near_duplicates_go_by_row_where_ids_repeat_or_are_missing(spark):
    first, second, third = (" ".join(f"{name}{i * i}" for i in range(60)) for name in ("first", "second", "third"))
    rows = [(1, first), (2, first), (2, second), (3, second), (None, second), *[(None, third)] * 5]
    kept = simhash.deduplicated(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, first), (2, second), (None, third)])


def test_personal_data_spans_and_redaction(spark):
    # Addresses and numbers made up for the test.
    text = "é a.b@mail.example.com, 10.0.0.1 or 300.1.1.1; 4111 1111 1111 1111 not 4111 1111 1111 1112; +1 (555) 010-9999"
    df = spark.createDataFrame([(text,), (None,), ("",), ("1 " * 5000,), ("a@b" * 50,)], "text string")
    model = personal.Model([], {})
    found = df.select("text", personal.spans(F.coalesce("text", F.lit("")), model).alias("s"))
    rows = found.withColumn("r", personal.redacted(F.col("text"), F.col("s"))).collect()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in rows[0]["s"]] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert rows[0]["r"] == "é [EMAIL], [IP] or 300.1.1.1; [CARD] not 4111 1111 1111 1112; [PHONE]"
    assert all(r["s"] == [] and r["r"] == r["text"] for r in rows[1:])


def test_only_texts_that_can_hold_a_number_are_searched_for_it():
    # Addresses and numbers made up for the test.
    held = {"ip": ["1.2.3.4", "x010.0.0.1.", "1.22.333.4444.5"], "card": ["4111 1111-1111 1", "a4111111111111111111111", "1 2 3 4 5 6 7 8 9 0 1 2 3"]}
    for kind, texts in held.items():
        assert all(re.search(personal.STRICT[kind], t) and re.search(personal.NEEDS[kind], t) for t in texts)
        assert not re.search(personal.NEEDS[kind], "In 2024 it took 3.5 hours, 12 of 1,000 people and 555-0199 calls.")


def test_personal_data_in_loose_forms_is_found_where_it_is_common(spark):
    # Addresses and numbers made up for the test.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        a, b, c = (int(x) for x in rng.integers([200, 200, 1000], [999, 999, 9999]))
        rows += [
            (f"call +1 {a}-{b}-{c} now", ""), (f"write to user{i}@mail{a}.example.com soon", ""),
            (f"call 1 {b}-{a}-{c} now", "call [PHONE] now"), (f"ask user{i} [at] mail{b} [dot] example [dot] com", "ask [EMAIL]"),
            (f"order {c} {c} {a}1 {b}2 of 2024-01-12 12", None), (f"host {a}.{b}.1.1 is down", None),
        ]
    df = spark.createDataFrame(rows, "text string, want string").repartition(4)
    text = F.col("text")
    found = df.filter("want is null or want != ''").withColumn("got", personal.redacted(text, personal.spans(text, personal.fit(df))))
    got = found.select(F.coalesce("want", "text").alias("want"), "got", F.col("want").isNull().alias("other")).collect()
    assert np.mean([r["want"] == r["got"] for r in got if not r["other"]]) > 0.98
    assert not any("2024-01-12" not in r["got"] for r in got if r["want"].startswith("order"))


def test_personal_data_is_learned_from_every_text(spark):
    # Numbers made up for the test. Texts without candidates teach nothing, however many there are.
    rows = [(f"call +1 {200 + i}-{300 + i}-{4000 + i} now or {i}.999.1.{i}, {1000 + i} 2222 3333 {4000 + i}",) for i in range(60)]
    few = spark.createDataFrame(rows, "text string")
    many = few.union(spark.range(60_000).select(F.concat(F.lit("no "), F.col("id") + 10)))
    want = personal.fit(few)
    assert want.least and personal.fit(many).least == want.least


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    v = np.round(rng.normal(size=(300, 8)) * 20).astype(int)
    v[100:200] = v[100]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + [(0, v[0].tolist())], "id long, v array<long>")
    got = sorted(map(tuple, knn.top_k(df, F.col("id") % 20 == 0, 5).collect()))
    want = []
    for q in range(0, 300, 20):
        score = v @ v[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want += [(q, r + 1, int(i), int(score[i])) for r, i in enumerate(best)]
    assert got == want
    assert knn.top_k(df.limit(0), F.lit(True)).count() == 0


def test_toxic_words_are_found_misspelt_but_not_as_other_words(docs, spark):
    automaton = toxicity.Automaton([("grumble", False), ("snark", True), ("bah", False)])
    assert [automaton.errors(w) for w in ("grumble", "grumbel", "grmble", "grumbles", "snarkiest", "snork", "bax", "other")] == [
        0, 1, 1, 1, 0, None, None, None
    ]
    rows = [(r["text"], int(i % 3 == 0)) for i, r in enumerate(docs.filter("length(text) > 5").collect())]
    rows = [(t + " grumble" if y else t, y) for t, y in rows]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    tested = spark.createDataFrame([(1, "oh grumble you"), (2, "oh well"), (3, None), (4, "oh grubmle you"), (5, "oh grumblle you")], "doc_id long, text string")
    scores = dict(map(tuple, toxicity.scores(tested, model).collect()))
    assert scores[1] > 0.5 > scores[2] == scores[3]
    assert scores[4] > 0.5 and scores[5] > 0.5
    assert {r["doc_id"] for r in toxicity.acceptable(tested, model).collect()} == {2, 3}


def test_copies_of_a_text_count_once_in_samples(spark):
    rows = [("the same again", "a")] * 5000 + [(f"text {i}", x) for i in range(400) for x in "ab"]
    labels, drawn = sampling.distinct_texts(spark.createDataFrame(rows, "text string, kind string"), "kind", 200)
    drawn = list(map(tuple, drawn.collect()))
    sizes = Counter(kind for _, kind in drawn)
    assert labels == ["a", "b"] and len(set(drawn)) == len(drawn)
    assert all(150 < sizes[x] < 250 for x in labels)


def test_packing_keeps_every_token_once(docs, texts):
    pieces = packing.packed_documents(docs, window=128).collect()
    encode = packing.encoder(open(packing.default_vocabulary(), "rb").read())
    want, got, filled = Counter(), defaultdict(list), defaultdict(list)
    for i, text, *_ in texts:
        ids = encode(text or "") + (1).to_bytes(4, "little")
        want.update((i, at // 4, ids[at : at + 512]) for at in range(0, len(ids), 512))
    assert Counter((p["doc_id"], p["start"], bytes(p["ids"])) for p in pieces) == want
    for p in pieces:
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128


def test_token_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.encoder(open(packing.default_vocabulary(), "rb").read())
    for text in ("", "a<|endoftext|>b <|endoftext|>", "<|endoftext", "It's two  blanks,\n\nlines", "naïve ß 漢字 12345", "\t x \n"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_archives_return_what_was_written(spark, tmp_path):
    page = "<p>é" * 400
    rows = [(1, "http://a.example/ x", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write(warc.with_roles(pages), str(tmp_path))
    got = {r["page_id"]: r for r in warc.read(index, str(tmp_path)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 2),
    }
    assert got[2]["payload"].decode() == page and got[1]["payload_bytes"] == len(page.encode()) and got[5]["payload"] == b""


def test_languages_are_told_apart(docs):
    model = language.fit(docs.filter("doc_id < 80"))
    rows = language.predict(docs, model).join(docs.select("doc_id", "lang", "text"), "doc_id").filter("length(text) > 40").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows if not re.match("x{9}", r["text"])]) > 0.95
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, model).filter("doc_id in (300, 301, 302)").collect()}
    assert set(odd.values()) == {"und"}
    signs = docs.sparkSession.createDataFrame([(1, "² ½ Ⅷ ① 12 _"), (2, "² a")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language.predict(signs, model).orderBy("doc_id").collect()] == [True, False]


def test_likelihood_counts_words_exactly_and_prefers_likely_text(docs, texts):
    learned = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))
    rows = likelihood.scores(docs, learned).collect()
    counts = Counter(w for i, t, *_ in texts if i is None or i % 5 != 1 for w in [*_words((t or "").lower()), b""])
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for i, t, *_ in texts:
        words = [*_words((t or "").lower()), b""]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        want[i, len(words), sum(counts[w] > 0 for w in words), total, round(float(base), 4)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in rows) == want
    assert all(r["score"] < 0 for r in rows)


def test_likelihood_of_new_texts_beats_word_frequencies_and_depends_on_word_order(spark):
    """Made-up texts in which each word mostly decides the next."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(900):
        at, words = int(rng.integers(400)), []
        for _ in range(60):
            words.append(f"w{at}")
            at = (at * 7 + 1) % 400 if rng.random() < 0.9 else int(rng.integers(400))
        rows += [(i, " ".join(words)), (i + 1000, " ".join(rng.permutation(words)))] if i % 9 == 0 else [(i, " ".join(words))]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in likelihood.scores(made, (F.col("doc_id") % 9 != 0) & (F.col("doc_id") < 1000)).collect()}
    new = range(0, 900, 9)
    assert sum(found[i]["score"] for i in new) > 0.6 * sum(found[i]["base_score"] for i in new)
    assert all(found[i]["score"] > found[i + 1000]["score"] for i in new)


def test_likelihood_mix_learns_from_every_training_text(spark):
    """Made-up texts: each bit of them is seen by the mix, copies included."""
    rows = [(f"w{i % 50} w{i % 7} w{i % 3}",) for i in range(3000)]
    texts = spark.createDataFrame(rows, "text string").repartition(4)
    uses = Counter(w for t, in rows for w in likelihood.tokens(t))
    run, _ = likelihood.fit(spark.createDataFrame([], "word string, n long"), texts, vocabulary := likelihood.Vocabulary(uses, 0))
    assert run.seen == sum(n * run.code.length[vocabulary.number[w]] for w, n in uses.items())


def test_mixing_stands_columns_of_any_name(docs):
    names = ["share", "cut", "passes", "s", "p", "left", "part", "size", "before", "rest"]
    clashing = docs.select("doc_id", "text", "source", *(F.lit("clash").alias(n) for n in names))
    got, want = mixing.mix(clashing), mixing.mix(docs)
    assert Counter(got.select("doc_id", "_taken").collect()) == Counter(want.select("doc_id", "_taken").collect())
    assert {r[0] for r in got.select("left").collect()} == {"clash"}


def test_empty_tables_give_empty_results(no_docs):
    assert mixing.mix(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert packing.packed_documents(no_docs).count() == 0
    assert language.predict(no_docs, language.fit(no_docs)).count() == 0
    assert likelihood.scores(no_docs, F.lit(True)).count() == 0
    assert personal.fit(no_docs).least == {}
