"""Toxic documents: a learned lexicon, matched with spelling errors, judged in context.

The lexicon holds words and productive stems that labelled toxic texts use in many
different surroundings and clean ones hardly ever; copies of one text share their
surroundings, so they count once. Its entries form a trie. A Levenshtein automaton
runs through that trie: a state is the set of trie nodes reachable with the errors
made so far, and states are built as words ask for them. So one pass over a word
finds the entry nearest to it.

A hit counts less if its surroundings show quotation (quotation marks, or words of
reporting) instead of address. A logistic model turns the exact and the misspelt
hits, plain and quoted, into a score. It learns from each text as it is and with
spelling errors put in, so it knows what a misspelt hit is worth.

The lexicon and the weights are learned from a sample of about ``SAMPLE`` distinct
labelled texts per class, drawn by a hash of the text. Every document is then scored over its
whole text.

Defined results: a null or empty text has no hits and gets the lowest score; without
labelled texts of both classes, or words that tell them apart, every score is 0.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.sampling import TEXT_ID, distinct_texts
from feedlens.llm.words import let, words
from feedlens.session import work_root
from feedlens.sources.slices import slices

SAMPLE = 4000
LEXICON = 5000
CHANCE = 1e-7
LEAST_STEM_WORDS = 4
PURITY = 0.97
STEMS = (4, 5, 6)
ERRORS_FROM = 5
CONTEXT = 6
CACHED_WORDS = 400_000
CACHED_STATES = 20_000
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”„«»‘’"
REPORTING = {"said", "says", "wrote", "quote", "quoted", "called", "word", "term", "dit", "sagte", "dijo"}
_QUOTES = re.compile("[\"“”„«»]")


def lexicon(labelled: DataFrame) -> list[tuple[str, bool]]:
    """Entries and whether each is a stem, from rows of ``text`` and ``toxic`` (0 or 1)."""
    around = lambda w, i: F.xxhash64(F.get(w, i - 1), F.get(w, i + 1))
    uses = let(
        words(F.lower("text")),
        lambda w: F.transform(w, lambda x, i: F.struct(F.btrim(x, F.lit(MARKS)).alias("word"), around(w, i).alias("around"))),
    )
    # Copies of a text share their surroundings, which count for one of them; repeats within a text count once.
    text = F.struct(F.xxhash64("text").alias("id"), "toxic").alias("text")
    seen = labelled.select(text, F.inline(uses)).filter(F.length("word") >= min(STEMS))
    seen = seen.groupBy("word", "around").agg(F.min("text").alias("text")).select("word", "text.*").distinct()
    toxic, clean = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    counts = seen.groupBy("word").agg(toxic, clean).checkpoint()
    total = counts.agg(toxic, F.sum("clean").alias("clean")).first()
    if not total["toxic"]:
        return []
    # A word that does not care about toxicity turns up in toxic texts only, this often, by a chance of CHANCE.
    least = math.ceil(math.log(CHANCE) / math.log(total["toxic"] / (total["toxic"] + total["clean"] + 1)))
    pure = (F.col("toxic") >= least) & (F.col("toxic") >= PURITY * (F.col("toxic") + F.col("clean")))
    whole = counts.filter(pure).select("word", "toxic", F.lit(False).alias("stem"))
    cuts = F.explode(F.array(*(F.when(F.length("word") > n, F.substring("word", 1, n)) for n in STEMS)))
    stems = counts.select(cuts.alias("cut"), "toxic", "clean").filter(F.col("cut").isNotNull())
    stems = stems.groupBy(F.col("cut").alias("word")).agg(
        F.count_if(F.col("toxic") > 0).alias("n"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    stems = stems.filter(pure & (F.col("n") >= LEAST_STEM_WORDS)).select("word", "toxic", F.lit(True).alias("stem"))
    found = whole.union(stems).orderBy(F.desc("toxic"), "word", "stem").limit(LEXICON).collect()
    return [(r["word"], r["stem"]) for r in found]


class Automaton:
    """Finds the lexicon entry nearest to a word: with no error, or with one in entries long enough.

    An error is a letter too many, too few or replaced, or two neighbouring letters swapped.
    A state holds nodes with the errors made so far, or with the letter that completes a swap.
    """

    def __init__(self, entries: list[tuple[str, bool]]):
        self.children: list[dict[str, int]] = [{}]
        self.whole, self.stem = {}, set()
        for word, is_stem in entries:
            at = 0
            for c in word:
                if c not in self.children[at]:
                    self.children.append({})
                    self.children[at][c] = len(self.children) - 1
                at = self.children[at][c]
            if is_stem:
                self.stem.add(at)
            else:
                self.whole[at] = len(word)
        self.letters = {c for node in self.children for c in node}
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._close({(0, 0)})

    def _close(self, state: set[tuple[int, int | str]]) -> frozenset:
        """Adds the nodes reached by leaving out a letter of the entry."""
        skipped = {(child, 1) for node, errors in state if errors == 0 for child in self.children[node].values()}
        exact = {node for node, errors in state if errors == 0}
        return frozenset(s for s in state | skipped if s[1] == 0 or s[0] not in exact)

    def _step(self, state: frozenset, c: str) -> frozenset:
        after = set()
        for node, errors in state:
            if isinstance(errors, str):
                if c == errors:
                    after.add((node, 1))
                continue
            if c in self.children[node]:
                after.add((self.children[node][c], errors))
            if errors == 0:
                after.add((node, 1))  # a letter too many
                after.update((child, 1) for child in self.children[node].values())  # another letter
                after.update(
                    (self.children[child][c], first)
                    for first, child in self.children[node].items() if first != c and c in self.children[child]
                )
        return self._close(after)

    def errors(self, word: str) -> int | None:
        """0 or 1 errors between ``word`` and an entry, None if no entry is that near."""
        state = self.start
        for c in word:
            c = c if c in self.letters else ""
            steps = self.steps.setdefault(state, {})
            if c not in steps:
                if len(self.steps) > CACHED_STATES:
                    self.steps.clear()  # a cache: what is needed again is worked out again
                steps[c] = self._step(state, c)
            state = steps[c]
            if not state:
                return None
            if any(errors == 0 and node in self.stem for node, errors in state):
                return 0
        ends = [e for node, e in state if node in self.whole and (e == 0 or e == 1 and self.whole[node] >= ERRORS_FROM)]
        return min(ends, default=None)


def _misspelt(text: str) -> str:
    """A text with one error in each longer word: letters swapped, left out, doubled or replaced, as the word decides."""

    def change(word: str) -> str:
        bare = word.strip(MARKS)
        if len(bare) < ERRORS_FROM:
            return word
        kind, place = divmod(zlib.crc32(bare.encode("utf-8", "replace")), len(bare) - 2)
        at = place + 1
        a, b = bare[at], bare[at + 1]
        return word.replace(bare, bare[:at] + (b + a, b, a + a + b, b + b)[kind % 4] + bare[at + 2 :], 1)

    return " ".join(map(change, text.lower().split()))


def _hits(entries: list[tuple[str, bool]], ordinary: frozenset[str]) -> Callable[[str | None], tuple[int, int, list[str], list[str]]]:
    """A function from text to the number of its exact hits, plain and quoted, and to its misspelt ones, plain and quoted."""
    automaton = Automaton(entries)

    known: dict[str, int] = {}

    def judge(word: str) -> int:
        bare = word.strip(MARKS)
        errors = None if not bare or bare in ordinary else automaton.errors(bare)
        kind = known[word] = 0 if errors is None else errors + 1
        return kind

    def count(text: str | None) -> tuple[int, int, list[str], list[str]]:
        tokens = (text or "").lower().split()
        if len(known) > CACHED_WORDS:
            known.clear()
        kinds = [known[w] if w in known else judge(w) for w in tokens]
        exact, misspelt = [0, 0], ([], [])
        if any(kinds):
            for i in np.flatnonzero(kinds).tolist():
                near = tokens[max(0, i - CONTEXT) : i + CONTEXT + 1]
                before, after = tokens[max(0, i - CONTEXT) : i + 1], tokens[i : i + CONTEXT + 1]
                marks = any(map(_QUOTES.search, before)) and any(map(_QUOTES.search, after))
                quoted = marks or not REPORTING.isdisjoint(near)
                if kinds[i] == 1:
                    exact[quoted] += 1
                else:
                    misspelt[quoted].append(tokens[i].strip(MARKS))
        return *exact, *misspelt

    return count


class Model:
    def __init__(self, entries: list[tuple[str, bool]], ordinary: frozenset[str], weights: np.ndarray | None):
        self.entries, self.ordinary, self.weights = entries, ordinary, weights


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, both classes counting alike, by Newton's method with a small penalty."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    penalty = np.diag([1e-6, *[1e-4] * (len(w) - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + penalty @ w
        w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty, slope)
    return w


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learns from rows of ``text`` and ``toxic``, perhaps with ``sampling.text_id()``; rows where either is null are ignored."""
    work_root(labelled.sparkSession)
    usable = labelled.filter(F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    usable = usable.select("text", F.col("toxic").cast("int"), *(c for c in labelled.columns if c == TEXT_ID))
    classes, drawn = distinct_texts(usable, "toxic", sample)
    if len(classes) < 2:
        return Model([], frozenset(), None)
    drawn = drawn.checkpoint()
    entries = lexicon(drawn)
    if not entries:
        return Model([], frozenset(), None)  # nothing tells toxic texts apart, so none is held to be toxic

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _hits(entries, frozenset())
        for b in batches:
            for changed in (False, True):
                found = [count(_misspelt(t) if changed else t) for t in b["text"]]
                yield pd.DataFrame(found, columns=["plain", "quoted", "near", "near_quoted"]).assign(
                    toxic=b["toxic"].to_numpy(), changed=changed
                )

    schema = "plain int, quoted int, near array<string>, near_quoted array<string>, toxic int, changed boolean"
    counted = drawn.mapInPandas(run, schema).toPandas()
    # Words near an entry that clean texts use are ordinary words, not misspelt ones. To judge a clean text as
    # one not seen before, only words of other clean texts count as ordinary in it.
    own = (counted["toxic"] == 0) & ~counted["changed"]
    users = Counter(w for a, b in counted.loc[own, ["near", "near_quoted"]].to_numpy() for w in {*a, *b})
    for column in ("near", "near_quoted"):
        counted[column] = [sum(users[w] <= one for w in ws) for ws, one in zip(counted[column], own)]
    x = np.log1p(counted[["plain", "quoted", "near", "near_quoted"]].to_numpy(float))
    return Model(entries, frozenset(users), _logistic(x, counted["toxic"].to_numpy()))


def _scorer(model: Model) -> Callable[[list[str | None]], np.ndarray]:
    count = _hits(model.entries, model.ordinary)

    def score(texts: list[str | None]) -> np.ndarray:
        if model.weights is None:
            return np.zeros(len(texts))
        found = [(plain, quoted, len(near), len(near_quoted)) for plain, quoted, near, near_quoted in map(count, texts)]
        x = np.log1p(np.array(found, float).reshape(-1, 4))
        return 1 / (1 + np.exp(-np.clip(model.weights[0] + x @ model.weights[1:], -30, 30)))

    return score


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(score(b.column(1).to_pylist()))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def acceptable(docs: DataFrame, model: Model, below: float = 0.5) -> DataFrame:
    """The rows of ``docs``, whatever their other columns, whose text scores below a limit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for b in slices(batches):
            yield b.filter(pa.array(score(b.column("text").to_pylist()) < below))

    return docs.mapInArrow(run, docs.schema)
