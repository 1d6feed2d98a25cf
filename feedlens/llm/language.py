"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum, over all ways to cut it into pieces, of the
product of their probabilities, found by the forward algorithm. A text belongs to
the language that gives its words the highest probability.

The piece probabilities are learned by expectation-maximisation from the word
counts of labelled texts: a sample of about ``SAMPLE`` distinct texts per language, drawn
by a hash of the text, so that it does not depend on ids, order or copies.

Defined results: a text that is null or has no letter is undetermined (``und``) with
score 0. Without any labelled text, every text is undetermined.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.sampling import distinct_texts
from feedlens.llm.words import words
from feedlens.session import work_root

SAMPLE = 400
ROUNDS = 2
LONGEST_PART = 32
FLOOR = 1e-8
FIT_TASKS = 48
#: Marks at the ends of words, which tell nothing about the language.
MARKS = ".,;:!?()\""
CACHED_WORDS = 1_000_000
UNDETERMINED = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def _has_letter(text: str) -> bool:
    """Signs such as ``²`` or ``Ⅷ`` count as word characters, but are no letters."""
    return any(m.group().isalpha() for m in _WORD_CHARACTER.finditer(text))


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def vocabulary_pieces(path: str) -> list[bytes]:
    """The pieces as bytes; every single byte is one, so any text can be cut into them."""
    with open(path, "rb") as f:
        return sorted({base64.b64decode(line.split()[0]) for line in f if line.strip()} | {bytes([b]) for b in range(256)})


def _parts(word: bytes) -> list[bytes]:
    """A word with its leading blank; long ones in parts, so that products stay within range."""
    word = b" " + word
    return [word[i : i + LONGEST_PART] for i in range(0, len(word), LONGEST_PART)]


def _arcs(part: bytes, number: dict[bytes, int], longest: int) -> list[tuple[int, int, int]]:
    """Every piece of the vocabulary in ``part``, as start, end and number, ordered by end."""
    return [
        (i, j, k)
        for j in range(1, len(part) + 1)
        for i in range(max(0, j - longest), j)
        if (k := number.get(part[i:j])) is not None
    ]


def _expected(word_counts: DataFrame, pieces: list[bytes], chances: dict[str, np.ndarray]) -> DataFrame:
    """Expected number of uses of each piece in each language's words, given the present probabilities."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, longest = {p: i for i, p in enumerate(pieces)}, max(map(len, pieces))
        for b in batches:
            for lang, rows in b.groupby("lang"):
                p, uses = chances[lang].tolist(), np.zeros(len(pieces))
                for word, n in zip(rows["word"], rows["n"]):
                    for part in _parts(word.encode("utf-8", "replace")):
                        arcs = _arcs(part, number, longest)
                        ahead, back = [1.0] + [0.0] * len(part), [0.0] * len(part) + [1.0]
                        for i, j, k in arcs:
                            ahead[j] += ahead[i] * p[k]
                        for i, j, k in reversed(arcs):
                            back[i] += p[k] * back[j]
                        scale = n / ahead[-1]
                        for i, j, k in arcs:
                            uses[k] += ahead[i] * p[k] * back[j] * scale
                used = np.flatnonzero(uses)
                yield pd.DataFrame({"lang": lang, "piece": used, "uses": uses[used]})

    found = word_counts.mapInPandas(run, "lang string, piece int, uses double")
    return found.groupBy("lang", "piece").agg(F.sum("uses").alias("uses"))


class Model:
    """Piece probabilities per language; its size is that of the vocabulary times the languages."""

    def __init__(self, languages: list[str], pieces: list[bytes], chances: np.ndarray):
        self.languages, self.pieces, self.chances, self.key = languages, pieces, chances, uuid.uuid4().hex


def fit(labelled: DataFrame, vocabulary: str | None = None, sample: int = SAMPLE, rounds: int = ROUNDS) -> Model:
    """Learns from ``text`` and ``lang``; rows where either is null are ignored."""
    work_root(labelled.sparkSession)
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages, drawn = distinct_texts(usable.select("text", "lang"), "lang", sample)
    pieces = vocabulary_pieces(vocabulary or default_vocabulary())
    if not languages:
        return Model([], pieces, np.zeros((len(pieces), 0)))
    counts = drawn.select("lang", F.explode(words(F.lower("text"))).alias("word"))
    counts = counts.withColumn("word", F.btrim("word", F.lit(MARKS))).groupBy("lang", "word").agg(F.count("*").alias("n"))
    # The counts are few bytes but much work, so they are dealt over a fixed number of tasks.
    counts = counts.repartition(FIT_TASKS, "word").checkpoint()

    chances = {lang: np.full(len(pieces), 1 / len(pieces)) for lang in languages}
    for _ in range(rounds):
        uses = {lang: np.full(len(pieces), 0.01) for lang in languages}
        for lang, rows in _expected(counts, pieces, chances).toPandas().groupby("lang"):
            uses[lang][rows["piece"].to_numpy()] += rows["uses"].to_numpy()
        chances = {lang: np.maximum(u / u.sum(), FLOOR) for lang, u in uses.items()}
    return Model(languages, pieces, np.stack([chances[lang] for lang in languages], axis=1))


def _word_scores(model: Model) -> Callable[[str], np.ndarray]:
    """A function from a text's words to their log probability in each language."""
    number, longest = {p: i for i, p in enumerate(model.pieces)}, max(map(len, model.pieces))
    rows = [tuple(r) for r in model.chances.tolist()]
    several = range(len(model.languages))

    def score(word: bytes) -> np.ndarray:
        total = np.zeros(len(model.languages))
        for part in _parts(word):
            arcs, ends = _arcs(part, number, longest), []
            for lang in several:
                ahead = [1.0] + [0.0] * len(part)
                for i, j, k in arcs:
                    ahead[j] += ahead[i] * rows[k][lang]
                ends.append(ahead[-1])
            total += np.log(ends)
        return total

    marks = MARKS.encode()
    table = np.zeros((CACHED_WORDS, len(model.languages)))

    class Known(dict):
        filled = 0

        def __missing__(self, word: bytes) -> int:
            bare = word.strip(marks)
            if bare != word:
                at = self[word] = self[bare]
                return at
            at = self[word] = self.filled
            self.filled += 1
            table[at] = score(word)
            return at

    known = Known()

    def text_score(text: str) -> np.ndarray:
        total, all_words = np.zeros(len(model.languages)), text.lower().encode("utf-8", "replace").split()
        for at in range(0, len(all_words), 10_000):
            some = all_words[at : at + 10_000]
            if known.filled + len(some) > CACHED_WORDS:
                known.clear()
                known.filled = 0
            total += table[[known[w] for w in some]].sum(axis=0)
        return total

    return text_score


#: The scorer of the latest model, which a worker keeps from task to task with the words it has met.
_latest: dict[str, Callable[[str], np.ndarray]] = {}


def _kept_scorer(model: Model) -> Callable[[str], np.ndarray]:
    if model.key not in _latest:
        _latest.clear()
        _latest[model.key] = _word_scores(model)
    return _latest[model.key]


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language among those learned."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_score = _kept_scorer(model) if model.languages else None
        for b in batches:
            found = []
            for text in b["text"]:
                if text is None or text_score is None or not _has_letter(text):
                    found.append((UNDETERMINED, 0.0))
                    continue
                total = text_score(text)
                best = int(total.argmax())
                found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")
