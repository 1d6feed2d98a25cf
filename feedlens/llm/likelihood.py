"""Scoring running text by an online logistic mix of context models.

A text is its words in lower-case A-Z and an end mark. Each word is coded as the bits of
a prefix code. Every bit is predicted from several hashed contexts: none, the word before,
and the two words before. The predictions are combined by a logistic mix whose weights are
gated by how often each context has been seen, and an adaptive table refines the result.
The code covers the ``FREQUENT_WORDS`` commonest words and a mark for any other. What
follows this mark is spelled: a second model of the same kind codes the word's bytes from
the word so far and its last few bytes. The total is the probability of the whole text.

All training texts are counted. The bit counts are gathered by each task and added up in
groups of ``FAN_IN``; their size is fixed, as each task holds them, and contexts that fall
into one slot share it. The table of distinct words grows with the texts and is joined.
The mix is learned online from all of them too: a task predicts each block of words from what it
has counted before, adapts its weights to what follows, and then counts the block. The weights
of all tasks are averaged by how many bits each has seen.

The plain baseline comes along: a smoothed word frequency model.

Defined results: a null text counts as empty, which is an end mark alone; without
training texts every bit is nearly even.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import work_root

SLOT_BITS = 22
#: How many bytes back the contexts of spelled words reach, besides the word so far.
ORDERS = (3, 5)
CONTEXTS = len(ORDERS) + 1
#: Words with fewer uses are always spelled; they teach what new words look like.
LEAST_USES = 3
FAN_IN = 32
WORDS_PER_TASK = 1_000_000
TOKENS_PER_TASK = 20_000_000
FREQUENT_WORDS = 100_000
#: Bytes and words whose bits are worked on together; their arrays fit a processor's cache.
BLOCK = 1 << 13
WORDS_PER_BLOCK = 1 << 12
LONGEST_PART = 1024
CELLS = 256
#: Counts that travel in one row.
PIECE = 1 << 16
PRIOR = 0.4
#: Uses of a context from which it counts as seen once, more than once, several times, and often.
DEPTHS = (1, 2, 4, 16)
GATES = (len(DEPTHS) + 1) ** CONTEXTS
#: Steps of a stored log-odds value in one unit.
UNIT = 12
#: Numbers of words beyond the frequent ones, and of the mark that opens a text; the byte that opens a spelled word.
RARE, START = 0, 1
SPELLING_START = 10
_A, _B = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_R, _Q = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + LONGEST_PART + 8, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSE = _powers(_R), _powers(pow(_R, -1, 2**64))


def tokens(text: str | None) -> list[bytes]:
    """The words of a text in lower-case A-Z; the empty word at the end marks the end of the text."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


class Code:
    """A prefix code for symbols by their frequency: the decisions that lead to each. ``start`` is never coded."""

    def __init__(self, frequency: np.ndarray, start: int):
        size = len(frequency)
        heap = [(int(n) + 1, i, i) for i, n in enumerate(frequency)]
        heapq.heapify(heap)
        inner: list[tuple] = []
        while len(heap) > 1:
            (n, _, a), (m, _, b) = heapq.heappop(heap), heapq.heappop(heap)
            inner.append((a, b))
            heapq.heappush(heap, (n + m, size - 1 + len(inner), size - 1 + len(inner)))
        paths: dict[int, list[tuple[int, int]]] = {heap[0][2]: []}
        for i in range(len(inner) - 1, -1, -1):
            above = paths.pop(size + i)
            for bit, child in enumerate(inner[i]):
                paths[child] = [*above, (i, bit)]
        self.length = np.array([len(paths[x]) for x in range(size)])
        self.start = np.cumsum(self.length) - self.length
        self.node = np.array([n for x in range(size) for n, _ in paths[x]], np.uint32) * _A
        self.bit = np.array([b for x in range(size) for _, b in paths[x]], np.uint8)
        self.length[start] = 0


#: Symbols, the hashes of each one's contexts, and the number of the word or text that each belongs to.
Block = tuple[np.ndarray, list[np.ndarray], np.ndarray]


def spelled(words: list[bytes]) -> Iterator[Block]:
    """The bytes of words with their end marks, after the word's last few bytes and after the word so far.

    A start mark opens every part. Very long words come in parts.
    """
    parts, owners, size = [], [], 0
    for number, word in enumerate(words):
        word = word + b" " if word else b"\0"
        for at in range(0, len(word), LONGEST_PART):
            parts.append(b"\n" + word[at : at + LONGEST_PART])
            owners.append(number)
            size += len(parts[-1])
            if size >= BLOCK:
                yield _spelled_block(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _spelled_block(parts, owners)


def _spelled_block(parts: list[bytes], owners: list[int]) -> Block:
    data = np.frombuffer(b"".join(parts), np.uint8)
    at = np.arange(len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(data)])))
    start = np.maximum.accumulate(np.where(data == SPELLING_START, at, 0))
    begins = (*(np.maximum(at - order, start) for order in ORDERS), start)
    return data, [(total[:-1] - total[b]) * _INVERSE[b] for b in begins], np.repeat(owners, list(map(len, parts)))


def running(texts: list[np.ndarray]) -> Iterator[Block]:
    """The word numbers of texts, after no word, after the last word and after the last two.

    Every text opens with a start mark.
    """
    words = np.concatenate(texts)
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    last = np.concatenate(([START], words[:-1])).astype(np.uint64)
    before = np.where(last == START, START, np.concatenate(([START], last[:-1]))).astype(np.uint64)
    pair = (last * np.uint64(_R)) ^ ((before + np.uint64(1)) * np.uint64(_Q))
    contexts = [np.zeros(len(words), np.uint64), last + np.uint64(1), pair]
    for at in range(0, len(words), WORDS_PER_BLOCK):
        part = slice(at, at + WORDS_PER_BLOCK)
        yield words[part], [c[part] for c in contexts], owners[part]


def _decisions(symbols: np.ndarray, contexts: list[np.ndarray], code: Code) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For all bits of a block: how many each symbol has, their values, and their slot in each context's table."""
    lengths = code.length[symbols]
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(symbols), dtype=np.int32), lengths)
    place = np.arange(len(owner), dtype=np.int32) + (code.start[symbols] - ends + lengths).astype(np.int32).take(owner)
    node = code.node.take(place)
    slots = []
    for c in contexts:
        hashed = ((c * np.uint64(_R)) >> np.uint64(32)).astype(np.uint32)
        slot = hashed.take(owner)
        slot += node
        slot *= _B
        slot >>= np.uint32(32 - SLOT_BITS)
        slots.append(slot)
    return lengths, code.bit.take(place), slots


def _strength(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of a 1 after each pair of counts, in steps of ``UNIT``, and how much they rest on."""
    n = n + np.float32(PRIOR)
    zero, one = n[:, 0], n[:, 1]
    odds, total, depth = np.rint(np.clip(np.log(one / zero) * UNIT, -127, 127)), zero + one, np.zeros(len(n), np.int16)
    for least in DEPTHS:
        depth += total >= least
    return odds, depth


class Mix:
    """Weights for the contexts' log-odds by gate, and how often a 1 followed each mixed value (``hits``)."""

    def __init__(self):
        self.weights = np.full((GATES, CONTEXTS), 0.5 / UNIT, np.float32)
        self.seen = np.zeros(GATES)
        self.hits = np.zeros((2, GATES * CELLS))

    def learn(self, inputs: list[np.ndarray], gate: np.ndarray, bits: np.ndarray, rate: float = 0.1, step: int = 2048) -> None:
        """Adapts the weights step by step to the bits that follow."""
        cells = np.empty(len(bits), np.intp)
        for at in range(0, len(bits), step):
            part = slice(at, at + step)
            g, own = gate[part], [x[part] for x in inputs]
            z = sum(x * self.weights[:, k].take(g) for k, x in enumerate(own))
            cells[part] = g * CELLS + _cell(z)
            miss = bits[part] - 1 / (1 + np.exp(-z))
            seen = np.bincount(g, minlength=GATES)
            self.seen += seen
            pace = rate / UNIT**2 / np.maximum(64, seen)
            for k, x in enumerate(own):
                self.weights[:, k] += pace * np.bincount(g, x * miss, GATES)
        self.hits[0] += np.bincount(cells, bits, GATES * CELLS)
        self.hits[1] += np.bincount(cells, minlength=GATES * CELLS)

    def packed(self) -> np.ndarray:
        """All numbers in one piece, such that the pieces of several tasks can be added up."""
        found = np.concatenate((self.seen, (self.weights * self.seen[:, None]).ravel(), self.hits.ravel()))
        return np.pad(found, (0, PIECE - len(found)))

    @classmethod
    def unpacked(cls, total: np.ndarray) -> Mix:
        mix = cls()
        mix.seen, weights, hits, _ = np.split(total, np.cumsum((GATES, mix.weights.size, mix.hits.size)))
        used = mix.seen > 0
        mix.weights[used] = weights.reshape(GATES, -1)[used] / mix.seen[used, None]
        mix.hits = hits.reshape(2, -1)
        return mix


def _cell(z: np.ndarray) -> np.ndarray:
    return np.clip(z * np.float32(CELLS / 16) + np.float32(CELLS / 2 + 0.5), 0, CELLS - 1).astype(np.int32)


def _learn(table: np.ndarray, mix: Mix, blocks: Iterable[Block], uses: np.ndarray, code: Code) -> None:
    """Predicts each block from the counts in ``table``, then adds to them what followed, ``uses[i]`` times for owner ``i``."""
    for symbols, contexts, owner in blocks:
        lengths, bits, slots = _decisions(symbols, contexts, code)
        inputs, gate = [], np.zeros(len(bits), np.intp)
        for own, slot in zip(table, slots):
            odds, depth = _strength(own.view(np.uint64).take(slot).view(own.dtype).reshape(-1, 2).astype(np.float32))
            inputs.append(odds)
            gate = gate * (len(DEPTHS) + 1) + depth
        mix.learn(inputs, gate, bits)
        times = np.repeat(uses[owner].astype(table.dtype), lengths)
        for own, slot in zip(table, slots):
            np.add.at(own, (slot * np.uint32(2) + bits).astype(np.intp), times)


def _count_all(
    rows: DataFrame, blocks: Callable[[pd.DataFrame], tuple[Iterable[Block], np.ndarray]], code: Code, tasks: int, kind: type
) -> tuple[np.ndarray, Mix]:
    """The bit counts of all ``rows`` and the mix learned from them, which ``blocks`` turns into blocks and the uses of their owners.

    A task counts in numbers of the given ``kind``: whole ones for single uses, as a large float does not grow by ones.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        table, mix = np.zeros((CONTEXTS, 2 << SLOT_BITS), kind), Mix()
        for b in _slices(batches, 500):
            _learn(table, mix, *blocks(b), code)
        if table.any():
            task = TaskContext.get().partitionId()
            for i, p in enumerate((*table.reshape(-1, PIECE), mix.packed())):
                yield pd.DataFrame({"piece": [i], "task": [task], "counts": [zstandard.compress(p.astype(np.float32).tobytes(), 1)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PIECE)
        for c in rows["counts"]:
            total += np.frombuffer(zstandard.decompress(c), np.float32)
        return pd.DataFrame({"piece": rows["piece"][:1], "task": rows["task"][:1] // FAN_IN, "counts": [zstandard.compress(total.astype(np.float32).tobytes(), 1)]})

    schema = "piece int, task int, counts binary"
    parts = rows.mapInPandas(count, schema)
    while tasks > 1:
        parts = parts.groupBy("piece", F.floor(F.col("task") / FAN_IN)).applyInPandas(add, schema)
        tasks = -(-tasks // FAN_IN)
    table = np.zeros(((CONTEXTS << SLOT_BITS + 1) // PIECE + 1, PIECE), np.float32)
    for r in parts.toLocalIterator():
        table[r["piece"]] = np.frombuffer(zstandard.decompress(r["counts"]), np.float32)
    return table[:-1].reshape(CONTEXTS, -1), Mix.unpacked(table[-1])


class Model:
    """Context tables of fixed size, the weights of the mix, and the table that refines it."""

    def __init__(self, code: Code, counts: np.ndarray, mix: Mix):
        self.code, self.weights, self.seen = code, mix.weights, int(mix.seen.sum())
        # Two bytes are kept of each slot's counts: the log-odds, and in the last three bits how much they rest on.
        self.table = np.zeros((CONTEXTS, 1 << SLOT_BITS), np.int16)
        for kept, own in zip(self.table.reshape(-1, PIECE // 2), counts.reshape(-1, PIECE)):
            odds, depth = _strength(own.reshape(-1, 2))
            kept[:] = odds.astype(np.int16) * np.int16(8) + depth
        self._refine(mix.hits.reshape(2, GATES, CELLS))

    def _refine(self, hits: np.ndarray) -> None:
        """Sets the log10 chance of a 0 and of a 1, by gate and mixed log-odds, from how often a 1 followed (``hits``)."""
        even = 1 / (1 + np.exp(-(np.arange(CELLS) - CELLS / 2) / (CELLS / 16)))
        one = np.clip((hits[0] + 50 * even) / (hits[1] + 50), 1e-5, 1 - 1e-5)
        self.chances = np.log10(np.stack([1 - one, one], axis=2)).astype(np.float32).ravel()

    def _inputs(self, symbols: np.ndarray, contexts: list[np.ndarray]):
        lengths, bits, slots = _decisions(symbols, contexts, self.code)
        found = [t.take(at) for t, at in zip(self.table, slots)]
        gate = np.zeros(len(bits), np.int16)
        for x in found:
            gate *= np.int16(len(DEPTHS) + 1)
            gate += x & np.int16(7)
        return lengths, bits, [x >> np.int16(3) for x in found], gate

    def log10(self, blocks: Iterable[Block], owners: int) -> np.ndarray:
        """The log10 probability of each of the blocks' ``owners`` words or texts."""
        total = np.zeros(owners)
        for symbols, contexts, owner in blocks:
            lengths, bits, inputs, gate = self._inputs(symbols, contexts)
            z = np.zeros(len(bits), np.float32)
            for k, x in enumerate(inputs):
                z += x * self.weights[:, k].take(gate)
            chance = self.chances.take((_cell(z) + gate.astype(np.int32) * np.int32(CELLS)) * np.int32(2) + bits)
            sums = np.concatenate(([0.0], np.cumsum(chance, dtype=np.float64)))
            ends = np.cumsum(lengths)
            total += np.bincount(owner, sums[ends] - sums[ends - lengths], minlength=owners)
        return total


class Vocabulary:
    """Numbers for the frequent words; any other word has the number ``RARE``."""

    def __init__(self, uses: dict[bytes, int], rare_uses: int):
        self.number = {w: i for i, w in enumerate(uses, START + 1)}
        self.uses = np.array([rare_uses, 0, *uses.values()])

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers after a start mark."""
        number = self.number.get
        return np.array([START, *[number(w, RARE) for w in words]], np.int32)


def _slices(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    for b in batches:
        for at in range(0, len(b), rows):
            yield b.iloc[at : at + rows]


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """``word`` and its uses ``n`` in the texts where ``training`` holds, 0 for words of other texts only."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in _slices(batches, 4000):
            learned, others = Counter(), set()
            for text, known in zip(b["text"], b["training"]):
                (learned if known else others).update(tokens(text))
            learned.update(dict.fromkeys(others - learned.keys(), 0))
            yield pd.DataFrame({"word": [w.decode() for w in learned], "n": list(learned.values())})

    found = docs.select("text", training.alias("training")).mapInPandas(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _byte_counts(words: DataFrame) -> np.ndarray:
    """How often each byte occurs in the distinct ``words``, with a space after each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(256, np.int64)
        for b in batches:
            total += np.bincount(np.frombuffer("".join(w + " " for w in b["word"]).encode(), np.uint8), minlength=256)
        yield pd.DataFrame({"byte": np.arange(256), "n": total})

    found = words.mapInPandas(count, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(256, np.int64)
    for r in found:
        total[r["byte"]] = r["n"]
    return total


def fit(words: DataFrame, training: DataFrame, vocabulary: Vocabulary) -> tuple[Model, Model]:
    """The models of running and of spelled words, from the ``training`` texts and their rare ``words`` with uses ``n``."""
    code = Code(vocabulary.uses, START)
    tasks = max(training.sparkSession.sparkContext.defaultParallelism, int(vocabulary.uses.sum()) // TOKENS_PER_TASK)
    numbers = lambda b: (running([vocabulary.numbers(tokens(t)) for t in b["text"]]), np.ones(len(b)))
    run = Model(code, *_count_all(training.select("text").coalesce(tasks), numbers, code, tasks, np.uint32))

    words = words.filter("n > 0")
    code = Code(_byte_counts(words), SPELLING_START)
    others = lambda b: (spelled([w.encode() for w in b["word"]]), b["n"].to_numpy())
    tasks = words.count() // WORDS_PER_TASK + 1
    return run, Model(code, *_count_all(words.repartition(tasks), others, code, tasks, np.float32))


def scores(docs: DataFrame, training: Column) -> DataFrame:
    """Both models' scores of every text, learned from the texts where ``training`` holds.

    Columns: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.
    """
    work_root(docs.sparkSession)
    counts = word_counts(docs, training).checkpoint()
    size, total, distinct = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    below = float(np.log10(total + 0.5 * (distinct + 1)))
    # Words above the count that leaves about FREQUENT_WORDS of them; ties at that count are spelled.
    beyond = 1 - min(1.0, FREQUENT_WORDS / max(1, size))
    least = max(LEAST_USES - 1, counts.agg(F.percentile_approx("n", beyond, 1_000_000)).first()[0] or 0)
    frequent = {r["word"].encode(): r["n"] for r in counts.filter(F.col("n") > least).orderBy("word").collect()}
    vocabulary = Vocabulary(frequent, total - sum(frequent.values()))
    rare = counts.filter(F.col("n") <= least)
    run, spell = fit(rare, docs.filter(training), vocabulary)
    base = np.log10(vocabulary.uses + 0.5) - below
    base[: START + 1] = 0

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = [w.encode() for w in b["word"]]
            yield b.assign(base=np.log10(b["n"] + 0.5) - below, mix=spell.log10(spelled(words), len(words)))

    judged = rare.repartition(size // WORDS_PER_TASK + 8).mapInPandas(judge, "word string, n long, base double, mix double")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in _slices(batches, 500):
            rows, texts = [], []
            for text in b["text"]:
                words = tokens(text)
                numbers = vocabulary.numbers(words)
                others = Counter(words[i - 1] for i in np.flatnonzero(numbers == RARE))
                texts.append(numbers)
                rows.append((
                    len(words), len(words) - others.total(), base.take(numbers).sum(),
                    [{"word": w.decode(), "uses": n} for w, n in others.items()],
                ))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "rare"])
            out.insert(3, "score", run.log10(running(texts), len(texts)))
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            out.insert(0, "row", b["row"].to_numpy())
            yield out.astype({"doc_id": "Int64"})

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
    scored = numbered.mapInPandas(
        add_up, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word: string, uses: long>>"
    ).checkpoint()
    uses = scored.select("row", F.inline("rare")).join(judged, "word")
    uses = uses.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("uses")).otherwise(0)).alias("known"),
        F.sum(F.col("uses") * F.col("base")).alias("base"), F.sum(F.col("uses") * F.col("mix")).alias("mix"),
    )
    joined = scored.drop("rare").join(uses, "row", "left").na.fill(0, ["known", "base", "mix"])
    return joined.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("base_score") + F.col("base")).alias("base_score"),
        (F.col("score") + F.col("mix")).alias("score"),
    )
