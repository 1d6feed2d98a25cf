"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict rules find what is certain: a format, and a checksum or value range where the
kind has one. For what they miss (a phone number without its country code, an
address spelled with "at"), wide patterns propose candidate spans, which may overlap.
Boosted trees judge each candidate by its format and its surroundings.
They learn from the candidates of all texts. Right ones are what the strict rules confirm, as it
stands and rewritten into the looser forms; wrong ones are candidates that fail the check of their
kind, such as a checksum or value range. Others are not known to be either and are left out. A
threshold per kind keeps ``PRECISION`` of the selected ones right on the quarter of the candidates that
the trees have not seen. Candidates with equal features are counted, so few rows are learned from.

The trees are then turned into one column expression, so texts are searched, judged
and redacted in place, in the JVM, without a shuffle.

Positions count characters (code points), ends are exclusive. Defined results: a null text counts
as empty and has no spans; spans of one kind never overlap; without confirmed and
rejected candidates to learn from, the strict rules stand alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import let
from feedlens.session import work_root

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
TREES, DEPTH = 10, 3
AROUND = 24
_SPANS = "array<struct<start:int,end:int,found:string>>"
#: Strict formats. Each starts where a run of its characters starts, so long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wide formats that propose candidates.
WIDE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,4}(?:[.,][0-9]{1,4}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20./-]?[0-9]{2,6}){2,4}(?![0-9])",
    "phone": r"(?<![0-9])(?<![0-9]\.)\(?[0-9]{1,4}\)?(?:[\x20./-]{1,2}\(?[0-9]{2,4}\)?){2,4}(?!\.?[0-9])",
}
#: What a text must hold for a kind to be searched at all: a part of any match of its strict format that is quick to look for.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": "+"}
#: Digit groups that have the length of a phone number but are dates, rows of years or IP addresses.
NO_PHONE = (
    r"(?<![0-9])(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2})(?![0-9])"
    r"|^(?:(?:19|20)[0-9]{2}[\x20./-]*)+$|^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"
)
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
FEATURES = ("length", "digits", "groups", "longest", "marks", "sound", "tied", "valued", "named", *KINDS)


def _located(text: Column, pattern: str) -> Column:
    """All matches with their positions, from the lengths of the matches and of the texts between them."""
    both = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def extend(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.char_length(pair["between"])
        end = begin + F.char_length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    return let(both, lambda b: F.aggregate(
        F.filter(F.arrays_zip(b["found"].alias("found"), b["between"].alias("between")), lambda p: p["found"].isNotNull()),
        start, extend, lambda done: done["spans"],
    ))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_sound(kind: str, found: Column) -> Column:
    """The check of a kind beyond its format."""
    n = F.char_length(_digits(found))
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return n.between(13, 19) & _luhn(_digits(found))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _is_plausible(kind: str, found: Column) -> Column:
    """Whether a candidate passes the check of its kind; without its "+", a phone number must not be a date or the like."""
    sound = _is_sound(kind, found)
    return sound & ~found.rlike(NO_PHONE) if kind == "phone" else sound


def _forms(kind: str, found: Column) -> list[Column]:
    """A certain span as it stands, and as it is written where the strict rules do not find it."""
    if kind == "email":
        spelled = F.regexp_replace(found, r"\.(?=[^@]*$)", " [dot] ")
        return [found, *(F.replace(f, F.lit("@"), F.lit(" [at] ")) for f in (found, spelled))]
    if kind == "phone":
        return [found, F.regexp_replace(found, r"^\+", "")]
    return [found, F.translate(found, " -", "..")] if kind == "card" else [found]


def certain(text: Column, kind: str) -> Column:
    """The spans of a kind that its strict rule confirms, in order."""
    spans = F.filter(_located(text, STRICT[kind]), lambda s: _is_sound(kind, s["found"]))
    likely = text.rlike(NEEDS[kind]) if kind in ("ip", "card") else F.contains(text, F.lit(NEEDS[kind]))
    return F.when(likely, spans).otherwise(F.array().cast(_SPANS))


def _overlaps(spans: Column, c: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))


def _features(text: Column, kind: str, c: Column) -> list[Column]:
    """Numbers about a candidate's format and surroundings, in the order of ``FEATURES``."""
    found = c["found"]
    before = F.substring(text, F.greatest(F.lit(1), c["start"] + 1 - AROUND), F.least(c["start"], F.lit(AROUND)))
    after = F.substring(text, c["end"] + 1, F.lit(1))
    groups = F.split(found, "[^0-9]+")
    features = [
        F.char_length(found), F.char_length(_digits(found)), F.size(groups), F.array_max(F.transform(groups, F.char_length)),
        F.char_length(F.regexp_replace(found, "[A-Za-z0-9]", "")), _is_plausible(kind, found),
        before.rlike("[A-Za-z0-9]$") | after.rlike("^[A-Za-z0-9]"), before.rlike("[=:\"'][\\x20\"']*$"),
        before.rlike(r"(?i)tel|phone|call|fax|mobile|card|visa|mail|contact|addr|host|\bip\b"), *(F.lit(kind == k) for k in KINDS),
    ]
    return [f.cast("double") for f in features]


def _candidates(text: Column, kind: str) -> Column:
    likely = F.contains(text, F.lit("@")) | text.rlike(r"(?i)[(\[]at[)\]]") if kind == "email" else text.rlike("[0-9]{2}")
    return F.when(likely, _located(text, WIDE[kind])).otherwise(F.array().cast(_SPANS))


class Model:
    """Boosted trees as a column expression, and the least margin that selects a candidate, by kind."""

    def __init__(self, trees: list[tuple[float, object]], least: dict[str, float]):
        self.trees, self.least = trees, least

    def margin(self, features: list[Column]) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            at, threshold, low, high = node
            return F.when(features[at] <= threshold, value(low)).otherwise(value(high))

        return reduce(lambda a, b: a + b, (F.lit(weight) * value(tree) for weight, tree in self.trees))


def _nodes(node) -> object:
    """A fitted tree as nested tuples: feature, threshold, and the subtrees up to and above it."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def _examples(texts: DataFrame, kind: str) -> DataFrame:
    """Candidates ``c`` in their ``text`` that are known to be right or wrong (``label``), a quarter of them for the ``test``."""
    text, c, s = F.col("text"), F.col("c"), F.col("s")
    test = lambda span: (F.pmod(F.xxhash64("text", span), F.lit(4)) == 0).alias("test")
    failed = texts.select("text", certain(text, kind).alias("sure"), F.explode(_candidates(text, kind)).alias("c"))
    failed = failed.filter(~_overlaps(F.col("sure"), c) & ~_is_plausible(kind, c["found"]))
    # The surroundings that count are short, so each form is put into a short piece of the text.
    begin = F.greatest(F.lit(0), s["start"] - 2 * AROUND)
    pieces = texts.select("text", F.explode(certain(text, kind)).alias("s")).select(
        test("s"), F.substring(text, begin + 1, s["start"] - begin).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(2 * AROUND)).alias("after"),
        F.explode(F.array_distinct(F.array(*_forms(kind, s["found"])))).alias("form"),
    )
    at = F.char_length("before")
    span = F.struct(at.alias("start"), (at + F.char_length("form")).alias("end"))
    pieces = pieces.select("test", span.alias("span"), F.concat("before", "form", "after").alias("text"))
    found = F.filter(_candidates(text, kind), lambda x: _overlaps(F.array("span"), x))
    right = pieces.select("text", F.explode(found).alias("c"), F.lit(1.0).alias("label"), "test")
    return right.union(failed.select("text", "c", F.lit(0.0).alias("label"), test("c")))


def fit(docs: DataFrame) -> Model:
    """Learns from all texts of ``docs``."""
    work_root(docs.sparkSession)
    texts = docs.select("text").filter(F.contains("text", F.lit("@")) | F.col("text").rlike("[0-9]{2}"))
    rows = None
    for kind in KINDS:
        features = [f.alias(n) for f, n in zip(_features(F.col("text"), kind, F.col("c")), FEATURES)]
        found = _examples(texts, kind).select(F.lit(kind).alias("kind"), "label", "test", *features)
        rows = found if rows is None else rows.union(found)
    rows = rows.groupBy("kind", "label", "test", *FEATURES).agg(F.count("*").cast("double").alias("n"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).checkpoint()
    learn = rows.filter(~F.col("test"))
    if learn.select("label").distinct().count() < 2:
        return Model([], {})
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, weightCol="n").fit(learn)
    trees = [(float(w), _nodes(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)]
    model = Model(trees, {})
    margin = F.round(model.margin([F.col(n) for n in FEATURES]), 2)
    tested = rows.filter("test").groupBy("kind", margin.alias("m")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    for kind in KINDS:
        right = n = 0
        for r in tested.filter(F.col("kind") == kind).orderBy(F.desc("m")).collect():
            right, n = right + r["right"], n + r["n"]
            if right >= PRECISION * n:
                model.least[kind] = r["m"]
    return model


def _kind_spans(text: Column, kind: str, model: Model) -> Column:
    def named(found: Column, sure: bool) -> Column:
        return F.transform(found, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(sure).alias("certain")
        ))

    def with_chosen(sure: Column) -> Column:
        chosen = F.filter(
            _candidates(text, kind),
            lambda c: ~_overlaps(sure, c) & (F.round(model.margin(_features(text, kind, c)), 2) >= model.least[kind]),
        )
        return F.array_sort(F.concat(named(sure, True), named(chosen, False)))

    sure = certain(text, kind)
    return let(sure, with_chosen) if kind in model.least else named(sure, True)


def spans(text: Column, model: Model) -> Column:
    """All spans of a text: an array of ``kind``, ``start``, ``end`` and ``certain``, by kind and start."""
    return F.concat(*(_kind_spans(text, kind, model) for kind in KINDS))


def redacted(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; where kinds overlap, the first one's name stands."""
    order = lambda f: F.array_sort(F.transform(f, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(so_far: Column, s: Column) -> Column:
        kept = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        out = F.when(s["start"] >= so_far["at"], F.concat(so_far["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), out.otherwise(so_far["out"]).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))
    return let(found, lambda f: F.when(F.size(f) > 0, F.aggregate(order(f), start, replace, rest)).otherwise(text))
