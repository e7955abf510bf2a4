"""Find and redact personal data, with Spark's own functions only.

Strict patterns with checks (e-mail addresses, IP addresses, payment cards, phone
numbers) are always kept. High-recall generators propose more, overlapping spans:
long numbers, spelled-out addresses, random-looking keys. Gradient-boosted trees score
those by their format and context. The trees learn from a bounded sample of the texts,
where the strict patterns and key words next to a span say which are personal. Each
generator's threshold is the lowest that is precise enough over the spans of all texts, so
kinds too rare for the sample are judged too. The trees become one SQL expression, so
scoring needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.session import checkpoint_root, table_path

# Java patterns; possessive quantifiers where nothing that follows could match less.
# An address starts where its run of characters does, or right after another match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")

SPELLED = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,40}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{2,40}+"
NUMBER = r"(?<![A-Za-z0-9.])\(?[0-9](?:[ ().-]{0,2}[0-9]){7,18}(?![0-9])"
KEY = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"
KEY_WORDS = r"(?i)(?:token|secret|key|password|passwd|pwd)[^A-Za-z0-9]{0,5}$"
GENERATORS = ("spelled", "number", "key")
FAR = (1 << 31) - 1  # beyond any place in a text

SPAN = "array<struct<kind:string,start:int,end:int,value:string,front:string,after:string>>"
CONTEXT = 24  # characters in front of a span, back to the last match of its pattern at most
BLOCK = 128  # spans that are worked on together in long texts
SAMPLE_TEXTS = 20_000  # texts, at most about twice as many, that the trees learn from
PRECISION = 0.95
FEW_SPANS = 20  # with fewer, a generator without a precise threshold gets FALLBACK
FALLBACK = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array combined with all before it, from 0, as in running sums.

    A step of an aggregation copies the array that it has made so far, so long arrays go
    block by block, and what comes before each block is combined in the same way.
    """

    def steps(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), lambda made, x: F.concat(made, F.array(combine(F.element_at(made, -1), x))))

    def joined(blocks: Column) -> Column:
        totals = steps(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return held(totals, lambda before: F.flatten(F.transform(blocks, lambda block, b: F.transform(F.slice(block, 2, BLOCK), lambda x: combine(before[b], x)))))

    return held(values, lambda numbers: held(F.transform(block_starts(numbers), lambda at: steps(F.slice(numbers, at + 1, BLOCK))), joined))


def block_starts(values: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK))


def add(a: Column, b: Column) -> Column:
    return a + b


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def located(text: Column, kind: str, pattern: str, check: Callable[[Column], Column], when: Column) -> Column:
    """Places of a pattern's matches that pass the check, in code points from 0.

    The text between the matches gives their places and what stands next to them.
    ``when`` is a cheap test that every text with a match passes.
    """

    def spans(gaps: Column, values: Column, ends: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            front = F.right(F.concat(F.coalesce(F.get(values, i - 1), F.lit("")), gaps[i]), F.lit(CONTEXT))
            start = ends[i] - F.length(value)
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), ends[i].alias("end"), value.alias("value"), front.alias("front"), F.left(gaps[i + 1], F.lit(1)).alias("after"))

        return F.filter(F.transform(values, span), lambda s: check(s["value"]))

    def placed(gaps: Column, values: Column) -> Column:
        sizes = F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        return held(running(sizes, add), lambda ends: spans(gaps, values, ends))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = held(matches, lambda values: F.when(F.size(values) > 0, held(F.split(text, pattern, -1), lambda gaps: placed(gaps, values))))
    none = F.array().cast(SPAN)
    return F.when(when, F.coalesce(found, none)).otherwise(none)


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns by kind, then place."""
    digit, always = text.rlike("[0-9]"), lambda value: value.isNotNull()
    card = lambda v: F.length(digits(v)).between(13, 19) & F.call_function("luhn_check", digits(v))
    return F.concat(
        located(text, "email", EMAIL, always, text.contains("@")),
        located(text, "ip", IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), text.rlike(r"[0-9]\.[0-9]")),
        located(text, "card", CARD, card, digit),
        located(text, "phone", PHONE, lambda v: F.length(digits(v)).between(9, 15), text.rlike(r"\+[0-9]")),
    )


def proposed_spans(text: Column) -> Column:
    """Spans of the generators; they may overlap each other and the strict ones."""
    always = lambda value: value.isNotNull()
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")
    return F.concat(
        located(text, "spelled", SPELLED, always, text.rlike(r"(?:at|AT)[\])]")),
        located(text, "number", NUMBER, always, text.rlike("[0-9][ ().0-9-]{6}")),
        located(text, "key", KEY, mixed, text.rlike("[0-9][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{9}[0-9]")),
    )


def features(span: Column) -> list[Column]:
    """Format and context of a proposed span, as numbers."""
    value, front, after = span["value"], span["front"], span["after"]
    size = F.length(value)
    share = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]", "")) / size
    made = [size, share("0-9"), share("A-Fa-f0-9"), share("A-Z"), share(" ()."), share("-")]
    made += [front.rlike(p) for p in (KEY_WORDS, r"\+$", r"[\"'=:]$", r"(?i)(?:tel|phone|call|fax|card|mail)[^0-9]{0,9}$")]
    made += [after.rlike("[\"']"), F.lit(0) + sum(F.when(span["kind"] == kind, k).otherwise(0) for k, kind in enumerate(GENERATORS))]
    return [F.coalesce(column.cast("double"), F.lit(0.0)) for column in made]


def tree_expression(lines: list[str], values: list[Column]) -> Column:
    """A regression tree's printed rules as one expression; takes its lines off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = tree_expression(lines, values)
    lines.pop(0)  # the Else of this rule
    return F.when(values[int(feature)] <= float(limit), low).otherwise(tree_expression(lines, values))


class SpanModel:
    """Boosted trees over the features of a span, and a threshold for each generator."""

    def __init__(self, trees: list[str] = (), weights: list[float] = (), thresholds: dict[str, float] | None = None):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds or {}

    def score(self, values: list[Column]) -> Column:
        margin = sum((w * tree_expression(t.splitlines()[1:], values) for t, w in zip(self.trees, self.weights, strict=True)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, span: Column) -> Column:
        limit = F.lit(2.0)
        for kind, threshold in self.thresholds.items():
            limit = F.when(span["kind"] == kind, threshold).otherwise(limit)
        return self.score(features(span)) >= limit


def beside_strict(spans: Column, strict: Column) -> Column:
    """Structs of each proposed ``span`` and whether it is ``known``: overlaps a strict one.

    In order of their starts, a span overlaps an earlier one if any of those ends after its
    start, and a later one if the next starts before its end.
    """
    row = lambda s, own: F.struct(s["start"].alias("start"), F.when(own, 0).otherwise(s["end"]).alias("end"), F.when(own, 0).otherwise(FAR - s["start"]).alias("back"), F.when(own, s).alias("span"))
    rows = F.array_sort(F.concat(F.transform(strict, lambda s: row(s, F.lit(False))), F.transform(spans, lambda s: row(s, F.lit(True)))))

    def compared(rows: Column, ends: Column, starts: Column) -> Column:
        known = lambda r, i: (ends[i] > r["start"]) | (FAR - starts[F.size(rows) - 1 - i] < r["span"]["end"])
        return F.filter(F.transform(rows, lambda r, i: F.struct(r["span"].alias("span"), known(r, i).alias("known"))), lambda r: r["span"].isNotNull())

    ends = lambda rows: running(F.transform(rows, lambda r: r["end"]), F.greatest)
    starts = lambda rows: running(F.reverse(F.transform(rows, lambda r: r["back"])), F.greatest)
    marked = held(rows, lambda rows: held(ends(rows), lambda e: held(starts(rows), lambda s: compared(rows, e, s))))
    apart = F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(False).alias("known")))
    return F.when((F.size(spans) > 0) & (F.size(strict) > 0), marked).otherwise(apart)


def labelled_spans(texts: DataFrame) -> DataFrame:
    """``kind``, ``label`` (1 if known to be personal) and features of every proposed span."""
    found = texts.select(strict_spans(F.col("text")).alias("strict"), proposed_spans(F.col("text")).alias("proposed"))
    rows = found.select(F.explode(beside_strict(F.col("proposed"), F.col("strict"))).alias("row")).select("row.span", "row.known")
    span = F.col("span")
    known = (span["kind"] == "spelled") | F.col("known") | ((span["kind"] == "key") & span["front"].rlike(KEY_WORDS))
    return rows.select(span["kind"].alias("kind"), known.cast("double").alias("label"), *[value.alias(f"f{k}") for k, value in enumerate(features(span))])


def precise_thresholds(model: SpanModel, spans: DataFrame) -> dict[str, float]:
    """For each generator, the lowest tenth from which its spans are precise enough."""
    values = [F.col(c) for c in spans.columns if c not in ("kind", "label")]
    tenths = spans.groupBy("kind", F.floor(model.score(values) * 10).alias("tenth")).agg(F.count("*").alias("n"), F.sum("label").alias("personal")).collect()
    thresholds = {}
    for kind in GENERATORS:
        own = [r for r in tenths if r.kind == kind]
        if sum(r.n for r in own) < FEW_SPANS:
            thresholds[kind] = FALLBACK
        for tenth in range(10):
            above = [r for r in own if r.tenth >= tenth]
            if above and sum(r.personal for r in above) >= PRECISION * sum(r.n for r in above):
                thresholds[kind] = tenth / 10
                break
    return thresholds


def learn_spans(documents: DataFrame) -> SpanModel:
    """Fit the trees on about ``SAMPLE_TEXTS`` texts spread evenly by hash, and the thresholds on all."""
    checkpoint_root(documents.sparkSession)
    every = max(1, documents.count() // SAMPLE_TEXTS)
    rows = labelled_spans(documents.where(F.pmod(F.xxhash64("doc_id", F.lit("spans")), F.lit(every)) == 0)).checkpoint()
    model = SpanModel()
    if not rows.isEmpty():
        columns = [c for c in rows.columns if c not in ("kind", "label")]
        fitted = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=3).fit(VectorAssembler(inputCols=columns, outputCol="features").transform(rows))
        model = SpanModel([tree.toDebugString for tree in fitted.trees], list(fitted.treeWeights))
    model.thresholds = precise_thresholds(model, rows if every == 1 else labelled_spans(documents))
    return model


def with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    """``df`` with ``strict`` (spans of the strict patterns) and ``spans`` (those and the
    selected others, by kind and place). Null and empty texts have none; columns of these
    names are replaced."""
    text = F.coalesce("text", F.lit(""))
    df = df.withColumn("strict", strict_spans(text))
    more = held(proposed_spans(text), lambda spans: F.filter(beside_strict(spans, F.col("strict")), lambda r: ~r["known"] & model.selects(r["span"])))
    by_kind = held(more, lambda rows: F.concat(*[F.filter(F.transform(rows, lambda r: r["span"]), of_kind(kind)) for kind in GENERATORS]))
    return df.withColumn("spans", F.concat("strict", by_kind))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets.

    Spans that overlap are replaced together, by the kind of the first.
    """

    def pieces(ordered: Column, ends: Column) -> Column:
        """What is left in front of each span, with its kind; long texts are cut in stretches."""

        def stretch(at: Column) -> Column:
            first = F.coalesce(F.get(ends, at - 1), F.lit(0))
            last = ends[F.least(at + BLOCK, F.size(ends)) - 1]
            return held(F.substring(text, first + 1, last - first), lambda part: F.transform(F.slice(ordered, at + 1, BLOCK), lambda s, i: piece(part, first, s, F.coalesce(F.get(ends, at + i - 1), F.lit(0)))))

        return F.flatten(F.transform(block_starts(ordered), stretch))

    def piece(part: Column, first: Column, s: Column, done: Column) -> Column:
        kept = F.substring(part, done - first + 1, s["start"] - done)
        return F.when(s["start"] >= done, F.concat(kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

    def whole(ordered: Column, ends: Column) -> Column:
        return F.concat(F.array_join(pieces(ordered, ends), ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    ends = lambda ordered: running(F.transform(ordered, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, held(ordered, lambda o: held(ends(o), lambda e: whole(o, e)))).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, and how many of each strict kind."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = with_spans(documents, learn_spans(documents))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size("strict") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
