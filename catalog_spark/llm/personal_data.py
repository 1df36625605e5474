r"""Personal data in texts: spans that rules confirm, and others that boosted trees select.

Rules find e-mail and IP addresses, card and phone numbers in their usual form. Wide patterns
also propose spans in looser forms: ``joe (at) mail (dot) example``, ``(743) 555-3824``,
``10[.]0[.]0[.]1``. Trees judge a proposal by its form and the words around it, and it counts if
its score passes the threshold of its kind.

Nobody has labelled such spans, so the trees learn from the confirmed ones, rewritten in a
looser form where they stand. Counterexamples are proposals that no rule confirms, and the digits of
confirmed spans written as dates, amounts and serial numbers. Scoring runs inside Spark's
expressions: the trees are turned into one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Share of counterexamples that may pass a threshold.
WRONG = 0.01
#: Characters on both sides of a span that the trees see.
CONTEXT = 30
#: Different examples for each task of the training, which shuffles once for every level of every tree.
EXAMPLES = 20_000

_LOCAL = "A-Za-z0-9._%+-"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Possessive repeats and looks behind keep the search linear in long runs; matches are those of the plain forms.
RULES = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT, _DOT = (rf"(?: ?[\[(<{{] ?(?:{w}) ?[\])>}}] ?| (?:{w}) )" for w in ("at|AT|@", r"dot|DOT|\."))
LOOSE = (rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+{_AT}[A-Za-z0-9-]++(?:(?:{_DOT}|\.)[A-Za-z0-9-]++)++"
         r"|[+(]?[0-9][0-9 ()\[\].+-]{6,}[0-9]")
#: Digits and how they look as a date, a version, an amount and a serial number.
ORDINARY = (("^(....)(..)(..).*", "$1-$2-$3"), ("^(.)(.)(..)(....).*", "$1.$2.$3.$4"), ("^(..)(...)(...).*", "$1.$2.$3"), ("^(.{8,12}).*", "$1"))
CUES = (r"(?i)mail|contact|correo|write", r"(?i)\bip\b|host|server|address|login", r"(?i)card|visa|credit|tarjeta|karte|carte",
        r"(?i)phone|tel|call|fax|mobil|anruf|appel|llam")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(values: Column, block: int = 256) -> Column:
    """Sums up to each element; blocks keep the copying small in very long arrays."""
    def add(total: Column, value: Column) -> Column:
        reached = total["sum"] + value
        return F.struct(reached.alias("sum"), F.concat(total["sums"], F.array(reached)).alias("sums"))

    def sums(array: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("sums"))
        return F.aggregate(array, start, add, lambda total: total["sums"])

    def joined(blocks: Column) -> Column:
        return let(sums(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda ends: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(b, lambda x: x + F.when(i > 0, F.get(ends, i - 1)).otherwise(0)))))

    return F.when(F.size(values) == 0, F.array().cast("array<long>")).otherwise(let(values, lambda v: let(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int")), lambda k: sums(F.slice(v, k * block + 1, F.lit(block)))), joined)))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: start, end (code points, exclusive), text, before, after."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("rest"))

    def placed(x: Column) -> Column:
        lengths = F.transform(x["found"], lambda m, i: (F.length(m) + F.length(F.get(x["rest"], i))).cast("long"))
        return let(running_totals(lengths), lambda ends: F.transform(x["found"], lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("text"),
            F.right(F.get(x["rest"], i), F.lit(CONTEXT)).alias("before"), F.left(F.get(x["rest"], i + 1), F.lit(CONTEXT)).alias("after"))))

    return let(found, placed)


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits(text)).between(13, 19) & F.call_function("luhn_check", digits(text))
    return F.length(digits(text)).between(9, 15) if kind == "phone" else F.lit(True)


def confirmed_spans(text: Column, kind: str) -> Column:
    """The matches of a kind's rule that pass its check; null texts have none."""
    needed = {"email": "@", "phone": "+"}.get(kind)
    worth = F.contains(text, F.lit(needed)) if needed else text.rlike("[0-9]")
    return F.filter(matches(F.when(worth, text).otherwise(""), RULES[kind]), lambda m: _confirmed(kind, m["text"]))


def _holds_confirmed(text: Column) -> Column:
    def holds(kind: str) -> Column:
        return F.exists(F.regexp_extract_all(text, F.lit(RULES[kind]), F.lit(0)), lambda m: _confirmed(kind, m))

    return reduce(Column.__or__, map(holds, KINDS))


def features(kind: Column, text: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the trees see of a span that is proposed as ``kind`` (its place in ``KINDS``)."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return {
        "kind": kind, "digits": count("[0-9]"), "groups": count("[0-9]+"), "letters": count("[A-Za-z]"), "dots": count(r"\."),
        "dashes": count("-"), "blanks": count(" "), "brackets": count(r"[\[({<]"), "plus": count(r"\+"),
        "longest_three": (~text.rlike("[0-9]{4}")), "small_parts": digits(text).rlike("^.") & ~text.rlike("25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[0-9]{4}"),
        "luhn": F.length(digits(text)).between(13, 19) & F.call_function("luhn_check", digits(text)),
        "at": text.rlike("(?i) at |[\\[({<] ?(?:at|@)"), "dot": text.rlike("(?i) dot |[\\[({<] ?(?:dot|\\.)"),
        "cue": F.get(F.array(*(before.rlike(c) for c in CUES)), kind), "price": before.rlike(r"[$€£#]\s*$") | after.rlike(r"^\s*[$€£%]"),
        "numbered": before.rlike(r"(?i)(?:version|order|isbn|ref|item|no\.?|nr\.?|id|=)\W*$"),
    }


def _with_features(span: Column, kind: Column) -> Column:
    found = features(kind, span["text"], span["before"], span["after"])
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), *(v.cast("double").alias(n) for n, v in found.items()))


def proposals(text: Column) -> Column:
    """Loosely written spans; for each an array of overlapping proposals.

    A span is proposed whole and without its first or last group, as every kind that it may be. Spans that hold
    a confirmed one and proposals that touch a word or an address are left out.
    """
    def forms(m: Column) -> Column:
        number = F.when(m["text"].rlike("[A-Za-z]"), "").otherwise(m["text"])
        first, last = F.regexp_extract(number, "^[^ ]+ +", 0), F.regexp_extract(number, " +[^ ]+$", 0)

        def form(head: Column, tail: Column) -> Column:
            inner = F.substr(m["text"], F.length(head) + 1, F.length(m["text"]) - F.length(head) - F.length(tail))
            return F.struct((m["start"] + F.length(head)).alias("start"), (m["end"] - F.length(tail)).alias("end"), inner.alias("text"),
                            F.concat(m["before"], head).alias("before"), F.concat(tail, m["after"]).alias("after"))
        nothing = F.lit("")
        return F.array_distinct(F.array(form(nothing, nothing), form(first, nothing), form(nothing, last)))

    def apart(m: Column) -> Column:
        return ~m["before"].rlike(r"[\p{L}0-9_@%]$") & ~m["after"].rlike(rf"^(?:[\p{{L}}0-9_@%]|[{_LOCAL}]*@)") & ~m["before"].rlike("@[A-Za-z0-9.-]*$")

    worth = text.rlike(r"[0-9][0-9 ()\[\].+-]{6,}[0-9]|(?i:[ \[({<](?:at|@)[ \])}>])")
    def proposed(m: Column) -> Column:
        kinds = F.when(m["text"].rlike("[A-Za-z]"), F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2), F.lit(3)))
        return F.transform(kinds, lambda kind: _with_features(m, kind))

    found = F.filter(matches(F.when(worth, text).otherwise(""), LOOSE), lambda m: ~_holds_confirmed(m["text"]))
    return F.transform(found, lambda m: F.flatten(F.transform(
        F.filter(forms(m), lambda form: (F.length(form["text"]) > 7) & apart(form)), proposed)))


class Judge(NamedTuple):
    """Boosted trees as text, and the least score that counts for each kind; no trees select nothing."""

    trees: str
    least: tuple[float, ...]

    def score(self, span: Column) -> Column:
        """Probability, 0 to 1, that a span with features is personal data of its kind."""
        names = list(features(F.lit(0), F.lit(""), F.lit(""), F.lit("")))
        lines = iter([x.strip() for x in self.trees.splitlines()])

        def branch() -> Column:
            line = next(lines)
            if line.startswith("Predict"):
                return F.lit(float(line.split(":")[1]))
            place, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            low = branch()
            next(lines)  # the matching Else
            return F.when(span[names[int(place)]] <= float(bound), low).otherwise(branch())

        margin = F.lit(0.0)
        for line in lines:
            weight = re.match(r"Tree \d+ \(weight (\S+)\)", line)
            if weight:
                margin = margin + float(weight[1]) * branch()
        return 1 / (1 + F.exp(-2 * margin))


def _loosened(kind: str, text: Column) -> Column:
    if kind == "phone":
        return F.regexp_replace(text, r"^\+[0-9]{1,3}[ .-]?", "")
    if kind == "email":
        return F.replace(F.replace(text, F.lit("@"), F.lit(" at ")), F.lit("."), F.lit(" dot "))
    return F.replace(text, F.lit("."), F.lit("[.]")) if kind == "ip" else F.regexp_replace(digits(text), "([0-9]{4})(?=[0-9])", "$1.")


def _examples(text: Column) -> Column:
    """Labelled spans of a text: its proposals, and its confirmed spans rewritten."""
    def rewritten(place: int) -> Column:
        kinds = F.array(*map(F.lit, [0] if place == 0 else [1, 2, 3]))

        def examples(m: Column) -> Column:
            loose = m.withField("text", _loosened(KINDS[place], m["text"]))
            other = [m.withField("text", F.regexp_replace(digits(m["text"]), *form)) for form in ORDINARY if place]
            return F.flatten(F.transform(F.array(loose, *other), lambda span, i: F.transform(kinds, lambda kind: F.struct(
                _with_features(span, kind).alias("span"), ((kind == place) & (i == 0)).cast("double").alias("label")))))

        return F.flatten(F.transform(confirmed_spans(text, KINDS[place]), examples))

    plain = F.transform(F.flatten(proposals(text)), lambda span: F.struct(span.alias("span"), F.lit(0.0).alias("label")))
    return F.concat(plain, *map(rewritten, range(len(KINDS))))


def fit(docs: DataFrame, text: str = "text", trees: int = 20) -> Judge:
    """Fit on all texts. Without examples of both sorts in both halves of the texts nothing is selected.

    Spans that look the same to the trees count as one example with a weight. Thresholds come from all
    counterexamples, each scored by trees that learned from the other half of the texts.
    """
    names = list(features(F.lit(0), F.lit(""), F.lit(""), F.lit("")))
    half = F.pmod(F.xxhash64(text), F.lit(2)).alias("half")
    rows = materialize(docs.select(half, F.explode(_examples(F.col(text))).alias("x")).groupBy(
        "half", "x.label", *(F.col("x.span")[name].alias(name) for name in names)).agg(F.count("*").alias("n")))
    if rows.select("half", "label").distinct().count() < 4:
        return Judge("", (1.0,) * len(KINDS))
    tasks = 1 + rows.count() // EXAMPLES

    def learned(examples: DataFrame) -> Judge:
        weighted = VectorAssembler(inputCols=names, outputCol="features").transform(examples.groupBy("label", *names).agg(
            F.sum("n").cast("double").alias("weight")).coalesce(tasks))
        model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=7, weightCol="weight").fit(
            weighted.select("features", "label", "weight"))
        return Judge(model.toDebugString, ())

    scored = [rows.where((F.col("half") == i) & (F.col("label") == 0)).select(
        "kind", "n", learned(rows.where(F.col("half") != i)).score(F.struct(*names)).alias("score")) for i in (0, 1)]
    wrong = scored[0].unionByName(scored[1]).groupBy("kind").agg(F.percentile("score", 1 - WRONG, F.col("n")).alias("least")).collect()
    least = {int(r["kind"]): r["least"] for r in wrong}
    return Judge(learned(rows).trees, tuple(max(0.5, least.get(i, 0.5)) for i in range(len(KINDS))))


def find_spans(docs: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """Add ``confirmed`` and ``selected``: arrays of (kind, start, end) in order; kind is a place in ``KINDS``.

    Places count code points; ends are exclusive. Null and empty texts have no spans. Confirmed spans of different kinds
    may overlap; selected ones overlap no other span. Columns that already have these names are replaced.
    """
    def confirmed(place: int) -> Column:
        return F.transform(confirmed_spans(F.col(text), KINDS[place]), lambda m: F.struct(
            F.lit(place).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    def best(group: Column) -> Column:
        scored = F.transform(group, lambda s: F.struct(
            judge.score(s).alias("score"), (s["start"] - s["end"]).alias("short"), s["kind"].cast("int").alias("kind"),
            s["start"].alias("start"), s["end"].alias("end")))
        return F.array_max(F.filter(scored, lambda s: s["score"] > F.get(F.array(*map(F.lit, judge.least)), s["kind"])))

    chosen = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    if judge.trees:
        chosen = F.array_sort(F.transform(F.array_compact(F.transform(proposals(F.col(text)), best)), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return docs.withColumns({"confirmed": F.concat(*map(confirmed, range(len(KINDS)))), "selected": chosen})


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_spans(spark, folder: str) -> DataFrame:
    """Personal data in all documents, with how many spans of each kind the rules confirm."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = find_spans(docs, fit(docs)).drop("text")
    kinds = F.transform("confirmed", lambda s: s["kind"])
    counts = (F.size(F.array_remove(kinds, i)) for i in range(len(KINDS)))
    counts = ((F.size("confirmed") - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, KINDS))
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("confirmed")), 256).alias("base_sha256"),
                        spans_text(F.array_sort(F.concat("confirmed", "selected"))).alias("spans"),
                        F.size("selected").cast("long").alias("n_selected"))
