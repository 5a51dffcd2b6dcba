"""Quality rules that people can read, learned as a decision list.

Every text is described by a few numbers, made by Spark's own functions.  The
list is learned by sequential covering.  A rule for bad texts grows by one
threshold at a time, each the one that sorts out the most, and is then cut back
to the conditions that also hold up on texts it has not seen.  The texts it
covers are taken away and the next rule is learned from the others.  Spark
counts texts by ranges of every number, so each step sees a small table only.
The rules become one conditional expression, which tests them in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crustline.llm.scratch import Scratch

SPACE = r"[\x20\x09-\x0D]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks")
RANGES = 32
MIN_WORDS, MAX_REPEATED = 50, 0.5


def _repeated_words(windows: Column) -> Column:
    """Words in three-word windows that occur twice or more, from the hashes of all windows in order."""
    placed = F.sort_array(F.transform(windows, lambda hash, i: F.struct(hash.alias("hash"), i.alias("i"))))
    pairs = F.size(windows) - 1
    equal = F.zip_with(F.slice(placed, 1, pairs), F.slice(placed, 2, pairs), lambda a, b: F.when(a.hash == b.hash, F.array(a.i, b.i)))
    starts = F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull())))
    words = F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(words)


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row's whole text, as longs.

    Words are separated by ASCII white space.  ``word_chars`` counts code
    points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines with a word that equal an earlier line, ``n_lines`` all lines with
    a word, ``n_capitals`` ASCII capitals and ``n_marks`` the characters ``!?``.
    Null and empty texts count 0 throughout.  Repeated rows stay repeated.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id",
        F.array_remove(F.split("text", f"{SPACE}+"), "").alias("words"),
        lines.alias("lines"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.regexp_count("text", F.lit("[!?]")).alias("n_marks"),
    )
    size = F.greatest(F.size("words") - 2, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, size), F.slice("words", 2, size), lambda a, b: F.xxhash64(a, b))
    rows = rows.select("*", F.zip_with(pairs, F.slice("words", 3, size), lambda a, b: F.xxhash64(a, b)).alias("windows"))
    counts = {
        "n_words": F.size("words"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    return rows.select("doc_id", *[counts.get(c, F.col(c)).cast("long").alias(c) for c in COUNTS])


def base_failed() -> Column:
    """Whether a text is too short, or repeats itself too much, for any rule to save it."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def measures() -> dict[str, Column]:
    """The numbers that rules may test, by name."""
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return {
        "words": F.col("n_words").cast("double"),
        "letters per word": F.col("word_chars") / words,
        "symbols per word": F.col("n_symbols") / words,
        "repeated lines": F.col("n_dup_lines") / lines,
        "repeated words": F.col("n_repeat_words") / words,
        "words per line": words / lines,
        "different words": F.col("n_distinct_words") / words,
        "capitals": F.col("n_capitals") / chars,
        "exclamations per word": F.col("n_marks") / words,
    }


@dataclass(frozen=True)
class Condition:
    """A measure above or not above a threshold."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that a text meets; null if it meets none."""
    column = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        column = F.when(_holds(rule), number).otherwise(column)
    return column


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Quantiles of every measure among good and among bad texts, without the largest value."""
    shares = [i / RANGES for i in range(RANGES)]
    quantiles = [F.percentile_approx(m, shares, 10_000).alias(name) for name, m in measures().items()]
    found = rows.groupBy("bad").agg(*quantiles).collect()
    return {name: sorted({v for r in found for v in r[name]}) for name in measures()}


def _candidates(rows: DataFrame, thresholds: dict[str, list[float]]) -> Iterator[tuple[Condition, int, int]]:
    """Every possible condition with the bad and good rows that it covers."""
    values = F.array(*measures().values())
    limits = F.array(*[F.array(*map(F.lit, thresholds[name])) for name in measures()])
    ranges = F.zip_with(values, limits, lambda value, of: F.size(F.filter(of, lambda limit: limit < value)))
    counts = rows.select("bad", F.posexplode(ranges).alias("measure", "range")).groupBy("measure", "range")
    found = {(r.measure, r.range): (r.bad, r.good) for r in counts.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()}
    for number, (name, of) in enumerate(thresholds.items()):
        cells = [found.get((number, i), (0, 0)) for i in range(len(of) + 1)]
        total, below = [sum(c) for c in zip(*cells)], [0, 0]
        for cell, threshold in zip(cells, of):
            below = [b + c for b, c in zip(below, cell)]
            yield Condition(name, False, threshold), *below
            yield Condition(name, True, threshold), total[0] - below[0], total[1] - below[1]


def _grown(rows: DataFrame, thresholds: dict[str, list[float]], longest: int) -> Rule:
    """Conditions added one by one, each with the highest information gain, until no good row is covered."""
    rule: Rule = ()
    while len(rule) < longest:
        candidates = list(_candidates(rows.where(_holds(rule)), thresholds))
        bad, good = (sum(x) for x in zip(*(c[1:] for c in candidates[:2])))  # both sides of one threshold
        if not bad or not good:
            break

        def gain(candidate: tuple[Condition, int, int]) -> float:
            _, b, g = candidate
            return b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0

        best = max(candidates, key=gain)
        if gain(best) <= 0:
            break
        rule += (best[0],)
    return rule


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The first conditions of a rule that tell bad from good best, with the rows they cover."""
    counts = []
    for n in range(1, len(rule) + 1):
        counts += [F.count_if(_holds(rule[:n]) & F.col("bad")), F.count_if(_holds(rule[:n]) & ~F.col("bad"))]
    found = rows.agg(*counts).first()
    options = [(rule[: i // 2 + 1], found[i], found[i + 1]) for i in range(0, len(found), 2)]
    return max(options, key=lambda o: ((o[1] - o[2]) / max(1, o[1] + o[2]), o[1]))


def learn_rules(labelled: DataFrame, most: int = 12, longest: int = 4, sample: int = 200_000) -> list[Rule]:
    """An ordered list of rules that bad texts meet.

    ``labelled`` has ``doc_id``, ``bad`` (boolean) and the columns of
    ``text_counts``.  About ``sample`` rows are used if there are more, chosen
    by a hash of ``doc_id``.  Two thirds of them grow rules, one third prunes
    them.  Learning ends when a rule covers as many good as bad texts of that
    third; without both kinds of texts there is no rule.
    """
    with Scratch(labelled.sparkSession, "rules") as scratch:
        known = labelled.where("bad IS NOT NULL")
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
        rows = known.where(place < int(min(1.0, sample / max(1, known.count())) * (1 << 32)))
        rows = scratch.store(rows.select("bad", *COUNTS, (F.pmod(F.xxhash64(F.lit("prune"), "doc_id"), F.lit(3)) == 0).alias("prunes")))
        thresholds, rules = _thresholds(rows), []
        while len(rules) < most and all(thresholds.values()):
            rule = _grown(rows.where("NOT prunes"), thresholds, longest)
            if not rule:
                break
            rule, bad, good = _pruned(rows.where("prunes"), rule)
            if bad <= good:
                break
            rules.append(rule)
            rows = rows.where(~_holds(rule))
        return rules


def judged(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``counts`` with ``base_failed``, ``rule`` (the first rule met, or null) and ``kept``."""
    rows = counts.withColumns({"base_failed": base_failed(), "rule": first_rule(rules)})
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
