"""Quality rules: learned decision lists over text statistics.

Fixed base rules reject very short and very repetitive texts. The remaining
texts are judged by a decision list that sequential covering learns from
labelled texts: each rule is grown condition by condition (``statistic >
threshold`` or ``<=``) by information gain, pruned on rows held back, and put
in the list if what it rejects there is nearly all bad; the rows it covers are
then set aside and the next rule is grown. The list becomes one ordered
``CASE`` expression, so applying it is a plain projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import bind, words_of
from ledgerloom.session import work_folder
from ledgerloom.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: What rules may test. All are shares or means, so they do not depend on the text's length.
STATISTICS = (
    "mean_word_chars", "symbols_per_word", "dup_line_share", "repeat_word_share",
    "distinct_word_share", "upper_share",
)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """Reject a text for which all conditions hold."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        out = F.lit(True)
        for condition in self.conditions:
            out = out & condition.column()
        return out

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        repeated = bind(placed, lambda all_: F.filter(
            all_, lambda x, i: (F.get(all_, i - 1)["key"] == x["key"]).eqNullSafe(True)
            | (F.get(all_, i + 1)["key"] == x["key"]).eqNullSafe(True)))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        count = F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda state, at: F.struct(
                (at + 3).alias("end"),
                (state["n"] + at + 3 - F.greatest(at, state["end"])).alias("n")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(count["n"])

    return bind(windows, covered)


def _removed(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics of each text: ``key``, ``text_hash``, counts, the base verdict and :data:`STATISTICS`.

    One row per input row, repeated rows included. A null or empty text has no
    words, zero counts and zero shares. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        F.col(key), F.xxhash64(text).alias("text_hash"), bind(words_of(body), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).alias("n_distinct"))).alias("_w"),
        bind(lines, lambda kept: F.struct(
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            F.size(kept).alias("n_lines"))).alias("_l"),
        _removed(body, r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        _removed(body, r"[A-Z]").alias("_upper"))
    n, chars = F.col("_w.n_words"), F.col("_w.word_chars")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    return measured.select(
        key, "text_hash", n.alias("n_words"), chars.alias("word_chars"), "n_symbols",
        F.col("_l.n_dup_lines").alias("n_dup_lines"), F.col("_w.n_repeat_words").alias("n_repeat_words"),
        ((n < MIN_WORDS) | (100 * F.col("_w.n_repeat_words") > MAX_REPEATED_PERCENT * n)).alias("base_failed"),
        share(chars, n).alias("mean_word_chars"), share(F.col("n_symbols"), n).alias("symbols_per_word"),
        share(F.col("_l.n_dup_lines"), F.col("_l.n_lines")).alias("dup_line_share"),
        share(F.col("_w.n_repeat_words"), n).alias("repeat_word_share"),
        share(F.col("_w.n_distinct"), n).alias("distinct_word_share"),
        share(F.col("_upper"), chars).alias("upper_share"))


def learn_rules(labelled: DataFrame, key: str = "doc_id", label: str = "quality", *,
                bins: int = 32, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9, min_covered: int = 5) -> list[Rule]:
    """Learn an ordered list of rejecting rules from labelled statistics.

    ``labelled`` has :data:`STATISTICS` and ``label`` (0 bad, otherwise good);
    rows without a label are left out. Each step counts bad and good rows per
    statistic and bin in one aggregation; only those counts reach the driver.
    A third of the keys is held back for pruning. ``min_precision`` and
    ``min_covered`` apply to the rows held back. Without bad rows the list is empty.
    """
    known = labelled.where(F.col(label).isNotNull())
    steps = [i / bins for i in range(1, bins)]
    bad, held = F.col(label) == 0, F.pmod(F.xxhash64(key), F.lit(3)) == 0
    # Rare bad rows hardly show in the quantiles of all rows, so they have their own as well.
    edges = known.agg(*[F.percentile_approx(value, steps, 10_000).alias(f"{group}_{name}") for name in STATISTICS
                        for group, value in (("all", F.col(name)), ("bad", F.when(bad, F.col(name))))]).first()
    cuts = {name: _between([*(edges[f"all_{name}"] or []), *(edges[f"bad_{name}"] or [])]) for name in STATISTICS}
    tested = [name for name in STATISTICS if cuts[name]]
    if not tested:
        return []
    marked = F.array(*[F.struct(F.lit(i).alias("statistic"), _bin(name, cuts[name]).alias("bin"))
                       for i, name in enumerate(tested)])
    rules: list[Rule] = []
    rest = known
    while len(rules) < max_rules:
        grown: list[tuple[Condition, float]] = []
        covered = rest
        while len(grown) < max_conditions:
            counts = covered.select(F.explode(marked).alias("m"), bad.alias("bad"), held.alias("held")) \
                .groupBy("m.statistic", "m.bin").agg(*[
                    F.count_if(group).alias(name) for name, group in (
                        ("bad", F.col("bad") & ~F.col("held")), ("good", ~F.col("bad") & ~F.col("held")),
                        ("held_bad", F.col("bad") & F.col("held")), ("held_good", ~F.col("bad") & F.col("held")))
                ]).collect()
            best = _best_condition(counts, tested, cuts)
            if best is None:
                break
            condition, held_bad, held_good = best
            precise = held_bad / (held_bad + held_good) if held_bad >= min_covered else 0.0
            grown.append((condition, precise))
            covered = covered.where(condition.column())
            if not held_good:
                break
        if not grown:
            break
        most = max(precision for _, precision in grown)
        if most < min_precision:
            break
        length = next(i for i, (_, precision) in enumerate(grown, 1) if precision == most)
        rules.append(Rule(tuple(condition for condition, _ in grown[:length])))
        rest = rest.where(~rules[-1].column())
    return rules


def _between(values: list[float]) -> list[float]:
    """Cuts halfway between neighbouring values, so that rows near a value fall on its side."""
    distinct = sorted(set(values))
    return [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]


def _bin(statistic: str, cuts: list[float]) -> Column:
    """How many cuts lie below the statistic."""
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col(statistic)))


def _best_condition(counts: list, tested: list[str], cuts: dict[str, list[float]]):
    """The condition with the highest information gain, and what it covers of the rows held back."""
    names = ("bad", "good", "held_bad", "held_good")
    first = [row for row in counts if row["statistic"] == 0]
    total = [sum(row[name] for row in first) for name in names]
    if not total[0] or not total[1]:
        return None
    base, best, gain = math.log2(total[0] / (total[0] + total[1])), None, 1e-9
    for i, statistic in enumerate(tested):
        by_bin = {row["bin"]: [row[name] for name in names] for row in counts if row["statistic"] == i}
        below = [0, 0, 0, 0]
        for k, cut in enumerate(cuts[statistic]):
            below = [a + b for a, b in zip(below, by_bin.get(k, (0, 0, 0, 0)), strict=True)]
            for above in (False, True):
                side = [t - b for t, b in zip(total, below, strict=True)] if above else below
                if side[0]:
                    own = side[0] * (math.log2(side[0] / (side[0] + side[1])) - base)
                    if own > gain:
                        best, gain = (Condition(statistic, above, cut), side[2], side[3]), own
    return best


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that rejects a row, null if none does."""
    out = None
    for rule in rules:
        out = F.when(rule.column(), F.lit(str(rule))) if out is None else out.when(rule.column(), F.lit(str(rule)))
    return F.lit(None).cast("string") if out is None else out


def judge(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict per document: ``kept``, and the ``rule`` that rejected it.

    ``labels`` has ``doc_id`` and ``quality``; documents without one are judged
    all the same. The rules are learned from the labelled documents that pass
    the base rules. If a document has several labels, the lowest counts.
    """
    folder = work_folder(spark, "text-statistics")
    with_statistics(docs).write.parquet(folder)
    measured = spark.read.parquet(folder)
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = work_folder(spark, "labelled-statistics")
    measured.where("not base_failed").join(quality, "doc_id") \
        .select("doc_id", "quality", *STATISTICS).write.parquet(labelled)
    rule = first_rule(learn_rules(spark.read.parquet(labelled)))
    return measured.withColumn("rule", F.when(F.col("base_failed"), F.lit("base")).otherwise(rule)) \
        .withColumn("kept", F.col("rule").isNull())


def quality_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its base counts, base verdict and final verdict."""
    judged = judge(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    Documents are matched to verdicts by ``doc_id`` and text, so a rejected text
    takes no other with it that has the same id or, like it, none.
    """
    judged = judge(spark, docs, read_table(spark, folder, "labels"))
    rejected = judged.where(~F.col("kept")).select("doc_id", "text_hash").distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"])
                     & (F.xxhash64(docs["text"]) == rejected["text_hash"]), "left_anti")
