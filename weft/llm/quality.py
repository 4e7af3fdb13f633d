"""Quality rules: text statistics and a decision list learned from labelled documents.

Sequential covering learns one rule at a time.  A rule starts empty and grows by the
threshold that best separates poor documents from good ones in what is left; conditions
that do not help on rows kept aside are pruned again.  What the rule covers is set aside
and the next rule is learned from the rest.  The result is an ordered list of readable
threshold conjunctions, applied as one Spark conditional expression.

Every step is a DataFrame aggregation over all labelled rows, and only counts by
threshold reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.stored import stored

BLANK = r"[ \t-\r]+"


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text; a null text counts as empty.

    ``n_words``; ``word_chars`` in words; ``n_symbols`` of ``#*$%&|<>``; ``n_dup_lines``
    (lines with a word that equal an earlier line); ``n_repeat_words`` (words inside a
    three-word window that occurs at least twice); ``n_lines`` with a word; ``n_capitals``
    and ``n_exclaims``.  Windows are compared by 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.filter(F.split(text, BLANK), lambda w: w != "").alias("w"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclaims"),
    )
    windows = F.when(
        F.size("w") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("w") - 3),
            lambda i: F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("at")),
        ),
    )
    rows = rows.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
        "n_exclaims",
        F.sort_array(F.coalesce(windows, F.expr("array()"))).alias("s"),
    )
    repeated = F.filter(
        "s", lambda x, i: (F.get("s", i - 1)["h"] == x["h"]) | (F.get("s", i + 1)["h"] == x["h"])
    )
    repeated = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")),
    )
    return rows.withColumn("n_repeat_words", covered["n"]).drop("s")


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")


def rule_features() -> dict[str, Column]:
    """What rules may set thresholds on, from the columns of :func:`text_statistics`."""
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": _share("word_chars", "n_words"),
        "symbols_per_word": _share("n_symbols", "n_words"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "capitals_per_char": _share("n_capitals", "word_chars"),
        "exclaims_per_word": _share("n_exclaims", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = rule_features()[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule])


def decision_list(rules: list[Rule]) -> Column:
    """The number of the first rule that a row matches, from 1; null if none does."""
    first = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(matches(rule), F.lit(number)).otherwise(first)
    return first


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the threshold with the largest information gain until only poor rows match."""
    names, rule = list(thresholds), ()
    while len(rule) < max_conditions:
        left = rows.where(matches(rule)) if rule else rows
        # Counts of poor and good rows by feature and number of thresholds passed.
        found = left.select("poor", F.posexplode("bins")).groupBy("pos", "col").agg(
            F.count_if("poor").alias("p"), F.count_if(~F.col("poor")).alias("n")
        )
        counts = {(r["pos"], r["col"]): (r["p"], r["n"]) for r in found.collect()}
        all_p, all_n = (sum(c[k] for (pos, _), c in counts.items() if pos == 0) for k in (0, 1))
        if not all_p or not all_n:
            break
        best, gain = None, 1e-9
        for pos, name in enumerate(names):
            p = n = 0
            for bin_no in range(len(thresholds[name]), 0, -1):
                p, n = p + counts.get((pos, bin_no), (0, 0))[0], n + counts.get((pos, bin_no), (0, 0))[1]
                for at_least, a, b in ((True, p, n), (False, all_p - p, all_n - n)):
                    if a and (g := a * (log2(a / (a + b)) - log2(all_p / (all_p + all_n)))) > gain:
                        best, gain = Condition(name, at_least, thresholds[name][bin_no - 1]), g
        if best is None:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The beginning of ``rule`` that is worth most on rows it wasn't grown on, the share
    of poor rows among those it matches, and their number."""
    starts = [rule[: i + 1] for i in range(len(rule))]
    sums = [F.count_if(matches(s) & (F.col("poor") == poor)) for s in starts for poor in (True, False)]
    counts = list(rows.agg(*sums).first())
    scored = [((p - n) / (p + n) if p + n else -1.0, -i, p, n) for i, (p, n) in enumerate(zip(counts[::2], counts[1::2]))]
    _, i, p, n = max(scored)
    return starts[-i], p / (p + n) if p + n else 0.0, p + n


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_rules: int = 10,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> list[Rule]:
    """Learn which thresholds mark documents labelled 0 (poor) rather than 1.

    Two thirds of the labelled rows grow rules and one third prunes them, by a hash of
    the id.  Learning ends when a rule's precision on the pruning rows falls below
    ``min_precision``.  Rows with a null label are left out; labels of one kind only, or
    none, give no rules.
    """
    labels = labels.select(F.col(id_col).alias("doc_id"), (F.col(label_col) == 0).alias("poor"))
    rows = statistics.join(labels.where("doc_id is not null and poor is not null"), "doc_id")
    features = rule_features()
    quantiles = [i / 32 for i in range(33)]
    kinds = rows.groupBy("poor").agg(*[F.percentile_approx(c, quantiles, 1000).alias(f) for f, c in features.items()])
    kinds = kinds.collect()
    if len(kinds) < 2:
        return []
    # Thresholds lie midway between quantiles of both kinds, so also between the kinds.
    points = {name: sorted({v for kind in kinds for v in kind[name]}) for name in features}
    thresholds = {name: [(a + b) / 2 for a, b in zip(p, p[1:])] for name, p in points.items()}
    passed = [
        F.size(F.filter(F.array(*map(F.lit, thresholds[name])).cast("array<double>"), lambda t: column >= t))
        for name, column in features.items()
    ]
    rows = stored(rows.select("*", F.array(*passed).alias("bins")), "labelled-statistics")
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(decision_list(rules).isNull())
        rule = _grow(left.where(~aside), thresholds, max_conditions)
        if not rule:
            break
        rule, precision, covered = _prune(left.where(aside), rule)
        if not covered or precision < min_precision:
            break
        rules.append(rule)
    return rules


def base_failed() -> Column:
    """Too short, or over half the words repeated: out before any learned rule."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, list[Rule]]:
    """Keep or reject every document by fixed limits and learned rules.

    Returns the statistics of :func:`text_statistics` with ``base_failed``, ``rule`` (the
    number of the first learned rule that matches, if any) and ``kept``, and the rules.
    Null and empty texts fail the fixed limits; rows with repeated or null ids are judged
    each on its own text; no documents give no rows.  Other columns are not read.
    """
    statistics = stored(text_statistics(docs, id_col, text_col), "text-statistics")
    statistics = statistics.withColumn("base_failed", base_failed())
    rules = learn_rules(statistics.where(~F.col("base_failed")), labels)
    judged = statistics.withColumn("rule", decision_list(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()), rules
