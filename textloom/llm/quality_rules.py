"""Quality rules learned as a decision list over text statistics.

``with_statistics`` measures each text with column expressions alone.
``learn_rules`` grows conjunctions of thresholds by sequential covering: each
rule is grown on one part of the labelled rows, pruned on the other, and the
rows that it covers are left out before the next rule is grown.  The rules
become one conditional expression, applied in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.words import SPACES, split_words, without
from textloom.session import settle

WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the rules may test: shares and means, so that a threshold fits texts of any length.
FEATURES = {
    "n_words": lambda: F.col("n_words").cast("double"),
    "mean_word_chars": lambda: _ratio("word_chars", "n_words"),
    "symbols_per_word": lambda: _ratio("n_symbols", "n_words"),
    "repeat_share": lambda: _ratio("n_repeat_words", "n_words"),
    "dup_lines_per_word": lambda: _ratio("n_dup_lines", "n_words"),
    "distinct_share": lambda: _ratio("_n_distinct", "n_words"),
    "marks_per_word": lambda: _ratio("_n_marks", "n_words"),
}


def _ratio(a: str, b: str) -> Column:
    return F.col(a) / F.greatest(F.col(b), F.lit(1))


def _count_of(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(without(text, chars))).cast("bigint")


def join_hashes(left: str, right: str, step: int) -> Column:
    """Hash each element of ``left`` with the one ``step`` places on in ``right``."""
    return F.zip_with(left, F.slice(right, step + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))


def _copies(hashes: str) -> Column:
    return F.size(hashes) - F.size(F.array_distinct(hashes))


def with_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``COUNTS`` and the ratios in ``FEATURES`` of each text.

    Null texts count as empty.  Input columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = df.withColumns({"_words": split_words(F.col(text_col)), "_lines": F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")})
    df = df.withColumns({"_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
    # Hashes of two, four and at last five words.  A repeated window of five
    # repeats four of two and two of four, so most texts stop early.
    df = df.withColumns({"_twos": join_hashes("_hashes", "_hashes", 1)})
    df = df.withColumns({"_fours": F.when(_copies("_twos") >= 4, join_hashes("_twos", "_twos", 2))})
    df = df.withColumns({"_windows": F.when((_copies("_fours") >= 2) & (F.size("_hashes") >= WINDOW), F.slice(
        join_hashes("_fours", "_hashes", 4), F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))))})
    df = df.withColumns({"_sorted": F.when(_copies("_windows") > 0, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    df = df.withColumns({"_repeats": F.sort_array(F.transform(F.filter(
        "_sorted", lambda x, k: x["h"].eqNullSafe(F.get("_sorted", k - 1)["h"])
        | x["h"].eqNullSafe(F.get("_sorted", k + 1)["h"]),
    ), lambda x: x["i"]))})
    covered = F.aggregate(F.transform("_repeats", lambda p, k: F.least(
        p - F.coalesce(F.get("_repeats", k - 1), F.lit(-WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, x: a + x)
    df = df.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(without(text, SPACES)).cast("bigint"),
        "n_symbols": _count_of(text, "#*$%&|<>"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("bigint"),
        "_n_distinct": F.size(F.array_distinct("_hashes")),
        "_n_marks": _count_of(text, "!?"),
    })
    df = df.withColumns({k: f() for k, f in FEATURES.items() if k != "n_words"})
    return df.drop("_words", "_lines", "_hashes", "_twos", "_fours", "_windows", "_sorted", "_repeats", "_n_distinct",
                   "_n_marks")


def keep_good(df: DataFrame, rules: list[list[Condition]], text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes the fixed limits and the rules."""
    good = ~fails_limits() & keeps(rules)
    measured = df.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text")).transform(with_statistics, "_text")
    # An empty array drops the row.  A filter would be pushed below the steps
    # of the statistics, which would then be worked out anew for every use.
    return measured.select(F.explode(F.when(good, F.array("_row"))).alias("_row")).select("_row.*")


@dataclass(frozen=True)
class Condition:
    """``feature`` is above (or, if not ``above``, at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def matches(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def fails_limits() -> Column:
    """True for texts under ten words, or with over a fifth of their words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def keeps(rules: list[list[Condition]]) -> Column:
    """False for texts that one of the ordered rules rejects, else true."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(matches(rule), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def learn_rules(
    labelled: DataFrame,
    label_col: str = "quality",
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_share: float = 0.002,
    bins: int = 32,
    id_col: str = "doc_id",
) -> list[list[Condition]]:
    """Ordered rules that find the rows labelled 0 among ``labelled``, which
    carries ``id_col`` and the columns of ``with_statistics``.

    Two thirds of the rows, by their ids, grow the rules and the others prune them.

    A rule stays if at least ``min_precision`` of the rows it newly covers in
    the pruning part are labelled 0, and it covers ``min_share`` of all rows.
    Rows without a label are ignored; without any row labelled 0 there are no
    rules.  Only counts by feature and histogram bin reach this process.
    """
    names = list(FEATURES)
    rows = settle(labelled.where(F.col(label_col).isNotNull()).select(
        *[F.col(n).cast("double").alias(n) for n in names], (F.col(label_col) == 0).alias("_bad"),
        (F.pmod(F.xxhash64(id_col), F.lit(3)) > 0).alias("_grow"),
    ))
    points = [i / bins for i in range(1, bins)]
    summary = rows.agg(F.count("*").alias("n"), *[
        F.percentile_approx(F.when(F.col("_bad") == bad, F.col(n)), points, 2000).alias(f"{n}_{bad}")
        for n in names for bad in (True, False)]).first()
    cuts = {n: sorted({x for bad in (True, False) for x in summary[f"{n}_{bad}"] or []}) for n in names}
    cell = F.array(*[
        F.struct(F.lit(n).alias("feature"), _count_below(F.col(n), cuts[n]).alias("bin")) for n in names if cuts[n]])
    binned = settle(rows.withColumn("_cells", cell)) if any(cuts.values()) else rows
    rules: list[list[Condition]] = []
    left = binned
    while len(rules) < max_rules and any(cuts.values()):
        rule = _grow(left.where("_grow"), cuts, max_conditions)
        rule, bad, good = _prune(left.where("NOT _grow"), rule)
        if not rule or bad < min_precision * (bad + good) or 3 * (bad + good) < min_share * summary["n"]:
            break
        rules.append(rule)
        left = left.where(~matches(rule))
    return rules


def _count_below(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _score(bad: float, good: float) -> float:
    """Precision, held back for small counts, with a small reward for coverage."""
    return (bad + 1) / (bad + good + 4) * (bad ** 0.25 if bad else 0)


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> list[Condition]:
    rule: list[Condition] = []
    best = 0.0
    while len(rule) < most:
        counts = rows.where(matches(rule)).select("_bad", F.explode("_cells").alias("c")).groupBy(
            "c.feature", "c.bin").agg(F.sum(F.col("_bad").cast("int")), F.count("*")).collect()
        found = None
        for name, at in cuts.items():
            own = {r["bin"]: (r[2], r[3] - r[2]) for r in counts if r["feature"] == name}
            total = [sum(x[i] for x in own.values()) for i in (0, 1)]
            below = [0, 0]
            for k, threshold in enumerate(at):
                below = [below[i] + own.get(k, (0, 0))[i] for i in (0, 1)]
                for above, (bad, good) in ((False, below), (True, [total[i] - below[i] for i in (0, 1)])):
                    if (s := _score(bad, good)) > best * 1.001:
                        best, found = s, Condition(name, above, threshold)
        if found is None:
            return rule
        rule = [*rule, found]
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], int, int]:
    """The start of ``rule`` that does best on other rows, and what it covers there."""
    if not rule:
        return rule, 0, 0
    sums = [F.sum((matches(rule[:k]) & (F.col("_bad") == bad)).cast("int"))
            for k in range(1, len(rule) + 1) for bad in (True, False)]
    got = [x or 0 for x in rows.agg(*sums).first()]
    k = max(range(len(rule)), key=lambda k: _score(got[2 * k], got[2 * k + 1]))
    return rule[: k + 1], got[2 * k], got[2 * k + 1]
