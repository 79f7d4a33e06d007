"""Quality rules for documents, learned as a decision list over text statistics.

Sequential covering learns one rule at a time on labelled documents.  A rule
is a conjunction of thresholds such as ``symbols_per_word > 0.2 and
capitals_per_char > 0.5``.  It grows while that makes it purer, loses the
conditions that don't hold up on documents set aside, and the documents it
covers are removed before the next one.  The finished list is one Spark
conditional expression, and each rule can be read and edited.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_rows, settled
from cohortlens.llm.samples import labelled_sample

#: Labelled documents that the rules are learned from, about.
SAMPLE_ROWS = 20_000
MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def text_statistics(text: str | None) -> list[int]:
    """The values of `STATISTICS` for a whole text, all 0 for null.

    Words are separated by ASCII white space.  ``n_repeat_words`` counts words
    that lie in a three-word window found at least twice.
    """
    if not text:
        return [0] * len(STATISTICS)
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    repeated = 0
    if len(ids) >= 3:
        pairs = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)[1]
        _, window, found = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = np.pad(found[window] > 1, 2)
        repeated = int((again[2:] | again[1:-1] | again[:-2]).sum())
    spaces = len(raw) - sum(map(len, words))
    return [len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))]


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the text statistics of every row."""
    return map_rows(docs.select(F.col(id_col).cast("long"), text_col),
                    lambda: lambda keys, texts: [keys, *map(list, zip(*map(text_statistics, texts)))],
                    "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS))


#: Name to expression of each ratio that rules may test; null where a text has no word.  None of them follows from
#: the length of a text alone, as the share of distinct words would.
RATIOS = {
    "chars_per_word": "word_chars / nullif(n_words, 0)",
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "repeated_line_share": "n_dup_lines / nullif(n_lines, 0)",
    "repeated_word_share": "n_repeat_words / nullif(n_words, 0)",
    "capitals_per_char": "n_capitals / nullif(word_chars, 0)",
    "words": "cast(n_words as double)",
}


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.limit:.4g}"

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.ratio] > self.limit) == self.above

    def column(self) -> Column:
        value = F.expr(RATIOS[self.ratio])
        return value > self.limit if self.above else value <= self.limit


def _covered(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(size, bool))


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain for the covered rows."""
    best: tuple[float, Condition | None] = (0.0, None)
    before = np.log2(bad.mean())
    for ratio, column in values.items():
        order = np.argsort(column, kind="stable")
        column, found = column[order], np.cumsum(bad[order])
        cut = np.flatnonzero(column[1:] > column[:-1])
        if not len(cut):
            continue
        for above in (False, True):
            hits = found[-1] - found[cut] if above else found[cut]
            rows = len(column) - cut - 1 if above else cut + 1
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / rows) - before), 0)
            at = int(gain.argmax())
            if gain[at] > best[0] + 1e-9:
                best = float(gain[at]), Condition(ratio, above, float((column[cut[at]] + column[cut[at] + 1]) / 2))
    return best


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, least_rows: int = 5,
                most_rules: int = 30) -> list[list[Condition]]:
    """Rules that find ``bad`` rows, in the order in which they were learned.

    A third of the rows is set aside for pruning.  Learning ends at the first
    rule that covers fewer than ``least_rows`` rows or is right for less than
    ``least_precision`` of them.
    """
    order = np.random.default_rng(0).permutation(len(bad))
    values, bad = {name: v[order] for name, v in values.items()}, bad[order]
    aside = np.arange(len(bad)) % 3 == 0
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules and (left & bad & ~aside).any():
        rule: list[Condition] = []
        rows = np.flatnonzero(left & ~aside)
        while not bad[rows].all():
            _, condition = _best_condition({name: v[rows] for name, v in values.items()}, bad[rows])
            if condition is None:
                break
            rule.append(condition)
            rows = rows[condition.holds({name: v[rows] for name, v in values.items()})]

        def worth(part: list[Condition]) -> float:
            hit = _covered(part, values, len(bad)) & left & aside
            return (2 * (hit & bad).sum() - hit.sum()) / max(hit.sum(), 1)

        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)
        hit = _covered(rule, values, len(bad)) & left
        if hit.sum() < least_rows or bad[hit].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The first rule that a document breaks, as text; null if it breaks none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(reduce(Column.__and__, (c.column() for c in rule)), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def rules_from_labels(statistics: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[Condition]]:
    """Learns from ``labels(doc_id, bad)`` which statistics mark bad documents; no labels give no rules."""
    sample = labelled_sample(statistics, labels, "doc_id", sample_rows)
    table = sample.select("bad", *[F.expr(e).alias(name) for name, e in RATIOS.items()]).dropna().toArrow()
    if not table.num_rows:
        return []
    return learn_rules({name: table[name].to_numpy() for name in RATIOS}, table["bad"].to_numpy())


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of all documents and whether to keep them: fixed base limits, then the learned rules."""
    statistics = settled(measured(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("bad"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rules = rules_from_labels(statistics.where(~failed), labels)  # they only have to find what the base limits miss
    return (statistics.withColumn("base_failed", failed).withColumn("broken_rule", verdict(rules))
            .select("doc_id", *STATISTICS[:5], "base_failed", (~F.col("base_failed") & F.col("broken_rule").isNull()).alias("kept"),
                    *STATISTICS[5:], "broken_rule"))
