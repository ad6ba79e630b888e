"""Quality rules learned as an ordered decision list.

Sequential covering learns one rule after another for rejecting documents.  A rule grows
by the threshold on a text statistic that gains most information about the rejected class,
until it covers no kept document; it is then pruned from its end as far as that makes it
better on rows set aside.  Documents it covers are taken out and the next rule is grown,
until a rule no longer pays.  The list becomes one Spark conditional expression, so it runs
inside the scan's own stage and can be read and edited by people.

Null or empty texts have all counts zero.  Labels other than 0 and 1 are ignored; without
labels of both classes the list is empty and keeps every document.  Repeated rows are
judged each; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.staging import staged
from loadbay.llm.text_stats import COUNT_COLUMNS, COUNTS, SHARE_COLUMNS, SHARES, counts_of, shares_of, with_stats
from loadbay.llm.tokens import text_runs

STATISTICS = [*SHARES, *COUNTS]
"""What rules may test; of equally good statistics the earlier is taken, so shares go first."""


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        values = x[:, STATISTICS.index(self.statistic)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        return F.col(self.statistic) > self.threshold if self.above else F.col(self.statistic) <= self.threshold


Rule = list[Condition]


def covered(rule: Rule, x: np.ndarray) -> np.ndarray:
    """Rows for which all conditions hold."""
    found = np.ones(len(x), bool)
    for condition in rule:
        found &= condition.holds(x)
    return found


def _best_condition(x: np.ndarray, reject: np.ndarray) -> Condition | None:
    """The condition with the highest gain of information about `reject` among the rows."""
    p, n = reject.sum(), (~reject).sum()
    before = np.log2(p / (p + n))
    best, found = 0.0, None
    for k, name in enumerate(STATISTICS):
        order = np.argsort(x[:, k], kind="stable")
        values, hits = x[order, k], np.cumsum(reject[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        below_p, below_all = hits[cuts], cuts + 1
        for above, ps, sizes in ((False, below_p, below_all), (True, p - below_p, len(x) - below_all)):
            gains = ps * (np.log2(np.maximum(ps, 1e-9) / sizes) - before)
            if len(gains) and gains.max() > best + 1e-9:
                cut = cuts[gains.argmax()]
                best, found = gains.max(), Condition(name, above, float((values[cut] + values[cut + 1]) / 2))
    return found


def grow(x: np.ndarray, reject: np.ndarray, most_conditions: int) -> Rule:
    rule: Rule = []
    inside = np.ones(len(x), bool)
    while len(rule) < most_conditions and reject[inside].any() and not reject[inside].all():
        condition = _best_condition(x[inside], reject[inside])
        if condition is None:
            break
        rule.append(condition)
        inside &= condition.holds(x)
    return rule


def prune(rule: Rule, x: np.ndarray, reject: np.ndarray) -> Rule:
    """The beginning of the rule that tells the classes apart best on these rows."""

    def worth(length: int) -> float:
        inside = covered(rule[:length], x)
        p, n = (inside & reject).sum(), (inside & ~reject).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule


def learn_rules(x: np.ndarray, reject: np.ndarray, precision: float = 0.9, most_rules: int = 20, most_conditions: int = 5) -> list[Rule]:
    """Ordered rules that reject; each is right on at least `precision` of the rows it covers."""
    rules: list[Rule] = []
    apart = np.arange(len(x)) % 3 == 0
    left = np.ones(len(x), bool)
    while len(rules) < most_rules and reject[left].any() and not reject[left].all():
        growing, pruning = left & ~apart, left & apart
        if not reject[growing].any() or reject[growing].all():
            break
        rule = prune(grow(x[growing], reject[growing], most_conditions), x[pruning], reject[pruning])
        inside = covered(rule, x) & left
        if not rule or inside.sum() < 3 or reject[inside].mean() < precision:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def keep_expression(rules: list[Rule]) -> Column:
    """True where no rule rejects; the first rule that holds decides."""
    chosen = None
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds &= condition.column()
        chosen = F.when(holds, False) if chosen is None else chosen.when(holds, False)
    return F.lit(True) if chosen is None else chosen.otherwise(True)


def labelled_sample(stats: DataFrame, labels: DataFrame, most_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and rejection of at most `most_rows` labelled documents, chosen by a hash of their id."""
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), "quality")
    rows = stats.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(most_rows).toPandas()
    return rows[STATISTICS].to_numpy(np.float64), rows["quality"].to_numpy() == 0


def sampled(docs: DataFrame, labels: DataFrame, most_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The `labelled_sample` of the documents that pass the base rules, measuring no more texts than it takes.

    The labelled ids with the smallest hashes come first; more follow while the sample is not full.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    tried = 2 * most_rows
    while True:
        first = known.orderBy(F.xxhash64("doc_id")).limit(tried)
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(first, "doc_id", "left_semi")
        x, reject = labelled_sample(_measured(texts).where(~F.col("base_failed")), labels, most_rows)
        if len(x) == most_rows or known.count() <= tried:
            return x, reject
        tried *= 8


def _measured(docs: DataFrame) -> DataFrame:
    """`doc_id`, the statistics and `base_failed` of every document, written once.

    A document fails the base rules with fewer than 50 words or with over half of its words
    in repeated three-word windows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    stats = staged(texts.mapInArrow(with_stats("doc_id"), f"doc_id long, {COUNT_COLUMNS}, {SHARE_COLUMNS}"), "text-stats")
    return stats.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def judge(docs: DataFrame, labels: DataFrame, most_labels: int = 50_000) -> DataFrame:
    """`doc_id`, the statistics, `base_failed` and `kept` for every document.

    The list is learned from documents that pass the base rules, and judges those.
    """
    stats = _measured(docs)
    rules = learn_rules(*labelled_sample(stats.where(~F.col("base_failed")), labels, most_labels))
    return stats.withColumn("kept", ~F.col("base_failed") & keep_expression(rules))


def keep_documents(docs: DataFrame, labels: DataFrame, most_labels: int = 50_000) -> DataFrame:
    """The documents that `judge` keeps, with all their columns."""
    rules = learn_rules(*sampled(docs, labels, most_labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_runs(batch.column("text")):
                rows = batch.slice(start, stop - start)
                counts = [(t, counts_of(t)) for t in rows.column("text").to_pylist()]
                stats = np.array([[*shares_of(t, c), *c] for t, c in counts])
                n_words, repeated = (stats[:, STATISTICS.index(name)] for name in ("n_words", "n_repeat_words"))
                kept = (n_words >= 50) & (100 * repeated <= 50 * n_words)
                for rule in rules:
                    kept &= ~covered(rule, stats)
                yield rows.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict of base and learned rules on every row of `documents`."""
    found = judge(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    return found.select("doc_id", *COUNTS, "base_failed", "kept")
