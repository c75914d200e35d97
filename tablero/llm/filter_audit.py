"""How filters of a corpus act on each other, in every order they could run.

Which filter gets the blame for a removed document depends on the order. For
each part of the corpus, documents are counted by the set of filters that they
fail. A decision diagram holds these counts: each level asks one filter, each
node knows how many documents reach it. Swapping neighbouring levels leads
through all orders, and the path on which every filter passes gives the steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.sources.tables import read_table

MOST_FILTERS = 7  # the number of orders grows with the factorial: 5,040 a part

# When a filter removes a text; ``words`` are the runs between blanks, case kept.
TEXT_RULES = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
COPIES = "E"  # removes texts that a document with a smaller id has too


class Diagram:
    """Decision diagram over failed filters; equal nodes are stored once.

    A node has the part that passes its level's filter, the part that fails
    it, and the summed weights of both. Node 0 stands for no documents.
    """

    def __init__(self, width: int):
        self.parts = [(0, 0)]
        self.weights = [(0,) * width]
        self.known: dict[tuple, int] = {(0, 0): 0}

    def _add(self, key: tuple, parts: tuple[int, int], weights: tuple[int, ...]) -> int:
        if key not in self.known:
            self.known[key] = len(self.parts)
            self.parts.append(parts)
            self.weights.append(weights)
        return self.known[key]

    def node(self, passing: int, failing: int) -> int:
        return self._add((passing, failing), (passing, failing), tuple(map(sum, zip(self.weights[passing], self.weights[failing]))))

    def build(self, counts: dict[tuple[bool, ...], tuple[int, ...]]) -> int:
        """The root for weights by failed filters, the first level's filter first."""
        if () in counts:
            return self._add(("end", counts[()]), (0, 0), counts[()]) if any(counts[()]) else 0
        sides = ({fails[1:]: w for fails, w in counts.items() if fails[0] == side} for side in (False, True))
        return self.node(*(self.build(own) if own else 0 for own in sides))

    def swap(self, root: int, level: int) -> int:
        """The same counts with the filters of ``level`` and the next one in each other's place."""
        if not root:
            return 0
        passing, failing = self.parts[root]
        if level:
            return self.node(self.swap(passing, level - 1), self.swap(failing, level - 1))
        (both, second), (first, neither) = self.parts[passing], self.parts[failing]
        return self.node(self.node(both, first), self.node(second, neither))

    def steps(self, root: int, levels: int) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Weights kept and removed at each level of the path on which all filters pass."""
        for _ in range(levels):
            root, removed = self.parts[root]
            yield self.weights[root], self.weights[removed]


def neighbour_swaps(n: int) -> list[int]:
    """Places to swap with the next one, which lead once through all orders of ``n`` things."""
    if n < 2:
        return []
    down, up = list(range(n - 2, -1, -1)), list(range(n - 1))
    swaps = down[:]
    for i, inner in enumerate(neighbour_swaps(n - 1)):
        swaps += [inner, *down] if i % 2 else [inner + 1, *up]
    return swaps


def _report(names: str, weights: list[str]):
    def report(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[["fails", *weights]].itertuples(index=False)
        counts = {tuple(bool(fails >> i & 1) for i in range(len(names))): tuple(map(int, w)) for fails, *w in own}
        diagram, order = Diagram(len(weights)), list(names)
        root = diagram.build(counts)
        steps = {names: list(diagram.steps(root, len(names)))}
        for at in neighbour_swaps(len(names)):
            root = diagram.swap(root, at)
            order[at], order[at + 1] = order[at + 1], order[at]
            steps["".join(order)] = list(diagram.steps(root, len(names)))

        # What a filter removes as the first one is all that fails it; as the last one, what fails it alone.
        first, last, total = {}, {}, dict.fromkeys(names, 0)
        for own_order, path in steps.items():
            first[own_order[0]], last[own_order[-1]] = path[0][1][0], path[-1][1][0]
            for name, (_, removed) in zip(own_order, path):
                total[name] += removed[0]
        out = [(o, i + 1, kept[0], removed[0], first[o[i]] - removed[0], last[o[i]], *removed[1:], total[o[i]])
               for o, path in steps.items() for i, (kept, removed) in enumerate(path)]
        columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{w}_lost" for w in weights[1:]), "shapley"]
        table = pd.DataFrame(out, columns=columns)
        table.insert(0, "part", rows["part"].iloc[0])
        return table

    return report


def audit_filters(counts: DataFrame, names: str, labels: list[str]) -> DataFrame:
    """Every step of every order of the filters, per part.

    ``counts`` has ``part``, ``fails`` (a number whose bit i tells that filter
    i fails), ``documents`` and one count per label, summed over rows with
    equal ``part`` and ``fails``. ``names`` has one letter a filter. A row
    tells for one step how many documents it leaves and removes, how many that
    fail its filter were gone before, how many fail no other filter, how many
    of each label it removes, and the filter's removals summed over all orders.
    Parts without documents have no rows.
    """
    if not 0 < len(names) <= MOST_FILTERS or len(set(names)) < len(names):
        raise ValueError(f"1 to {MOST_FILTERS} filters with different letters")
    weights = ["documents", *labels]
    # At most 2 ** len(names) rows a part are left for the task that builds its diagram.
    small = counts.groupBy("part", "fails").agg(*(F.sum(w).alias(w) for w in weights))
    lost = "".join(f", {label}_lost long" for label in labels)
    schema = f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long{lost}, shapley long"
    return small.groupBy("part").applyInPandas(_report(names, weights), schema)


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their language) and the filters ``ABCDE`` that they fail, as ``audit_filters`` takes them.

    A null text counts as empty, a null language as the empty string, and a
    row without an id as one with the largest. Of repeated labels the highest
    counts; documents without labels have none. Extra columns are ignored.

    Copies differ in the last filter only. So texts are counted by digest, and
    the rows with the smallest id are then taken out of the copies again; no
    group of copies meets in one task.
    """
    bits = " | ".join(f"if({rule}, {1 << i}, 0)" for i, rule in enumerate(TEXT_RULES.values()))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.withColumn("words", F.expr(r"array_remove(split(text, r'[\x20\x09-\x0D]+'), '')")).select(
        "doc_id", "part", F.expr(bits).alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = rows.join(known, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "digest", "part", "fails",
        *(F.coalesce(F.col(label) == 1, F.lit(False)).alias(name) for name, label in (("good", "quality"), ("toxic", "toxic"))))

    kind = ["digest", "part", "fails", "good", "toxic"]
    counted = marked.groupBy("id", *kind).agg(F.count("*").alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("low"))
    # By now a text has at most one row for each language and label.
    lowest = F.min("low.id").over(Window.partitionBy("digest"))
    stay = counted.withColumn("stay", F.when(F.col("low.id") == lowest, F.col("low.n")).otherwise(0))
    copy = 1 << len(TEXT_RULES)
    both = stay.select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", F.col("stay").alias("n")), F.struct((F.col("fails") + copy).alias("fails"), (F.col("n") - F.col("stay")).alias("n")))).alias("own"))
    count = lambda of: F.sum(F.when(of, F.col("own.n")).otherwise(0))
    return both.groupBy("part", F.col("own.fails").alias("fails")).agg(
        F.sum("own.n").alias("documents"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))


def report_filter_steps(spark: SparkSession, base: str) -> DataFrame:
    """All orders of the five filters over the documents table, with the good and toxic documents that each step removes."""
    docs = read_table(spark, base, "documents")
    return audit_filters(failed_filters(docs, read_table(spark, base, "labels")), "".join([*TEXT_RULES, COPIES]), ["good", "toxic"])
