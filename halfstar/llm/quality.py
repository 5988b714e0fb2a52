"""A quality classifier whose rules are Spark column expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import stored
from halfstar.llm.text import BLANKS

TRAINING_ROWS = 20_000  # at most this many labelled rows are learned from
Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def text_statistics(text: Column) -> Column:
    """A struct of statistics of the whole text, all of them shares or means but ``log_words``."""
    def without(pattern: str, t: Column) -> Column:
        return 1 - F.char_length(F.regexp_replace(t, pattern, "")) / F.greatest(F.char_length(t), F.lit(1))

    def distinct(items: Column) -> Column:
        return F.size(F.array_distinct(items)) / F.size(items)

    def of_words(t: Column) -> Column:
        words = F.split(F.btrim(t, F.lit(BLANKS)), f"[{BLANKS}]+")
        return _let(words, lambda w: F.struct(F.log1p(F.size(w)).alias("log_words"), distinct(w).alias("distinct_words"),
                                              (F.char_length(t) / F.size(w)).alias("word_length")))

    return _let(F.coalesce(text, F.lit("")), lambda t: _let(of_words(t), lambda w: F.struct(
        w["log_words"].alias("log_words"), w["distinct_words"].alias("distinct_words"), w["word_length"].alias("word_length"),
        distinct(F.split(t, "\n")).alias("distinct_lines"), without(r"\p{Lu}+", t).alias("capitals"),
        without(r"[\p{P}\p{S}]+", t).alias("marks"), without(r"\p{Nd}+", t).alias("digits"))))


STATISTICS = ("log_words", "distinct_words", "word_length", "distinct_lines", "capitals", "marks", "digits")


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """The paths from the roots to all other nodes of the trees in ``toDebugString`` of a tree model."""
    rules, path = [], []
    for depth, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        while path and path[-1][0] >= len(depth):
            path.pop()
        path.append((len(depth), (STATISTICS[int(feature)], sign, float(threshold))))
        rules.append(tuple(sorted(c for _, c in path)))
    return list(dict.fromkeys(rules))


def _holds(rule: tuple[Condition, ...], stats: Column) -> Column:
    out = F.lit(True)
    for name, sign, threshold in rule:
        out = out & (stats[name] <= threshold if sign == "<=" else stats[name] > threshold)
    return out.cast("double")


@dataclass
class QualityModel:
    """Weighted rules; a text's score is the logistic function of the sum of the weights of the rules it meets."""

    intercept: float
    rules: dict[tuple[Condition, ...], float]

    def score(self, text: Column) -> Column:
        """0 to 1, higher for better texts; a null text counts as empty."""
        def total(stats: Column) -> Column:
            out = F.lit(self.intercept)
            for rule, weight in self.rules.items():
                out = out + weight * _holds(rule, stats)
            return out

        return _let(text_statistics(text), lambda stats: 1 / (1 + F.exp(-total(stats))))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                max_rows: int = TRAINING_ROWS, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> QualityModel:
    """Learn from the documents that ``labels`` names by ``id_col``, with 1 for good and 0 for bad in ``label_col``.

    Random trees over the text's statistics give conjunctive rules, and logistic regression with an absolute penalty
    keeps few of them. Where there are more labels than ``max_rows``, the rows with the least hashes of the id are
    taken. Labels that are null or of unknown documents are left out. Without labels of both kinds there are no rules,
    and the score is the same for all.
    """
    chosen = (labels.select(F.col(f"`{id_col}`").alias("label_id"), F.col(f"`{label_col}`").cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("label_id"), "label_id", "label").limit(max_rows))
    texts = docs.select(F.col(f"`{id_col}`").alias("text_id"), F.col(f"`{text_col}`").alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), F.col("text_id") == F.col("label_id"))
                    .select(text_statistics(F.col("text")).alias("stats"), "label"), "quality-sample").coalesce(4)
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        good = (counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(math.log(good / (1 - good)), {})
    rows = sample.select(array_to_vector(F.array(*[F.col(f"stats.{s}") for s in STATISTICS])).alias("features"), "stats", "label").cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="sqrt").fit(rows)
    rules = tree_rules(forest.toDebugString)
    met = rows.select(array_to_vector(F.array(*[_holds(r, F.col("stats")) for r in rules])).alias("features"), "label").cache()
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(met)
    rows.unpersist()
    met.unpersist()
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if w}
    return QualityModel(float(fitted.intercept), weights)
