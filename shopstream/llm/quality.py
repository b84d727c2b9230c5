"""Text quality as a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, every path from a root becomes a
rule (a conjunction of thresholds on statistics), a lasso logistic regression
weighs the rules, and the few that keep a weight are compiled into one Spark
column expression.  Scoring therefore runs wholly inside the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.texts import held_out, label_sample
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

STATISTICS = ["chars", "words", "word_length", "distinct_share", "distinct_log", "upper_share",
              "symbol_share", "digit_share", "space_share", "marks_per_word", "line_words"]

# Labelled documents the ensemble is fitted on, at most.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; each rule is a tuple of (statistic, above, threshold)."""

    rules: tuple[tuple[tuple[tuple[str, bool, float], ...], float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, over the columns named in ``STATISTICS``."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            tests = [F.col(name) > cut if above else F.col(name) <= cut for name, above, cut in conditions]
            total = total + F.when(reduce(Column.__and__, tests), F.lit(weight)).otherwise(F.lit(0.0))
        return 1.0 / (1.0 + F.exp(-total))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its statistics (all zero for a null or empty text)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    raw = docs.withColumn("_text", text).withColumn("_words", F.filter(F.split("_text", r"\s+"), lambda w: w != ""))
    raw = raw.select(
        *[c for c in docs.columns if c != text_col and c not in STATISTICS],
        F.length("_text").cast("double").alias("chars"),
        F.size("_words").cast("double").alias("words"),
        F.size(F.array_distinct("_words")).cast("double").alias("_distinct"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("double").alias("_upper"),
        F.regexp_count("_text", F.lit(r"[^\p{L}\p{N}\s.,]")).cast("double").alias("_symbols"),
        F.regexp_count("_text", F.lit(r"[0-9]")).cast("double").alias("_digits"),
        F.regexp_count("_text", F.lit(r"[.,]")).cast("double").alias("_marks"),
        F.regexp_count("_text", F.lit(r"\n")).cast("double").alias("_lines"))
    chars, words = F.greatest(F.col("chars"), F.lit(1.0)), F.greatest(F.col("words"), F.lit(1.0))
    return raw.select(
        *[c for c in docs.columns if c != text_col and c not in STATISTICS],
        "chars", "words",
        (F.col("chars") / words).alias("word_length"),
        (F.col("_distinct") / words).alias("distinct_share"),
        # Vocabulary grows as a power of the length, so long texts need their own scale.
        (F.log(F.col("_distinct") + 1) / F.log(words + 1)).alias("distinct_log"),
        (F.col("_upper") / chars).alias("upper_share"),
        (F.col("_symbols") / chars).alias("symbol_share"),
        (F.col("_digits") / chars).alias("digit_share"),
        (F.col("words") / chars).alias("space_share"),
        (F.col("_marks") / words).alias("marks_per_word"),
        (F.col("words") / (F.col("_lines") + 1)).alias("line_words"))


def tree_rules(debug_string: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path from the root of a printed tree, as conjunctions of thresholds."""
    rules, path = set(), []
    for line in debug_string.splitlines():
        depth, body = len(line) - len(line.lstrip()), line.strip()
        if not body.startswith(("If (", "Else (")):
            continue
        _, feature, sign, cut = body[body.index("(") + 1:-1].split(" ")
        path = [step for step in path if step[0] < depth] + [(depth, STATISTICS[int(feature)], sign == ">", float(cut))]
        tightest: dict[tuple[str, bool], float] = {}
        for _, name, above, value in path:
            old = tightest.get((name, above), value)
            tightest[(name, above)] = max(old, value) if above else min(old, value)
        rules.add(tuple(sorted((name, above, value) for (name, above), value in tightest.items())))
    return rules


def fit_rules(sample: DataFrame, label_col: str = "_label", trees: int = 20, depth: int = 3,
              penalty: float = 0.0005) -> RuleEnsemble:
    """Fit the ensemble on a bounded table of statistics and 0/1 labels.

    Without both labels in the sample the score is the share of good labels
    (one half for an empty sample).
    """
    ensure_checkpoint_dir(sample.sparkSession)
    sample = sample.select(F.col(label_col).alias("label"), *STATISTICS)
    # Stored first: fewer partitions must not mean that few tasks read the documents.
    sample = sample.checkpoint().coalesce(4)
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleEnsemble((), math.log((good + 0.5) / (bad + 0.5)))
    vectors = sample.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.6",
                                    minInstancesPerNode=5, maxBins=128).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble((), math.log((good + 0.5) / (bad + 0.5)))
    flags = [reduce(Column.__and__, [F.col(n) > c if a else F.col(n) <= c for n, a, c in rule]).cast("double")
             for rule in rules]
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    model = lasso.fit(sample.select("label", array_to_vector(F.array(*flags)).alias("features")))
    kept = tuple((rule, float(w)) for rule, w in zip(rules, model.coefficients) if abs(w) > 1e-6)
    return RuleEnsemble(kept, float(model.intercept))


def fit_quality(docs: DataFrame, labels: DataFrame, keep: Column, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", limit: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learn from at most ``limit`` labelled documents whose label rows satisfy ``keep``."""
    picked = label_sample(labels, id_col, label_col, keep, limit)
    texts = docs.select(F.col(id_col).alias("_label_id"), F.col(text_col).alias("_label_text"))
    return fit_rules(with_statistics(texts.join(picked, "_label_id"), "_label_text"))


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """One row per document: its other columns, its statistics and ``score``.

    Null and empty texts are scored by their (zero) statistics like any other.
    """
    return with_statistics(docs, text_col).withColumn("score", model.score())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document; one fold of ids is never trained on."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality(docs, labels, ~held_out("doc_id", 4, 2))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, unchanged."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), ~held_out("doc_id", 4, 2))
    scored = with_statistics(docs.withColumn("_whole", F.struct(*docs.columns)), "text")
    return scored.where(model.score() >= threshold).select("_whole.*")
