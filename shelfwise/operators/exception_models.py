"""What resolved exceptions teach about open ones: likely causes and the chance of missing the deadline."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, lookup, ts_ntz
from shelfwise.functions.policy import EXCEPTION_TYPES
from shelfwise.operators.reconciliation import exception_register

SPLIT = "2025-10-01"
_NAMES = ["exc_type", "warehouse", "sku_prefix"]
_NUMBERS = ["log_value", "month"]


def _described(register: DataFrame) -> DataFrame:
    """The facts of an exception that are known when it is opened."""
    return (register.withColumn("sku_prefix", F.substring_index("sku", "-", 1))
            .withColumn("log_value", F.log1p(F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0))))
            .withColumn("month", F.month("opened_on").cast("double")))


def learning_cases(updates: DataFrame, split: str = SPLIT) -> DataFrame:
    """Exceptions that were opened, resolved and given a cause before ``split``."""
    known = exception_register(updates.where(F.col("updated_at") < ts_ntz(split)))
    return known.where((F.col("opened_on") < date_lit(split)) & (F.col("state") == "resolved") & F.col("root_cause").isNotNull())


def _train_tree(cases: DataFrame, depth: int) -> PipelineModel:
    """A decision tree from an exception's facts to its root cause. Names that the cases lack are a value of their own."""
    index = StringIndexer(inputCols=_NAMES, outputCols=[f"{c}_no" for c in _NAMES], handleInvalid="keep")
    causes = StringIndexer(inputCol="root_cause", outputCol="cause", handleInvalid="skip")
    facts = VectorAssembler(inputCols=[*(f"{c}_no" for c in _NAMES), *_NUMBERS], outputCol="facts")
    rows = _described(cases)
    labels = causes.fit(rows)
    widest = max(rows.agg(*(F.count_distinct(c) for c in _NAMES)).first()) + 2
    tree = DecisionTreeClassifier(featuresCol="facts", labelCol="cause", maxDepth=depth, maxBins=max(32, widest))
    model = Pipeline(stages=[index, facts, tree]).fit(labels.transform(rows))
    return PipelineModel([*model.stages, labels])


def _tree_guesses(tree: PipelineModel, exceptions: DataFrame) -> DataFrame:
    *steps, labels = tree.stages
    found = _described(exceptions)
    for step in steps:
        found = step.transform(found)
    causes = F.array(*[F.lit(label) for label in labels.labels])
    return (found.withColumn("_guess", F.get(causes, F.col("prediction").cast("int")))
            .withColumn("_sure", F.array_max(vector_to_array("probability"))))


def _usual_causes(cases: DataFrame) -> DataFrame:
    """The most frequent cause per exception type and, under a null type, of all; with its share of the cases."""
    counts = cases.groupBy("exc_type", "root_cause").agg(F.count(F.lit(1)).alias("n"))
    both = counts.select(F.explode(F.array("exc_type", F.lit(None))).alias("exc_type"), "root_cause", "n")
    totals = both.groupBy("exc_type", "root_cause").agg(F.sum("n").alias("n"))
    return totals.groupBy("exc_type").agg(F.max_by("root_cause", F.struct("n", "root_cause")).alias("usual"),
                                          (F.max("n") / F.sum("n")).alias("share"))


def train_cause_model(cases: DataFrame, depth: int = 6) -> tuple[PipelineModel, DataFrame]:
    """(tree, types): how to get from an exception's facts to its root cause. ``cases`` must not be empty.

    ``types`` has the usual cause of each exception type, and in ``trusted`` whether a tree learnt
    from four fifths of the cases did better than that on the others. Where it did not, chance differences
    are all that it found, and the usual cause is the better suggestion.
    """
    held = F.pmod(F.xxhash64("exception_id"), F.lit(5)) == 0
    learnt, types = cases.where(~held), _usual_causes(cases)
    if learnt.isEmpty():
        return _train_tree(cases, depth), types.withColumn("trusted", F.lit(False))
    usual = _usual_causes(learnt).select("exc_type", "usual")
    trial = _tree_guesses(_train_tree(learnt, depth), cases.where(held)).join(usual, "exc_type")
    right = lambda guess: F.count(F.when(F.col(guess) == F.col("root_cause"), 1))
    better = trial.groupBy("exc_type").agg((right("_guess") > right("usual")).alias("trusted"))
    return _train_tree(cases, depth), types.join(better, "exc_type", "left").fillna(False, ["trusted"])


def suggest_causes(tree: PipelineModel | None, types: DataFrame | None, exceptions: DataFrame) -> DataFrame:
    """(exception_id, exc_type, recorded, suggested, confidence) of exceptions; suggestions are null without a model.
    A type that the model never saw gets the most frequent cause of all."""
    rows = exceptions.withColumnRenamed("root_cause", "recorded")
    if tree is None:
        return rows.select("exception_id", "exc_type", "recorded", F.lit(None).cast("string").alias("suggested"),
                           F.lit(0.0).alias("confidence"))
    new = F.broadcast(types.where("exc_type IS NULL").select(F.col("usual").alias("_any"), F.col("share").alias("_any_share")))
    found = _tree_guesses(tree, rows).join(F.broadcast(types), "exc_type", "left").join(new)
    pick = lambda tree_column, usual, any_: F.when(F.col("trusted"), F.col(tree_column)).otherwise(F.coalesce(usual, any_))
    return found.select("exception_id", "exc_type", "recorded", pick("_guess", "usual", "_any").alias("suggested"),
                        pick("_sure", "share", "_any_share").alias("confidence"))


def cause_report(suggestions: DataFrame) -> DataFrame:
    """Share of recorded causes that the suggestions and the default causes per type got right."""
    default = lookup("exc_type", {name: cause for name, cause, _ in EXCEPTION_TYPES})
    right = lambda guess: F.avg(F.coalesce(guess == F.col("recorded"), F.lit(False)).cast("double"))
    return suggestions.where(F.col("recorded").isNotNull()).agg(
        F.count(F.lit(1)).alias("exceptions"), right(F.col("suggested")).alias("suggested_right"),
        right(default).alias("default_right"))


def breach_risk(updates: DataFrame, as_of: str = "2026-01-01", sla: int = 7) -> DataFrame:
    """The chance that each exception still within its deadline will be open after it.

    Exceptions that are still open say that theirs lasted at least so long (a survival curve with censored
    cases, one per type). Cases are counted per type and day, so curves are made from a few rows, whatever the log's size.
    """
    known = updates.where(F.col("updated_at") < ts_ntz(as_of)).groupBy("exception_id").agg(
        F.max(F.struct("seq", "sku", "warehouse", "exc_type", "state", "opened_on", "closed_on", "value", "updated_at")).alias("c"))
    rows = known.select("exception_id", "c.*").where(F.col("opened_on") < date_lit(as_of))
    age = F.datediff(date_lit(as_of), "opened_on")
    ended = F.col("state") == "resolved"
    lasted = F.greatest(F.datediff(F.coalesce("closed_on", F.to_date("updated_at")), "opened_on"), F.lit(0))
    days = F.least(F.when(ended, lasted).otherwise(age - 1), F.lit(sla + 1))
    per_day = rows.groupBy("exc_type", days.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(ended, 1)).alias("ended"))
    calendar = (per_day.select("exc_type").distinct()
                .select("exc_type", F.explode(F.sequence(F.lit(0), F.lit(sla + 1))).alias("day")).join(per_day, ["exc_type", "day"], "left"))
    curve = Window.partitionBy("exc_type").orderBy("day")
    later = F.sum(F.coalesce("n", F.lit(0))).over(curve.rowsBetween(0, Window.unboundedFollowing))
    stays = F.when(later > 0, 1 - F.coalesce("ended", F.lit(0)) / later).otherwise(F.lit(1.0))
    factors = (calendar.withColumn("stays", stays).where(F.col("day") <= sla)
               .groupBy("exc_type").agg(F.sort_array(F.collect_list(F.struct("day", "stays"))).alias("f")))
    # S(sla) / S(age - 1) is the product of the factors from day ``age`` on.
    chance = F.aggregate(F.filter("f", lambda x: x["day"] >= F.col("age")), F.lit(1.0), lambda p, x: p * x["stays"])
    return (rows.where(~ended).withColumn("age", age).where(F.col("age") <= sla).join(factors, "exc_type")
            .select("exception_id", "sku", "warehouse", "exc_type", "value", F.col("age").cast("int").alias("age"),
                    chance.alias("chance")))
