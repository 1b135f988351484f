"""Predict departments from item text and price, so that purchases without one can be routed.

The model is a decision list (Yarowsky, 1994). Every feature seen in training, such as a full item name,
a word or a price band, becomes a rule for its most frequent department, and a purchase is classified by the
most reliable rule that it matches. The rules are stored as a table, so no vocabulary has to fit in memory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    log2,
    regexp_extract_all,
    struct,
    transform,
    trim,
    xxhash64,
)

from tilltape.functions.numbers import finite_or_null
from tilltape.functions.text import lower
from tilltape.models.training import TrainingRuns
from tilltape.operators.joins import LookupTable
from tilltape.periods import CUTOFF
from tilltape.sources.tables import read_table
from tilltape.workspace import generate_unique_path

# The only columns that a prediction may depend on.
_ITEM_PRICE_COLUMNS = ["item_purchased", "price_band"]


def _prepare_examples(purchases: DataFrame) -> DataFrame:
    """Drop purchases without an item, and add ``label`` and a log-scale ``price_band`` about 40% wide."""
    band = floor(2 * log2(1 + F.abs(finite_or_null("price"))))
    derived_columns = {
        "label": trim(lower("department")),
        "price_band": coalesce(band, lit(-1)),
    }
    return purchases.where(col("item_purchased").isNotNull()).withColumns(
        derived_columns
    )


def _explode_features() -> Column:
    """Generate one row per feature. Features are hashed because item text can contain a typed-in card number."""
    words = array_distinct(
        regexp_extract_all(lower("item_purchased"), lit(r"[\p{L}\p{M}]+"), 0)
    )
    base_features = array(
        xxhash64(lit("item"), "item_purchased"),
        xxhash64(lit("price"), "price_band"),
        xxhash64(lit("any purchase")),
    )
    return explode(
        concat(
            base_features, transform(words, lambda word: xxhash64(lit("word"), word))
        )
    )


def _learn_rules(examples: DataFrame) -> DataFrame:
    """Return the ``predicted`` label per feature (``clue``), with a ``reliability`` smoothed to discount rare ones."""
    label_counts = (
        examples.groupBy(*_ITEM_PRICE_COLUMNS, "label")
        .count()
        .select(_explode_features().alias("clue"), "label", "count")
        .groupBy("clue", "label")
        .agg(F.sum("count").alias("votes"))
    )
    return label_counts.groupBy("clue").agg(
        F.max(struct("votes", "label"))["label"].alias("predicted"),
        (F.max("votes") / (F.sum("votes") + 2)).alias("reliability"),
    )


def _apply_rules(examples: DataFrame, rules: LookupTable) -> DataFrame:
    matches = rules.attach(
        examples.select(_ITEM_PRICE_COLUMNS)
        .distinct()
        .withColumn("clue", _explode_features()),
        "inner",
    )
    best_label = F.max(struct("reliability", "predicted"))["predicted"].alias(
        "predicted"
    )
    predictions = LookupTable(
        matches.groupBy(_ITEM_PRICE_COLUMNS).agg(best_label), _ITEM_PRICE_COLUMNS
    )
    return predictions.attach(examples).select("seq", "label", "predicted")


def train_department_rules(
    purchases: DataFrame, runs: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on labelled purchases dated before ``cutoff``, and predict the department of all others.

    The rules are saved under ``runs``, with their accuracy on the held-out purchases that have a label.
    """
    examples = _prepare_examples(purchases)
    is_training = coalesce(
        col("label").isNotNull() & (col("purchase_date") < cutoff), lit(False)
    )
    rules = LookupTable(_learn_rules(examples.where(is_training)), ["clue"])
    predictions = _apply_rules(examples.where(~is_training), rules)
    accuracy = avg((col("predicted") == col("label")).cast("int")).alias("accuracy")
    metrics = (
        predictions.agg(count("label").alias("labelled"), accuracy).first().asDict()
    )
    TrainingRuns(purchases.sparkSession, runs).save(rules.table, metrics)
    return predictions


def predict_departments(purchases: DataFrame, runs: str) -> DataFrame:
    """Predict the department of every purchase that has an item, using the latest rules saved under ``runs``."""
    spark = purchases.sparkSession
    rules = spark.read.parquet(TrainingRuns(spark, runs).model_path())
    return _apply_rules(_prepare_examples(purchases), LookupTable(rules, ["clue"]))


def department_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for every purchase that is unlabelled, undated or dated on or after the default cutoff."""
    return train_department_rules(
        read_table(spark, data_dir, "purchases"),
        generate_unique_path(spark, "department-model"),
    )
