"""Logistic regression over binary features, stored in `traits` as strings such as `device=mobile`.

Features are hashed into a fixed-size vector, so no vocabulary has to be collected and values not
seen in training need no special handling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, floor, lit, log2, nvl

from clickloom.functions.ratios import safe_ratio
from clickloom.functions.values import ColumnLike, as_column
from clickloom.relational import literal_rows
from clickloom.runtime import materialize
from clickloom.sources.parquet import write_and_reload, write_parquet

N_HASH_BUCKETS = 2**16
# L2 regularization strength, as a number of examples. Keeps the weights of rare features near zero.
PRIOR_STRENGTH = 10.0
SCORE_BINS = 100_000


def categorical_feature(name: str, value: ColumnLike) -> Column:
    """Return the feature string `name=value`. Null is treated as its own category."""
    return concat_ws("=", lit(name), as_column(value).cast("string"))


def log2_bucket(count: ColumnLike) -> Column:
    """Bucket a count on a log2 scale: 1, 2 to 3, 4 to 7 and so on."""
    return floor(log2(count))


def train(examples: DataFrame, label_col: str) -> PipelineModel:
    """Fit a model that predicts the boolean `label_col` from the `traits` column."""
    # Add one featureless example per class so the fit is defined for single-class or empty data.
    dummy_examples = literal_rows(
        examples.sparkSession,
        [([], 0.0), ([], 1.0)],
        "traits array<string>, label double",
    )
    labelled = examples.select(
        "traits", col(label_col).cast("double").alias("label")
    ).union(dummy_examples)
    # Most examples are duplicates, so train on the distinct ones weighted by their counts.
    weighted_examples = materialize(labelled.groupBy("traits", "label").count())
    n_examples = weighted_examples.agg(F.sum("count")).first()[0]

    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=N_HASH_BUCKETS, binary=True
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=PRIOR_STRENGTH / n_examples,
        standardization=False,
        tol=1e-3,
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(weighted_examples)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace the `traits` column with `score`, the predicted conversion probability."""
    probability = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(examples).select(
        *examples.drop("traits").columns, probability
    )


def evaluate_model(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ranking (`auc`) and calibration (`mean_score`, `brier`) metrics."""
    label = col(label_col)
    bins = scored.groupBy(floor(col("score") * SCORE_BINS).alias("bin")).agg(
        count_if(label).alias("hits"),
        count_if(~label).alias("misses"),
        F.sum("score").alias("score"),
        F.sum((col("score") - label.cast("int")) ** 2).alias("error"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    return bins.withColumn("wins", col("hits") * negatives_below).agg(
        nvl(positives + negatives, lit(0)).alias("scored"),
        safe_ratio(positives, positives + negatives).alias("observed_rate"),
        safe_ratio(F.sum("score"), positives + negatives).alias("mean_score"),
        safe_ratio(safe_ratio(F.sum("wins"), positives), negatives).alias("auc"),
        safe_ratio(F.sum("error"), positives + negatives).alias("brier"),
    )


def train_and_score(
    examples: DataFrame,
    label_col: str,
    train_filter: Column,
    score_filter: Column,
    output_dir: str,
) -> DataFrame:
    """Train on examples matching `train_filter` and score those matching `score_filter`.

    Writes `examples`, `model`, `scores` and `quality` under `output_dir`, which must be new.
    """
    examples = write_and_reload(examples, f"{output_dir}/examples")
    model = train(examples.filter(train_filter), label_col)
    model.save(f"{output_dir}/model")
    scores = write_and_reload(
        score(model, examples.filter(score_filter)), f"{output_dir}/scores"
    )
    write_parquet(evaluate_model(scores, label_col), f"{output_dir}/quality")
    return scores
