"""Movement type classification and account clustering."""

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    log1p,
    split,
    when,
)

from arqueo.functions.text import normalize_text
from arqueo.plans.migration.movements import MOVEMENT_TYPES
from arqueo.plans.migration.vocabulary import UNCLASSIFIED
from arqueo.sources.scratch import stage, stage_with_metrics

# Feature hashing bounds the model size regardless of the vocabulary size.
_NUM_FEATURES = 1 << 16
_SMOOTHING = 0.05

# Convergence tolerance: floating-point summation order can shift centroids even when assignments are unchanged.
_EPSILON = 1e-12


def predict_movement_types(movements: DataFrame) -> DataFrame:
    """Predict a type for unclassified movements, and for the latest year's classified ones as a held-out test set.

    Trains Naive Bayes on the earlier years. The features are the description's tokens, plus one
    token for the amount's order of magnitude.
    """
    movement_type = col("tipo_movimiento")
    is_classified = movement_type != UNCLASSIFIED
    staged, years = stage_with_metrics(
        movements.select("linea", "anio", "tipo_movimiento", "descripcion", "monto"),
        latest=F.max("anio"),
        **{
            name: F.min(when(movement_type == name, col("anio")))
            for name in MOVEMENT_TYPES
        },
    )
    labels = [
        name
        for name in MOVEMENT_TYPES
        if years[name] is not None and years[name] < years["latest"]
    ]
    is_training = is_classified & (col("anio") < lit(years["latest"]))
    magnitude_token = concat(lit("$"), floor(2 * log1p("monto")).cast("string"))
    tokens = array_append(
        split(normalize_text("descripcion"), r"[^\p{L}]+"), magnitude_token
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    features = hashing_tf.transform(staged.withColumn("words", tokens))

    inference_df = features.filter(~is_training)
    if labels:
        train_df = features.filter(is_training).withColumn(
            "label", array_position(lit(labels), movement_type) - 1
        )
        inference_df = (
            NaiveBayes(smoothing=_SMOOTHING).fit(train_df).transform(inference_df)
        )
        predicted = get(lit(labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    else:
        predicted = lit(None).cast("string")
        confidence = lit(None).cast("double")
    role = when(is_classified, "TEST").otherwise("UNKNOWN")
    return inference_df.select(
        "linea",
        role.alias("role"),
        movement_type,
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )


def cluster_accounts(movements: DataFrame) -> DataFrame:
    """Compute each account's movement type distribution and assign it to one of four k-means clusters.

    Centroids are initialized to one-hot vectors, so the clusters stay interpretable and are at least
    as tight as grouping accounts by their most frequent type. MLlib's k-means does not accept initial
    centroids. Iterates until the centroids converge.
    """
    share_columns = [f"{movement_type}_share" for movement_type in MOVEMENT_TYPES]
    features = stage(
        movements.filter(col("tipo_movimiento") != UNCLASSIFIED)
        .groupBy("cuenta_id")
        .agg(
            count("*").alias("movements"),
            *(
                (count_if(col("tipo_movimiento") == movement_type) / count("*")).alias(
                    column
                )
                for movement_type, column in zip(MOVEMENT_TYPES, share_columns)
            ),
        )
    )
    centroids = [
        [float(column == hot_column) for column in share_columns]
        for hot_column in share_columns
    ]
    max_shift = math.inf
    while max_shift > _EPSILON:
        cluster_means = (
            features.groupBy(_nearest_centroid(share_columns, centroids))
            .avg(*share_columns)
            .collect()
        )
        max_shift = max(
            (math.dist(centroids[cluster], mean) for cluster, *mean in cluster_means),
            default=0,
        )
        for cluster, *mean in cluster_means:
            centroids[cluster] = mean
    return features.withColumn("segment", _nearest_centroid(share_columns, centroids))


def _nearest_centroid(columns: list[str], centroids: list[list[float]]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(columns, centroid)
        )
        for centroid in centroids
    )
    distances = expr(f"array({', '.join(distance_exprs)})")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
