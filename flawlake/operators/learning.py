"""Train a text classifier on advisory descriptions to predict labels missing from the source.

The model is a logistic regression on binary bag-of-words features. Most words are uninformative, so it
is regularised towards sparse weights, with a penalty that decreases as the training set grows.

Only hash buckets seen in the training data get weights, and these stay on the executors until training ends.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    HashingTF,
    IndexToString,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.functions.records import description
from flawlake.functions.text import words
from flawlake.operators.regression import compute_block_count, fit_regression
from flawlake.operators.revisions import get_latest_records
from flawlake.schema import ID
from flawlake.session import cached

# Feature hashing means no word is dropped. Every task gets a copy of the model, so its size is
# capped at this many weights (16 MiB), at the cost of more hash collisions.
_MAX_WEIGHTS = 1 << 21
_FEATURES_PER_WORD = 4
_L1_RATIO = 0.3
_MAX_ITERATIONS = 25


def build_labelled_descriptions(
    advisories: DataFrame, label: Column, train_before: date
) -> DataFrame:
    """Return each advisory's ``label`` and ``words``.

    ``is_training`` marks labelled advisories last loaded before ``train_before``.
    """
    records = get_latest_records(
        advisories, "load_date", "summary", "details", "database_specific"
    )
    return records.withColumn("label", label).select(
        ID,
        "label",
        F.array_distinct(words(description())).alias("words"),
        (F.col("label").isNotNull() & (F.col("load_date") < F.lit(train_before))).alias(
            "is_training"
        ),
    )


def train_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a model for ``classify`` on rows with ``words`` and ``label``. Return ``None`` if the input is empty."""
    num_rows, num_labels = examples.agg(F.count("*"), F.count_distinct("label")).first()
    if not num_rows:
        return None
    all_words = examples.select(F.explode("words").alias("word"))
    num_tokens, vocab_size = all_words.agg(
        F.count("*"), F.approx_count_distinct("word")
    ).first()
    num_features = max(
        1, min(_FEATURES_PER_WORD * vocab_size, _MAX_WEIGHTS // num_labels)
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", binary=True, numFeatures=num_features
    )
    hashed = _with_buckets(examples, hashing_tf).select(
        "buckets", F.col("label").alias("taught")
    )
    with cached(
        hashed.repartition(compute_block_count(num_rows, num_tokens, num_labels))
    ) as training_data:
        indexer = StringIndexer(inputCol="taught", outputCol="class").fit(training_data)
        # Drop unused buckets, whose weights would stay 0. An empty vocabulary still needs one placeholder bucket.
        vectorizer = (
            CountVectorizer(
                inputCol="buckets", outputCol="features", vocabSize=num_features
            ).fit(training_data)
            if vocab_size
            else CountVectorizerModel.from_vocabulary(
                ["0"], inputCol="buckets", outputCol="features"
            )
        )
        vectorized = vectorizer.transform(indexer.transform(training_data))
        lr_model = fit_regression(
            vectorized,
            penalty=1 / math.sqrt(num_rows),
            lasso_share=_L1_RATIO,
            passes=_MAX_ITERATIONS,
        )
    return PipelineModel([indexer, hashing_tf, vectorizer, lr_model])


def classify(descriptions: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each description's ``predicted`` label and ``confidence``. Both are null if ``model`` is ``None``."""
    if model is None:
        null_value = F.lit(None)
        return descriptions.select(
            ID,
            "label",
            null_value.cast("string").alias("predicted"),
            null_value.cast("double").alias("confidence"),
        )
    indexer, hashing_tf, vectorizer, lr_model = model.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    scored = label_decoder.transform(
        lr_model.transform(
            vectorizer.transform(_with_buckets(descriptions, hashing_tf))
        )
    )
    return scored.select(
        ID,
        "label",
        "predicted",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _with_buckets(df: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    return hashing_tf.transform(df).withColumn(
        "buckets", F.unwrap_udt("hashed")["indices"].cast("array<string>")
    )
