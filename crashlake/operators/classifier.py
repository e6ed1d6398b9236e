"""Predict class probabilities from sets of tags using logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from crashlake.scratch import new_scratch_folder, pin

# Feature hashing keeps the model size fixed regardless of tag cardinality and handles unseen tags.
NUM_HASH_FEATURES = 2**14
# Regularisation strength, in examples: a tag needs roughly this many to get a significant coefficient.
PRIOR_EXAMPLES = 10
MAX_ITERATIONS = 30


def predict_class_probabilities(
    examples: DataFrame, inputs: DataFrame, n_classes: int
) -> DataFrame:
    """Train on the ``tags`` and zero-based ``label`` of ``examples``, then add ``probabilities`` to ``inputs``.

    Rows of ``examples`` are weighted by ``count``. One empty example per class is added as smoothing,
    which keeps every probability above 0 even without other training data.
    """
    hasher = HashingTF(
        inputCol="tags",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    labels = examples.sparkSession.range(n_classes, numPartitions=1).toDF("label")
    smoothing_rows = labels.withColumns(
        {"tags": array().cast("array<string>"), "count": lit(1)}
    )
    training = pin(
        hasher.transform(
            examples.select(smoothing_rows.columns).unionByName(smoothing_rows)
        ).drop("tags")
    )
    (n_examples,) = training.agg(F.sum("count")).first()
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_EXAMPLES / n_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    # Save and reload the model: a freshly fitted one references the session, which can break task serialisation.
    model_folder = new_scratch_folder(examples.sparkSession, "model")
    regression.fit(training).save(model_folder)
    scored = LogisticRegressionModel.load(model_folder).transform(
        hasher.transform(inputs)
    )
    return scored.select(
        *inputs.columns, vector_to_array(col("probability")).alias("probabilities")
    )
