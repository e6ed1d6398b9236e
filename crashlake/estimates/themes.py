"""Unsupervised discovery of recurring themes in crash narratives.

A narrative covers several topics: where the flight was, what went wrong, what happened afterwards.
Clustering is therefore done at the sentence level, so that each theme covers a single topic.
K-means runs with far more clusters than there are themes to keep unrelated sentences apart, and
clusters with similar words are then merged, so the data determines the number of themes. Feature
hashing avoids a vocabulary limit, and only the fixed-size centroids are collected to the driver.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from crashlake.estimates.traits import tokenize
from crashlake.functions.basics import is_non_empty
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.operators.top import top_n_per_group
from crashlake.schemas import DOUBLE, INT, LONG, TEXT, columns
from crashlake.scratch import pin, pin_with_count
from crashlake.sources.tables import empty_dataframe
from crashlake.warehouse.curation import read_crashes

SENTENCE_PATTERN = r"[^.!?]++"
N_FEATURES = 1 << 13
N_CLUSTERS = 100
MAX_ITERATIONS = 10
# Minimum mean cosine similarity between centroids for two groups of clusters to be merged.
MERGE_SIMILARITY = 0.15
N_LABEL_WORDS = 5

THEME_SHARES_SCHEMA = columns(theme=TEXT, decade=INT, n_crashes=LONG, share=DOUBLE)


def merge_similar_clusters(centroids: np.ndarray) -> list[list[int]]:
    """Group the rows of ``centroids`` by average linkage and return the row indices of each group."""
    unit_vectors = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )
    groups = [[index] for index in range(len(centroids))]
    while True:
        means = np.array([unit_vectors[group].mean(axis=0) for group in groups])
        similarity = np.triu(means @ means.T, k=1)
        first, second = np.unravel_index(similarity.argmax(), similarity.shape)
        if similarity[first, second] < MERGE_SIMILARITY:
            return groups
        groups[first] += groups.pop(second)


def _tokenize_sentences(narratives: DataFrame) -> DataFrame:
    """Return each sentence's zero-based index (``place``), distinct non-stop ``words`` and their hash (``phrasing``).

    A narrative containing only full stops produces one row with no words, so that it is still counted.
    """
    indexed_sentence = posexplode_outer(
        regexp_extract_all("summary", lit(SENTENCE_PATTERN), 0)
    ).alias("place", "sentence")
    tokenized = narratives.select("report_id", "decade", indexed_sentence).withColumn(
        "all_words", tokenize("sentence")
    )
    filtered = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    ).transform(tokenized)
    words = array_distinct(sort_array("words")).alias("words")
    return filtered.select("report_id", "decade", "place", words).withColumn(
        "phrasing", xxhash64("words")
    )


def _cluster_phrasings(phrasings: DataFrame, n_narratives: int) -> DataFrame:
    """Cluster ``phrasings`` and add each row's merged cluster ID as ``group``.

    Term weights favour words that recur but are not ubiquitous. One-off names and boilerplate found in
    every narrative both get a weight close to zero, but always positive.
    """
    hashed = HashingTF(
        inputCol="words", outputCol="present", numFeatures=N_FEATURES, binary=True
    ).transform(phrasings)
    term_counts = hashed.select(
        Summarizer.sum(col("present"), col("count").cast("double"))
    ).first()[0]
    term_counts = np.clip(term_counts.toArray(), 1, n_narratives)
    weights = Vectors.dense(
        np.log(term_counts + 0.1) * np.log((n_narratives + 1) / term_counts)
    )
    weighted = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="weighted"
    ).transform(hashed)
    vectors = Normalizer(inputCol="weighted", outputCol="features").transform(weighted)
    model = KMeans(
        k=N_CLUSTERS, weightCol="count", maxIter=MAX_ITERATIONS, seed=0, solver="row"
    ).fit(vectors)
    merged = merge_similar_clusters(np.array(model.clusterCenters()))
    group_ids = [
        group
        for _, group in sorted(
            (cluster, members[0]) for members in merged for cluster in members
        )
    ]
    return model.transform(vectors).select(
        *phrasings.columns, lit(group_ids)[col("prediction")].alias("group")
    )


def _label_clusters(clustered: DataFrame) -> DataFrame:
    """Build a ``theme`` label for each ``group`` from its most frequent words."""
    word_counts = (
        clustered.withColumn("word", explode("words"))
        .groupBy("group", "word")
        .agg(F.sum("count").alias("n"))
    )
    top_words = top_n_per_group(
        word_counts, ["group"], [desc("n"), "word"], N_LABEL_WORDS
    )
    ranked_words = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy("group").agg(array_join(ranked_words, " ").alias("theme"))


def compute_theme_shares(crashes: DataFrame) -> DataFrame:
    """Count crashes per theme and decade, with their share of that decade's crashes that have a narrative.

    Each sentence with a non-stop word is assigned one theme, regardless of position. Narratives are scanned once.
    """
    sentences = pin(_tokenize_sentences(crashes.filter(is_non_empty("summary"))))
    phrasings, n_phrasings = pin_with_count(
        sentences.filter(size("words") > 0).groupBy("phrasing", "words").count()
    )
    if not n_phrasings:
        return empty_dataframe(crashes.sparkSession, THEME_SHARES_SCHEMA)
    first_sentences = sentences.filter(zeroifnull("place") == 0)
    clustered = pin(_cluster_phrasings(phrasings, first_sentences.count()))
    # Safe to broadcast: there is at most one label per cluster.
    themes = pin(
        clustered.join(broadcast(_label_clusters(clustered)), "group").select(
            "phrasing", "theme"
        )
    )
    mentions = skew_aware_join(
        sentences.drop("words"), (themes, ["phrasing"]), spread_by="report_id"
    )
    theme_counts = mentions.groupBy("theme", "decade").agg(
        count_distinct("report_id").alias("n_crashes")
    )
    with_totals = lookup_join(
        theme_counts,
        first_sentences.groupBy("decade").agg(count("*").alias("n_narrated")),
        ["decade"],
    )
    return with_totals.withColumn("share", col("n_crashes") / col("n_narrated")).select(
        THEME_SHARES_SCHEMA.names
    )


def crash_cause_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring causes and circumstances in the narratives, labelled by top words and counted by decade."""
    return compute_theme_shares(read_crashes(spark, data_dir))
