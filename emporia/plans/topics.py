"""What customers complain about: topics of bad reviews' messages, each described by its words.

Equal messages are clustered once, weighted by how often they occur, so a stock phrase that many
customers send costs as much as a rare one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.text import words
from emporia.lineage import materialize
from emporia.operators.ranking import top_k_per_group
from emporia.sources.snapshot import read_extract

TOPICS = 8
TOPIC_WORDS = 5
#: Starts of the clustering; the one with the most topics in use and then the closest messages counts.
SEEDS = (1, 2, 3)


def assign_topics(messages: DataFrame, topics: int = TOPICS) -> DataFrame:
    """(message, words, topic) for each distinct message, from (message, words, weight).

    Messages are near each other when they share rare words, whatever their length.  Messages without
    words fall into topic 0.
    """
    worded = messages.where(F.size("words") > 0)
    rest = messages.where(F.size("words") == 0).select("message", "words", F.lit(0).alias("topic"))
    if worded.isEmpty():
        return rest
    stages = [CountVectorizer(inputCol="words", outputCol="counts", binary=True), IDF(inputCol="counts", outputCol="weights"), Normalizer(inputCol="weights", outputCol="features")]
    vectors = materialize(Pipeline(stages=stages).fit(worded).transform(worded).select("message", "words", "features", F.col("weight").cast("double")))
    models = [KMeans(k=topics, seed=seed, weightCol="weight", predictionCol="topic").fit(vectors) for seed in SEEDS]
    best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    return best.transform(vectors).select("message", "words", "topic").union(rest)


def typical_words(rows: DataFrame, most: int = TOPIC_WORDS) -> DataFrame:
    """(topic, topic_words): the words whose share of the topic's rows most exceeds their share of all (topic, words, weight) rows."""
    total = rows.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    sizes = rows.groupBy("topic").agg(F.sum("weight").alias("size"))
    counts = rows.select("topic", "weight", F.explode(F.array_distinct("words")).alias("word")).groupBy("topic", "word").agg(F.sum("weight").alias("n"))
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("n_all"))
    # in whole numbers, so that equal shares are equal
    excess = F.col("n") * F.lit(total) - F.col("n_all") * F.col("size")
    found = counts.join(everywhere, "word").join(sizes, "topic").select("topic", "word", excess.alias("excess")).where("excess > 0")
    top = top_k_per_group(found, ["topic"], [F.desc("excess"), F.asc("word")], most, spread_col="word")
    listed = top.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda r: r["word"]).alias("topic_words"))
    return sizes.select("topic").join(listed, "topic", "left").select("topic", F.coalesce("topic_words", F.array().cast("array<string>")).alias("topic_words"))


def complaint_topics(spark: SparkSession, root: str) -> DataFrame:
    """(review_id, order_id, review_comment_message, topic, topic_words) for every distinct message of a review scored 1 or 2."""
    reviews = read_extract(spark, root, "order_reviews").where("review_score IN (1, 2) AND review_comment_message IS NOT NULL")
    rows = reviews.select("review_id", "order_id", "review_comment_message").distinct()
    messages = rows.groupBy(F.col("review_comment_message").alias("message")).agg(F.count(F.lit(1)).alias("weight")).withColumn("words", words("message"))
    assigned = materialize(assign_topics(messages).join(messages.select("message", "weight"), "message"))
    described = assigned.select("message", "topic").join(F.broadcast(typical_words(assigned)), "topic")
    return rows.join(described.withColumnRenamed("message", "review_comment_message"), "review_comment_message").select(
        "review_id", "order_id", "review_comment_message", "topic", "topic_words"
    )
