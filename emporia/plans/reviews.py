"""Review analytics: scores by category, answer times, words, keyword search, audit samples and a
sentiment model over message text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.calendar import date_start_instant, hours_between
from emporia.functions.text import WORD_PATTERN, words
from emporia.lineage import materialize
from emporia.operators.quantiles import exact_percentiles
from emporia.plans import links
from emporia.plans.reference_sql import CATEGORIES, LINES
from emporia.sources.snapshot import lake_rows, read_extract
from emporia.specs import ORDER_REVIEWS

# Complaint words searched for by default.
COMPLAINT_TERMS = ("defeito", "atrasada", "recebi", "falsificado")


def scored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (review_id, order_id, review_score) with a score from 1 to 5."""
    return (
        read_extract(spark, root, "order_reviews")
        .select("review_id", "order_id", "review_score")
        .where(F.col("review_score").between(1, 5))
        .dropDuplicates()
    )


def review_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per English category of the reviewed order's lines: reviews, mean score, count per score."""
    order_cats = links.with_category(links.lines(spark, root).select("order_id", "product_id"), spark, root).select(
        "order_id", "category_english"
    ).dropDuplicates()
    r = scored_reviews(spark, root).join(order_cats, "order_id")
    return r.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        *[F.count_if(F.col("review_score") == s).alias(f"score_{s}") for s in range(1, 6)],
    )


def review_answer_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per score: reviews and exact p50, p90, p99 of hours from creation (UTC midnight) to answer."""
    r = lake_rows(spark, root, "order_reviews").where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull() & F.col("review_score").isNotNull()
    )
    hours = r.select("review_score", hours_between(date_start_instant("review_creation_date"), F.col("review_answer_timestamp")).alias("hours"))
    return exact_percentiles(hours, ["review_score"], "hours", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_col="reviews")


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (review_id, order_id, review_comment_message)."""
    return read_extract(spark, root, "order_reviews").select("review_id", "order_id", "review_comment_message").dropDuplicates()


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per word: total occurrences and messages containing it.

    Each message contributes its words (tagged as occurrences) and its distinct words (tagged as
    presence) through one explode, so both measures come from one map-side-combined aggregate and
    the work per message stays linear in its length.
    """
    m = messages(spark, root).where(F.col("review_comment_message").isNotNull()).select(words("review_comment_message").alias("w"))
    tagged = F.concat(
        F.transform("w", lambda x: F.struct(x.alias("word"), F.lit(False).alias("presence"))),
        F.transform(F.array_distinct("w"), lambda x: F.struct(x.alias("word"), F.lit(True).alias("presence"))),
    )
    exploded = m.select(F.explode(tagged).alias("t")).select("t.word", "t.presence")
    return exploded.groupBy("word").agg(
        F.count_if(~F.col("presence")).alias("occurrences"), F.count_if(F.col("presence")).alias("reviews")
    )


def review_keyword_search(spark: SparkSession, root: str, terms: tuple[str, ...] = COMPLAINT_TERMS) -> DataFrame:
    """(review_id, order_id, term) for each message containing a term as a whole word (any case)."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    m = messages(spark, root).where(F.col("review_comment_message").isNotNull()).withColumn("w", words("review_comment_message"))
    hits = m.select("review_id", "order_id", F.explode(F.filter(wanted, lambda t: F.array_contains(F.col("w"), t))).alias("term"))
    return hits.dropDuplicates()


def stratified_review_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of distinct scored reviews, each kept with probability ``fraction``.

    The draw is a seeded hash of the whole row, so it does not depend on partitioning or task
    order: the same seed and input always give the same sample, and every stratum (score) is
    sampled at the same rate.
    """
    r = lake_rows(spark, root, "order_reviews").where(F.col("review_score").between(1, 5))
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ORDER_REVIEWS.columns]), F.lit(scale))
    return r.where(draw < F.lit(int(fraction * scale)))


def key_in_test(key: str) -> F.Column:
    """Held-out rows: the key's last hex digit is 0, 1 or 2."""
    return F.substring(F.lower(F.col(key)), -1, 1).isin("0", "1", "2")


def review_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on word and word-pair TF-IDF of the message alone; label 1 for scores
    4-5.  Trained on rows outside the held-out keys, scored on the held-out rows."""
    ex = (
        read_extract(spark, root, "order_reviews")
        .select("review_id", "order_id", "review_score", "review_comment_message")
        .where(F.col("review_score").between(1, 5) & F.col("review_comment_message").isNotNull())
        .dropDuplicates()
        .withColumn("label", (F.col("review_score") >= 4).cast("int"))
    )
    tokens = RegexTokenizer(inputCol="review_comment_message", outputCol="tokens", pattern=WORD_PATTERN, gaps=False, toLowercase=True)
    bigrams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    tf1 = HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=1 << 14)
    tf2 = HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=1 << 14)
    idf1 = IDF(inputCol="tf1", outputCol="idf1", minDocFreq=2)
    idf2 = IDF(inputCol="tf2", outputCol="idf2", minDocFreq=2)
    assemble = VectorAssembler(inputCols=["idf1", "idf2"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, elasticNetParam=0.0)
    pipeline = Pipeline(stages=[tokens, bigrams, tf1, tf2, idf1, idf2, assemble, lr])
    train = ex.where(~key_in_test("review_id"))
    test = ex.where(key_in_test("review_id"))
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")).transform(materialize))
    scored = model.transform(test)
    prob = _prob1()
    return scored.select(
        "review_id", "order_id", "label", (prob > 0.5).cast("int").alias("prediction"), prob.alias("probability")
    )


def _prob1() -> F.Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col("probability"))[1]


# --- reference SQL (DuckDB, over views named after the tables) -----------------------------

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
     oc AS (SELECT DISTINCT l.order_id, coalesce(c.category_english, 'unknown') AS category_english
            FROM {LINES} l LEFT JOIN {CATEGORIES} c ON l.product_id = c.product_id)
SELECT oc.category_english, count(*) AS reviews, avg(r.review_score) AS avg_score,
       {", ".join(f"count(*) FILTER (WHERE r.review_score = {s}) AS score_{s}" for s in range(1, 6))}
FROM r JOIN oc ON r.order_id = oc.order_id GROUP BY 1
"""

REVIEW_ANSWER_TIME_PERCENTILES_SQL = """
WITH h AS (SELECT review_score,
                  (epoch_us(review_answer_timestamp) - epoch_us(CAST(review_creation_date AS TIMESTAMP))) / 3600000000.0 AS hours
           FROM (SELECT DISTINCT * FROM order_reviews)
           WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL AND review_score IS NOT NULL)
SELECT review_score, count(*) AS reviews, quantile_cont(hours, 0.5) AS p50,
       quantile_cont(hours, 0.9) AS p90, quantile_cont(hours, 0.99) AS p99
FROM h GROUP BY 1
"""

_WORDS = "regexp_extract_all(lower(review_comment_message), '[\\p{L}\\p{N}]+')"

REVIEW_WORD_COUNTS_SQL = f"""
WITH m AS (SELECT DISTINCT review_id, order_id, review_comment_message FROM order_reviews WHERE review_comment_message IS NOT NULL),
     w AS (SELECT review_id, order_id, review_comment_message, unnest({_WORDS}) AS word FROM m)
SELECT word, count(*) AS occurrences, count(DISTINCT (review_id, order_id, review_comment_message)) AS reviews
FROM w GROUP BY 1
"""

REVIEW_KEYWORD_SEARCH_SQL = f"""
WITH m AS (SELECT DISTINCT review_id, order_id, review_comment_message FROM order_reviews WHERE review_comment_message IS NOT NULL),
     t AS (SELECT unnest([{", ".join(f"'{t}'" for t in COMPLAINT_TERMS)}]) AS term)
SELECT DISTINCT m.review_id, m.order_id, t.term
FROM m, t WHERE list_contains({_WORDS}, t.term)
"""
