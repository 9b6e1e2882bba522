"""Quality rules whose cutoffs control how many good documents they reject.

Each document gets a few measures, such as the share of symbols or of repeated words.  A rule rejects
documents above a cutoff.  For every stratum (language) the cutoffs are chosen on labelled documents:
of the good ones, k of n lie above a candidate cutoff, and the cutoff is admitted when the exact
binomial chance of seeing so few, were the true share of false rejections above the limit, is small
enough.  That chance is held against the error level divided by the number of strata, rules and
candidates (Bonferroni), so all admitted cutoffs keep their limit together with the stated
confidence.  The strictest admitted cutoff wins; a stratum with too few labels gets none.

Everything runs as SQL functions on the whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.llm.spans import bind
from emporia.llm.texts import read_documents

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: At most this share of a stratum's good documents may be rejected, by all rules together ...
FALSE_REJECTIONS = 0.02
#: ... except with this probability over the choice of labelled documents.
ERROR_LEVEL = 0.05
#: The measures with a rule, and the cutoffs tried for each.  They are fixed beforehand, not taken from the labels.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5],
    "dup_line_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
    "repeat_share": [0.02, 0.05, 0.1, 0.15],
    "mean_word_chars": [8.0, 10.0, 12.0, 15.0, 20.0, 40.0],
}


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five consecutive words that occurs twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(windows: Column) -> Column:
        # equal windows stand side by side once sorted
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda o, at, w: F.coalesce(F.get(o, at)["h"] == w["h"], F.lit(False))
        twice = bind(ordered, lambda o: F.filter(o, lambda w, at: same(o, at + 1, w) | same(o, at - 1, w)))
        places = F.array_sort(F.transform(twice, lambda w: w["i"]))
        reach = lambda p: F.transform(p, lambda i, at: F.least(F.coalesce(F.get(p, at + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(bind(places, reach), F.lit(0), lambda total, words: total + words)

    repeats = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeats).otherwise(0)


def measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, stratum, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) per document.

    A null or empty text has no words.  Lines without a word do not count.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        bind(lines, lambda found: F.struct(F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).alias("dup"))).alias("lines"),
    )
    counts = split.select(
        "doc_id",
        "stratum",
        *(
            count.cast("long").alias(name)
            for name, count in {
                "n_words": F.size("words"),
                "word_chars": F.length(F.array_join("words", "")),
                "n_symbols": F.col("n_symbols"),
                "n_lines": F.col("lines.n"),
                "n_dup_lines": F.col("lines.dup"),
                "n_repeat_words": repeated_words(F.col("words")),
            }.items()
        ),
    )
    return stage(counts, "measures")


def rule_values() -> dict[str, Column]:
    """The measures that rules cut, for a document with words."""
    return {
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
        "mean_word_chars": F.try_divide("word_chars", "n_words"),
    }


def base_failed() -> Column:
    """Too short, or made of repeats: rejected without any learned rule."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def log_factorial(n: Column) -> Column:
    """ln n!: exact to 20, then Stirling's series, which is right to all digits of a double."""
    m = F.greatest(n, F.lit(20)).cast("double")
    series = m * F.ln(m) - m + 0.5 * F.ln(2 * F.pi() * m) + 1 / (12 * m) - 1 / (360 * F.pow(m, F.lit(3))) + 1 / (1260 * F.pow(m, F.lit(5)))
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """The chance of k or fewer of n when each has the given chance; 1 where k is not below the mean.

    The terms fall from k downwards, so the sum ends where they no longer count.
    """
    top = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.ln(F.lit(share)) + (n - k) * F.ln(F.lit(1 - share)))
    terms = F.least(k, (20 * F.sqrt(n * share) + 100).cast("long"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, i: Column) -> Column:
        at = k - i + 1
        term = state["term"] * at / (n - at + 1) * ((1 - share) / share)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    summed = F.when(k > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), terms), start, add)["total"]).otherwise(1.0)
    return F.when(k >= n * share, 1.0).otherwise(top * summed)


def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, error_level: float = ERROR_LEVEL
) -> DataFrame:
    """(stratum, rule, cutoff): the strictest admitted cutoff of each rule in each stratum.

    ``labels`` has columns doc_id and quality (1 for good).  Documents the base rules reject do not
    count.  Rules without an admitted cutoff are missing.
    """
    good = measured.where(~base_failed()).join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    values = good.select("stratum", *(value.alias(rule) for rule, value in rule_values().items()))
    above = {(rule, cutoff): F.count_if(F.col(rule) > cutoff) for rule, cutoffs in CUTOFFS.items() for cutoff in cutoffs}
    tried = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), k.alias("k")) for (rule, cutoff), k in above.items()))
    counts = stage(values.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), tried.alias("tried")), "cutoff-counts")
    tests = max(counts.count(), 1) * len(above)
    chance = binomial_tail(F.col("k"), F.col("n"), false_rejections / len(CUTOFFS))
    admitted = counts.select("stratum", "n", F.inline("tried")).where(chance <= error_level / tests)
    return admitted.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The measured documents with ``base_failed`` and ``kept``."""
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rejected = [F.coalesce(value > F.try_element_at("cutoffs", F.lit(rule)), F.lit(False)) for rule, value in rule_values().items()]
    passes = ~F.greatest(*rejected)
    same = measured["stratum"].eqNullSafe(by_stratum["stratum"])
    joined = measured.join(by_stratum, same, "left").select(measured["*"], "cutoffs")
    return joined.select("*", base_failed().alias("base_failed"), (~base_failed() & passes).alias("kept")).drop("cutoffs")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures, and whether the base rules and the chosen cutoffs keep it."""
    measured = measures(read_documents(spark, sf_dir))
    cutoffs = choose_cutoffs(measured, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
