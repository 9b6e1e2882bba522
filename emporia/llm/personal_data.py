"""Personal data in texts: fixed patterns, and bootstrapped contextual extraction.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  They then serve as
seeds: the two words before a seed are a lexical pattern, and every other string with a digit that
follows the same words is an instance of it.  Patterns and instances form a graph.  In each round a
pattern's confidence is the lower bound of the share of known identifiers among its instances, and
an instance becomes known when a confident pattern contains it.  After the last round, the instances
of confident patterns are reported as identifiers that no fixed pattern describes.

A pattern must beat the share of known identifiers among all instances, so words that merely stand
before every kind of string discover nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.llm.spans import SPAN, bind, find, listed, named, overlaps
from emporia.llm.texts import read_documents, replace_text

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: Strings that a context can tell to be identifiers: international numbers, and five characters or more with a digit.
CANDIDATE = r"(?<![\p{L}0-9@._/+-])(?:\+[0-9]++\x20?(?:\([0-9]++\)\x20?)?[0-9][0-9-]*[0-9]|(?=[\p{L}@._/+-]*+[0-9])[\p{L}0-9][\p{L}0-9@._/+-]{3,}[\p{L}0-9])"
#: The two words before a candidate; of longer words, as much as fits into this many characters.
CONTEXT, CONTEXT_CHARACTERS = r"(\S+\s+\S+)\s+$", 80
LEAST_CONFIDENCE = 0.7
#: Standard deviations between a pattern's share and its lower bound.
CAUTION = 3.0


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit: every second digit from the right counts double."""
    backwards = F.reverse(number)
    values = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: F.substring(backwards, i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def is_address(ip: Column) -> Column:
    """Whether every part of a dotted number is at most 255."""
    small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)
    return F.forall(F.split(ip, r"\."), small)


def base_spans(text: Column) -> dict[str, Column]:
    """Matches of the fixed patterns, by kind."""
    return {
        "email": find(text, EMAIL),
        "ip": F.filter(find(text, IP), lambda s: is_address(s["text"])),
        "card": F.filter(find(text, CARD), lambda s: F.when(F.length(digits(s["text"])).between(13, 19), passes_luhn(digits(s["text"]))).otherwise(False)),
        "phone": F.filter(find(text, PHONE), lambda s: F.length(digits(s["text"])).between(9, 15)),
    }


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, email, ip, card, phone, candidates): the matches in each whole text.

    Candidates carry their pattern, the lower-cased words before them with every digit as 0.
    """
    text = F.coalesce("text", F.lit(""))

    def with_pattern(span: Column) -> Column:
        before = text.substr(F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARACTERS)))
        words = F.regexp_extract(before, CONTEXT, 1)
        cut = F.when((words == "") & (span["start"] > CONTEXT_CHARACTERS), F.trim(before)).otherwise(words)
        pattern = F.regexp_replace(F.lower(cut), "[0-9]", "0")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["text"].alias("text"), pattern.alias("pattern"))

    found = base_spans(text) | {"candidates": F.transform(find(text, CANDIDATE), with_pattern)}
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), *(spans.alias(kind) for kind, spans in found.items()))


def lower_bound(known: str, n: str) -> Column:
    """Wilson's lower bound of a share."""
    share, z2 = F.col(known) / F.col(n), CAUTION**2 / F.col(n)
    return (share + z2 / 2 - F.sqrt(share * (1 - share) * z2 + z2**2 / 4)) / (1 + z2)


def confident_patterns(instances: DataFrame, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """(pattern) from (pattern, string, seed), by scoring the graph of patterns and instances in rounds.

    Known strings make patterns confident and these make more strings known, so the confident patterns
    only grow in number; the rounds end when a round adds none.
    Repeated occurrences count once; a string is a seed if any of its occurrences is.
    """
    edges = stage(instances.where(F.col("pattern") != "").groupBy("pattern", "string").agg(F.max("seed").alias("seed")), "edges")
    known = edges.groupBy("string").agg(F.max("seed").alias("known"))
    usual = edges.join(known, "string").agg(F.avg(F.col("known").cast("int"))).first()[0] or 0.0
    found = 0
    while True:
        shares = edges.join(known, "string").groupBy("pattern").agg(F.count_if("known").alias("known"), F.count(F.lit(1)).alias("n"))
        patterns = stage(shares.where(lower_bound("known", "n") > max(least_confidence, usual)).select("pattern"), "patterns")
        count = patterns.count()
        if count == found:
            return patterns
        found = count
        reached = edges.join(patterns.withColumn("confident", F.lit(True)), "pattern", "left")
        known = reached.groupBy("string").agg(F.max(F.col("seed") | F.coalesce("confident", F.lit(False))).alias("known"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, email, ip, card, phone, context) for every document, each kind an array of spans.

    ``context`` holds the identifiers that confident patterns discover outside the fixed patterns'
    matches.  A null or empty text has no spans; equal rows give equal rows.
    """
    scanned = stage(scan(docs), "scanned")
    known = F.concat(*(F.col(kind) for kind in KINDS))
    occurrences = F.transform("candidates", lambda c: F.struct(c["pattern"].alias("pattern"), c["text"].alias("string"), overlaps(c, known).alias("seed")))
    patterns = confident_patterns(scanned.select(F.inline(occurrences)))
    unseen = F.filter("candidates", lambda c: ~overlaps(c, known))
    rows = scanned.select("doc_id", "text_hash", F.inline(unseen)).join(patterns, "pattern", "left_semi").distinct()
    found = rows.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end", "text")).alias("context"))
    same = F.col("s.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("s.text_hash") == F.col("f.text_hash"))
    return scanned.alias("s").join(found.alias("f"), same, "left").select(
        "s.doc_id", "s.text_hash", *KINDS, F.coalesce("context", F.array().cast(SPAN)).alias("context")
    )


def all_spans() -> list[Column]:
    """The spans of each kind with their names, in order."""
    return [named(F.col(kind), kind, rank) for rank, kind in enumerate((*KINDS, "context"))]


def redacted(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with each piece of personal data replaced by its kind in brackets.

    Where spans overlap, the first stands and the rest of the others goes with it.
    """
    spans = F.array_sort(F.concat(*all_spans()))
    found = personal_spans(docs).select("doc_id", "text_hash", spans.alias("spans")).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_hash"))
    text = F.col("d.text")

    def cut(state: Column, span: Column) -> Column:
        kept = text.substr(state["end"] + 1, F.greatest(span["start"] - state["end"], F.lit(0)))
        label = F.when(span["start"] >= state["end"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), F.concat(state["parts"], F.array(F.concat(kept, label))).alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    clean = bind(F.aggregate("f.spans", start, cut), lambda s: F.concat(F.array_join(s["parts"], ""), text.substr(s["end"] + 1, F.length(text))))
    return replace_text(docs.alias("d").join(found.alias("f"), same, "left").select("d.*", F.when(F.col("f.spans").isNull(), text).otherwise(clean).alias("_clean")), "_clean")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the pattern matches, and all spans."""
    spans = all_spans()
    return personal_spans(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.concat(*spans[:-1]), "rank", "start"), 256).alias("base_sha256"),
        listed(F.concat(*spans), "rank", "start").alias("spans"),
    )
