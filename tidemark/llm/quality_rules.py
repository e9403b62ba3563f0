"""Quality rules: size, repetition, and how far a document's character and word use lies from its language's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize, read_table

# Classes of characters, each with a pattern for runs of everything outside it.
# All others (lower-case letters, scripts without case) are a class as well.
OUTSIDE = {
    "spaces": r"[^\x20\x09-\x0D]+",
    "symbols": r"[^#*$%&|<>]+",
    "capitals": r"\P{Lu}+",
    "digits": r"\P{Nd}+",
    "marks": r"""[^.,;:!?'"()\-]+""",
}

COMMON = 12  # words of each language whose shares are compared
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def characters_left(text: Column, outside: str) -> Column:
    """Number of characters once everything outside their class is gone."""
    return F.length(F.regexp_replace(text, outside, "")).cast("long")


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def common_words(documents: DataFrame) -> DataFrame:
    """(lang, common): the most frequent words of each language, counted over all its documents."""
    counted = (documents.where("lang IS NOT NULL").select("lang", F.explode(split_words(F.col("text"))).alias("word"))
               .groupBy("lang", "word").agg(F.count("*").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return (counted.withColumn("place", place).where(F.col("place") <= COMMON).groupBy("lang")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))),
                             lambda x: F.concat(F.lit(" "), x["word"], F.lit(" "))).alias("common")))


def text_counts(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, and the counts that the rules judge."""
    # Positions (from 1) of the 8-word runs found twice or more, in text order.
    repeated_at = """
        CASE WHEN size(array_distinct(runs)) < size(runs) THEN sort_array(transform(
          filter(sorted_runs, (x, k) -> x.h = get(sorted_runs, k - 1).h OR x.h = get(sorted_runs, k + 1).h),
          x -> x.at)) END"""
    texts = (
        documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(common_words(documents)), "lang", "left")  # one row for each language
        .withColumn("words", split_words(F.col("text")))
        .withColumn("lines", F.filter(F.split("text", "\n", -1), lambda x: F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")) != ""))
        .withColumn("runs", F.expr("CASE WHEN size(words) > 8 THEN transform(sequence(1, size(words) - 7), "
                                   "i -> xxhash64(slice(words, i, 8))) END"))
        .withColumn("sorted_runs", F.expr("CASE WHEN size(array_distinct(runs)) < size(runs) THEN "
                                          "array_sort(transform(runs, (h, i) -> struct(h, i AS at))) END"))
        .withColumn("repeated_at", F.expr(repeated_at)))
    separated = F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" "))
    chars = {name: characters_left(F.col("text"), outside) for name, outside in OUTSIDE.items()}
    counted = (
        texts.select(
            "doc_id", "lang", "common", F.length("text").cast("long").alias("n_chars"), "repeated_at",
            F.size("words").cast("long").alias("n_words"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            separated.alias("separated"), *[c.alias(name) for name, c in chars.items()])
        .withColumn("word_chars", F.col("n_chars") - F.col("spaces"))
        .withColumn("n_repeat_words", F.expr(
            "coalesce(aggregate(transform(repeated_at, (at, k) -> "
            "least(8, coalesce(get(repeated_at, k + 1) - at, 8))), 0, (a, x) -> a + x), 0)").cast("long"))
        .withColumn("chars", F.array(*chars, F.col("n_chars") - sum(F.col(c) for c in chars))))
    hits = [F.coalesce(((F.length("separated") - F.length(F.replace(F.col("separated"), F.get("common", F.lit(k)), F.lit(""))))
             / F.length(F.get("common", F.lit(k)))).cast("long"), F.lit(0).cast("long")) for k in range(COMMON)]
    counted = counted.withColumn("hits", F.array(*hits))
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars",
        F.col("symbols").alias("n_symbols"), "n_dup_lines", "n_repeat_words", "chars",
        F.when(F.col("common").isNotNull(), F.concat("hits", F.array(
            F.col("n_words") - F.aggregate("hits", F.lit(0).cast("long"), lambda a, x: a + x)))).alias("words"))


def distance(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as arrays of counts; null if one is missing."""
    return F.when(F.col(counts).isNotNull() & F.col(reference).isNotNull(), F.expr(f"""
        sqrt(greatest(0D, aggregate(zip_with(
          transform({counts}, x -> x / greatest(1D, aggregate({counts}, 0D, (a, y) -> a + y))),
          transform({reference}, x -> x / greatest(1D, aggregate({reference}, 0D, (a, y) -> a + y))),
          (p, q) -> (if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)) / 2),
          0D, (a, x) -> a + x)))"""))


def judge_documents(documents: DataFrame, max_char_distance: float = 0.2, max_word_distance: float = 0.3,
                    min_judged_words: int = 50) -> DataFrame:
    """Per document: its counts, whether the base rules reject it, both distances, and whether it is kept.

    The base rules reject texts of under 20 words and texts of which over 30 % of
    the words lie in 8-word runs found twice or more. Of the others, each is
    compared with the documents of its language that pass the base rules: the
    shares of character classes, and the shares of the language's most common
    words, which are counted over all its documents. Texts without a language are
    compared with the characters of all documents. Texts of under
    ``min_judged_words`` words say too little for a comparison and are kept.

    Odd input: a null text has no words and fails the base rules. Repeated rows
    are judged alike. Other columns are ignored.
    """
    counts = materialize(text_counts(documents), "text-counts").withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"))
    totals = [F.array(*[F.sum(F.get(c, F.lit(k))) for k in range(n)]).alias(f"usual_{c}")
              for c, n in (("chars", len(OUTSIDE) + 1), ("words", COMMON + 1))]
    passing = counts.where("NOT base_failed")
    usual = passing.where("lang IS NOT NULL").groupBy("lang").agg(*totals).unionByName(
        passing.agg(totals[0]).select(F.lit(None).cast("string").alias("lang"), "usual_chars"), allowMissingColumns=True)
    usual = usual.withColumnRenamed("lang", "lang_of")
    judged = (counts.join(F.broadcast(usual), F.col("lang").eqNullSafe(F.col("lang_of")), "left")  # one row for each language
              .withColumn("char_distance", distance("chars", "usual_chars"))
              .withColumn("word_distance", distance("words", "usual_words")))
    usual_use = (F.col("n_words") < min_judged_words) | (
        F.coalesce(F.col("char_distance") <= max_char_distance, F.lit(True))
        & F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & usual_use).alias("kept"), "char_distance", "word_distance")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every row of the documents table."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
