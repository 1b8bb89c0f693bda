"""Suggest sources for names that match no rule, using keywords learned from the names that do match.

A *keyword* is a token that is common in the names of one source, or a few related ones, and rare in
all others. Unmatched names are fuzzy-matched against the keywords, ignoring separators and case and
allowing one typo. Each match adds to the score of the keyword's sources, and the top-scoring source is
suggested. Names with no keyword get no suggestion: most are new channels rather than misspelt existing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.audits.source_names import classified_names
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.operators.picking import keep_last
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import SOURCE_RULES

# A token is associated with a source if it occurs in this share of its names, at MIN_LIFT times the rate in other names.
MIN_COVERAGE = 0.25
MIN_LIFT = 3
# A token is a keyword if at least this share of the names containing it belong to its associated sources.
MIN_PRECISION = 0.6

# Tokens of at least this length may match with one typo, at a discounted score. Shorter ones must match exactly.
MIN_FUZZY_MATCH_LENGTH = 5
TYPO_DISCOUNT = 0.85


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase alphabetic tokens plus concatenated bigrams: `my_target` also yields `mytarget`."""
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"\p{L}+"), 0)
    bigrams = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.size(tokens)),
        lambda token, next_token: F.concat(token, next_token),
    )
    return F.array_union(tokens, F.array_compact(bigrams))


def with_spelling_variants(words: DataFrame) -> DataFrame:
    """Explode each `word` into hashed `spelling` variants: the word itself and each single-character deletion.

    Words that differ by one insertion, deletion, substitution or transposition share a variant, so fuzzy
    matches can be found with an equi-join instead of a cross join.
    """
    delete_positions = (
        f"sequence(0, if(length(word) >= {MIN_FUZZY_MATCH_LENGTH}, length(word), 0))"
    )
    variant_hashes = f"transform({delete_positions}, i -> xxhash64(if(i = 0, word, overlay(word PLACING '' FROM i FOR 1))))"
    return words.withColumn(
        "spelling", F.explode(F.array_distinct(F.expr(variant_hashes)))
    )


def learn_keywords(labelled_df: DataFrame) -> DataFrame:
    """Learn keywords from distinct names labelled with their source, returning one row per `word` and `source`.

    `precision` is the share of names containing the word that belong to the source.
    """
    names_per_source = labelled_df.groupBy("source").agg(
        F.count("*").alias("source_names")
    )
    words = labelled_df.select(
        "source", F.explode(tokenize_name(F.col("name"))).alias("word")
    )
    counts = words.groupBy("word", "source").count()
    word_window = Window.partitionBy("word")
    # Smooth both rates so that a source with only one or two names cannot turn a common word into a keyword.
    source_rate = "count / (source_names + 2)"
    background_rate = (
        f"(word_names - count + 1) / ({labelled_df.count()} - source_names + 2)"
    )
    return (
        salted_join(counts, names_per_source, ["source"], "inner")
        .withColumn("word_names", F.sum("count").over(word_window))
        .filter(
            f"count >= {MIN_COVERAGE} * source_names AND {source_rate} >= {MIN_LIFT} * {background_rate}"
        )
        .withColumn("precision", F.col("count") / F.col("word_names"))
        .withColumn("joint_precision", F.sum("precision").over(word_window))
        .filter(F.col("joint_precision") >= MIN_PRECISION)
        .select("word", "source", "precision")
    )


def suggest_sources(unmatched_df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the best `suggested_source` for each `name`, with its `confidence` and top-scoring `keyword`.

    The confidence is the probability that at least one of the source's keyword matches is correct (noisy-OR).
    """
    keyword_variants = with_spelling_variants(keywords).withColumnsRenamed(
        {"word": "keyword", "source": "suggested_source"}
    )
    name_variants = with_spelling_variants(
        unmatched_df.select(
            "name", F.explode(tokenize_name(F.col("name"))).alias("word")
        )
    )
    match_score = F.col("precision") * F.when(
        F.col("word") == F.col("keyword"), 1.0
    ).otherwise(TYPO_DISCOUNT)
    source_scores = (
        salted_join(name_variants, keyword_variants, ["spelling"], "inner")
        .groupBy("name", "suggested_source", "keyword")
        .agg(F.max(match_score).alias("support"))
        .groupBy("name", "suggested_source")
        .agg(
            F.round(1 - F.product(1 - F.col("support")), 6).alias("confidence"),
            F.max(F.struct("support", "keyword"))["keyword"].alias("keyword"),
        )
    )
    best_matches = keep_last(
        source_scores, ["name"], ["confidence", "keyword", "suggested_source"]
    )
    return unmatched_df.join(best_matches, "name", "left").select(
        *unmatched_df.columns, "suggested_source", "confidence", "keyword"
    )


def tracker_source_suggestions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return every tracker name and UTM tag that matches no rule, with its most likely source, if any."""
    funnel = Funnel.open(spark, data_dir, calendar)
    names = classified_names(funnel).withColumn(
        "source", F.coalesce("conversion_source", "click_source")
    )
    names = materialize(names.select("kind", "name", "row_count", "source"), "names")
    # Each source's own code is also a keyword, even if it has not appeared in any name yet.
    code_keywords = funnel.tables[SOURCE_RULES].select(
        F.regexp_replace(F.lower("source"), r"\P{L}", "").alias("word"),
        "source",
        F.lit(1.0).alias("precision"),
    )
    keywords = learn_keywords(names.filter(F.col("source").isNotNull())).unionByName(
        code_keywords.distinct()
    )
    return suggest_sources(
        names.filter(F.col("source").isNull()).drop("source"), keywords
    )
