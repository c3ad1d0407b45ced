"""Word counts and vocabulary statistics.

Counts are aggregated map-side before the shuffle, so very common words and very large files do
not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    lower,
    pmod,
    posexplode,
    spark_partition_id,
)

from batchmine.functions.evaluation import prevent_inlining
from batchmine.functions.text import WORD_PATTERN, words
from batchmine.plans.lineage import checkpoint, snapshot
from batchmine.plans.lookups import lookup
from batchmine.plans.ranking import rank_with_running_share, top_shares_per_group
from batchmine.plans.settings import shuffle_partitions
from batchmine.plans.small import grand_total

# Words excluded from counts unless the caller provides its own stop words.
DEFAULT_STOP_WORDS = ("the", "to", "and", "in")

# A frequent-items sketch that tracks M words has a count error of at most this factor times N / M.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256


def tokenize(
    df: DataFrame, text_col: str = "value", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Explode each text into one row per lowercase ``word``, with its 1-based ``position``."""
    exploded = df.select(
        "*", posexplode(words(text_col, pattern)).alias("_index", "_word")
    ).drop(text_col)
    return exploded.withColumns(
        {"position": col("_index") + 1, "word": col("_word")}
    ).drop("_index", "_word")


def remove_stop_words(
    df: DataFrame,
    word_col: str = "word",
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Filter out stop words. Values in ``word_col`` must be lowercase; ``stop_words`` may be in any case."""
    return df.where(~col(word_col).isin([word.lower() for word in stop_words]))


def word_count(
    df: DataFrame,
    text_col: str = "value",
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of every word that is not a stop word: ``(*by, word, count)``."""
    tokens = remove_stop_words(
        tokenize(df.select(*by, text_col), text_col), "word", stop_words
    )
    return tokens.groupBy(*by, "word").count()


def word_count_by_stop_list(
    df: DataFrame, text_col: str, stop_lists: DataFrame
) -> DataFrame:
    """Count non-stop words for each list in ``stop_lists (list_name, word)``: ``(list_name, word, count)``.

    Words are counted once, then each list is applied to the vocabulary. The vocabulary is hashed into
    buckets and the list names are replicated to each bucket, so neither has to fit on one machine.
    """
    buckets = shuffle_partitions(df.sparkSession)
    names = (
        stop_lists.select("list_name")
        .distinct()
        .withColumn("part", expr(f"explode(sequence(0, {buckets - 1}))"))
    )
    stop_words = stop_lists.select("list_name", lower("word").alias("word"))
    counts = word_count(df, text_col, stop_words=()).withColumn(
        "part", pmod(F.hash("word"), lit(buckets))
    )
    counts_per_list = counts.join(names, "part").select("list_name", "word", "count")
    return counts_per_list.join(stop_words, ["list_name", "word"], "left_anti")


def collocations(
    df: DataFrame,
    text_col: str = "value",
    minimum_count: int = 5,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Find bigrams that occur more often than expected by chance: ``(first_word, second_word, count, lift)``.

    Bigrams containing a stop word are dropped before counting. Lift is the ratio of a bigram's observed
    count to the count expected from its words' marginal counts in the first and second positions.
    """
    cols = ["first_word", "second_word"]
    tokenized = df.select(prevent_inlining(words(text_col)).alias("words"))
    pairs = (
        tokenized.selectExpr("inline(arrays_zip(words, slice(words, 2, size(words))))")
        .toDF(*cols)
        .dropna()
    )
    filtered = remove_stop_words(
        remove_stop_words(pairs, cols[0], stop_words := list(stop_words)),
        cols[1],
        stop_words,
    )
    counts = snapshot(filtered.groupBy(*cols).count(), total=F.sum("count"))
    frequent = joined = counts.rows.where(col("count") >= minimum_count)
    for word_col in cols:
        marginals = checkpoint(
            counts.rows.groupBy(word_col).agg(F.sum("count").alias(f"{word_col}_count"))
        )
        joined = lookup(joined, marginals, [word_col], keys_from=frequent)
    # Cast to decimal because products of counts can overflow 64-bit integers.
    observed = col("count").cast("decimal(18)") * lit(counts.metrics["total"]).cast(
        "decimal(18)"
    )
    expected = col("first_word_count").cast("decimal(18)") * col(
        "second_word_count"
    ).cast("decimal(18)")
    lift = observed.cast("double") / expected.cast("double")
    return joined.where(observed > expected).select(*cols, "count", lift.alias("lift"))


def top_words(
    df: DataFrame,
    text_col: str,
    by: str,
    limit: int = 10,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Return the most frequent words in each group: ``(by, rank, word, count, share)``."""
    counts = word_count(df, text_col, stop_words, [by])
    return top_shares_per_group(counts, by, "count", "word", limit).select(
        by, "rank", "word", "count", "share"
    )


def frequency_distribution(counts: DataFrame) -> DataFrame:
    """Compute a histogram of word frequencies: ``(frequency, words, probability)``."""
    histogram = counts.groupBy(col("count").alias("frequency")).agg(
        count("*").alias("words")
    )
    return histogram.withColumn(
        "probability", col("words") / grand_total(histogram, "words")
    )


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Add each word's frequency ``rank`` and ``coverage``, the cumulative share of tokens up to that rank."""
    ranked = rank_with_running_share(counts, [desc("count"), "word"], "count")
    return ranked.withColumnRenamed("running_share", "coverage")


def stop_word_candidates(
    df: DataFrame,
    text_col: str,
    file_col: str,
    stop_lists: DataFrame,
    min_file_share: float = 0.5,
) -> DataFrame:
    """Find words that appear in at least ``min_file_share`` of all files: ``(word, files, count, listed)``.

    ``listed`` indicates whether the word is already in one of the ``stop_lists``.
    """
    total_files = df.agg(count_distinct(file_col)).scalar()
    known_stop_words = stop_lists.select(
        lower("word").alias("word"), lit(True).alias("listed")
    ).distinct()
    return (
        word_count(df, text_col, stop_words=(), by=[file_col])
        .groupBy("word")
        .agg(count("*").alias("files"), F.sum("count").alias("count"))
        .where(col("files") >= total_files * min_file_share)
        .join(known_stop_words, "word", "left")
        .fillna({"listed": False})
    )


def approx_frequent_words(
    df: DataFrame,
    text_col: str,
    min_share: float = 0.001,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Estimate which words make up at least ``min_share`` of all tokens: ``(word, estimated_count)``.

    Each task builds a fixed-size frequent-items sketch. Only the sketches are shuffled, and they
    are merged in two stages. The estimation error is less than ``min_share / 4`` of the total token
    count, so no frequent word is missed and no word with a share below ``min_share / 2`` is
    reported.
    """
    tolerance = min_share / 4
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / tolerance)
    tokens = remove_stop_words(
        tokenize(df.select(text_col), text_col), "word", stop_words
    )
    sketches = tokens.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(word, {sketch_size})").alias("sketch"),
        count("*").alias("total"),
    )
    # Combining zero sketches raises an error. A dummy grouping key makes empty input produce no rows instead.
    merged = sketches.groupBy(col("total") > 0).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged.select(
            "total", inline(expr(f"approx_top_k_estimate(sketch, {sketch_size})"))
        )
        .where(col("count") >= col("total") * (min_share - tolerance))
        .select(col("item").alias("word"), col("count").alias("estimated_count"))
    )
