"""Rules for single documents, and verdicts on whole hosts.

A document fails by itself if it has too few words or mostly repeats itself. A host fails if so many
of its documents do that the rest can't be trusted either. Rates of small hosts are shrunk towards
the rate of all hosts by a beta prior that is estimated from the hosts themselves, and a host is
only rejected if its rate lies above the limit with a margin for chance. So one bad page doesn't
condemn a small host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import bind
from tessera.session import shared_dir

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three that occurs twice or more in the text."""
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1), p + 3) - p))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def marked(pairs: Column) -> Column:
        again = F.filter(pairs, lambda e, k: F.coalesce(F.get(pairs, k - 1)["h"] == e["h"], F.lit(False))
                         | F.coalesce(F.get(pairs, k + 1)["h"] == e["h"], F.lit(False)))
        return bind(F.sort_array(F.transform(again, lambda e: e["i"])), covered)

    def count(hashes: Column) -> Column:
        # most texts repeat nothing, and are done after one pass
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            bind(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), marked))

    return bind(windows, count)


def rule_counts(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).alias("n_repeat_words")))


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat: int = 50,
                    max_host_rate: float = 0.5, margin: float = 3.0) -> DataFrame:
    """Judges every document by its own text and by its host.

    Takes doc_id, text and the ``host`` column; other columns are ignored. Returns one row per input
    row: doc_id, the counts of :func:`rule_counts`, base_failed (fewer than ``min_words`` words, or more
    than ``max_repeat`` % of them repeated), host_rate (the host's shrunk rate of failures) and kept.

    A host is rejected if its rate less ``margin`` standard deviations exceeds ``max_host_rate``. Documents
    without a host are judged by their own text alone. Repeated rows are judged, and count, one by one.
    """
    shared_dir(docs.sparkSession)
    counts = docs.select("doc_id", F.col(host).cast("string").alias("host"), rule_counts(F.col("text")).alias("c")).select(
        "doc_id", "host", "c.*").withColumn("base_failed", (F.col("n_words") < min_words)
                                            | (100 * F.col("n_repeat_words") > max_repeat * F.col("n_words"))).checkpoint()
    hosts = counts.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("bad"))
    rate = F.col("bad") / F.col("n")
    whole = hosts.agg(F.sum("bad") / F.sum("n"), F.var_samp(rate), F.avg(1 / F.col("n"))).first()
    mean, spread, noise = (float(x or 0) for x in whole)
    between = max(spread - mean * (1 - mean) * noise, 1e-6)  # variance between hosts beyond that of small samples
    weight = min(max(mean * (1 - mean) / between - 1, 2.0), 1e6)
    total = F.col("n") + weight
    shrunk = (F.col("bad") + weight * mean) / total
    verdicts = hosts.select("host", shrunk.alias("host_rate"),
                            (shrunk - margin * F.sqrt(shrunk * (1 - shrunk) / total) > max_host_rate).alias("host_failed"))
    return counts.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate",
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"))
