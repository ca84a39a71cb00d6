"""Document fingerprints from closed syncmers.

A text is read as a sequence of words. Of all runs of ``RUN`` words, those are kept whose
smallest inner pair of words (by hash) is the first or the last pair of the run. Whether a
run is kept depends on nothing around it, so passages that two texts share leave the same
anchors in both, in the same order, wherever they stand. In any text at least one of
``RUN - 1`` neighbouring runs is kept, however repetitive the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 8
ALL_RUNS_BELOW = 2 * RUN - 2
# Blocks of scripts that put no spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, Tai, Balinese,
# Javanese, Chinese, Japanese, Yi, Tangut and Nushu.
UNSPACED = (
    r"\u0E00-\u109F\u1780-\u17FF\u1950-\u19FF\u1A20-\u1AAF\u1B00-\u1B7F\u2E80-\u2FDF\u3005-\u3007\u3021-\u312F\u3190-\u31FF"
    r"\u3400-\uA4CF\uA980-\uA9FF\uAA60-\uAADF\uF900-\uFAFF\uFF66-\uFF9F\x{16FE0}-\x{18DFF}\x{1AFF0}-\x{1B2FF}\x{20000}-\x{3FFFF}"
)
# Each character of those scripts is a word, so that words do not depend on how far the last space is.
# Any other word of more than 16 characters counts as several. The first range only saves time for common letters.
WORD = rf"[!-\u0DFF[^\x20\x09-\x0D{UNSPACED}]]{{1,16}}|[{UNSPACED}]"
QUANTILES = 64
BUCKET_ROWS = 2000
MOST_RANGES = 1 << 16


def with_anchors(rows: DataFrame, text: str, anchors: str) -> DataFrame:
    """Add the text's distinct anchors, 32-bit hashes in text order, as column ``anchors``.

    A text of fewer than ``RUN`` words has one anchor for the whole of it, a null text or one
    without words has none. A text of fewer than ``ALL_RUNS_BELOW`` words can be too short for a
    chosen run, so all its runs are anchors.
    """
    found = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    hashed = rows.withColumn("_words", F.transform(found, lambda w: F.hash(w)))
    word = F.col("_words")
    paired = hashed.withColumn("_pairs", F.transform(word, lambda w, i: F.hash(w, F.get(word, i + 1))))
    pair = F.col("_pairs")
    inner = RUN - 1  # pairs in a run

    def anchor(first: Column, i: Column) -> Column:
        own = [first, *[F.get(pair, i + k) for k in range(1, inner)]]
        least = F.least(*own)
        return F.when((F.size(word) < ALL_RUNS_BELOW) | (least == own[0]) | (least == own[-1]), F.hash(*own[::2]))

    runs = F.array_compact(F.transform(F.slice(pair, 1, F.greatest(F.size(pair) - inner, F.lit(0))), anchor))
    chosen = F.when(F.size(word) >= RUN, F.array_distinct(runs)).when(F.size(word) > 0, F.array(F.hash(word))).otherwise(F.array().cast("array<int>"))
    return paired.withColumn(anchors, chosen).drop("_words", "_pairs")


def fingerprint(anchors: Column) -> Column:
    """The anchors as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors over all anchors of two texts, 0 to 1; 1 for two texts without words."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher ``key``; the last row gets the first one's.

    Rows with a null key come first; among rows with equal keys the order follows ``columns``.
    Rows are dealt into ranges of about BUCKET_ROWS keys, at most MOST_RANGES of them, by quantiles of the key. The first row of
    each range is also sent to the range before it, so that no range has to see another.
    """
    keyed = rows.withColumn("_key", F.coalesce(F.col(key), F.lit(-(2**63)).cast("long")))
    stats = keyed.agg(F.count(F.lit(1)), F.percentile_approx("_key", [k / QUANTILES for k in range(QUANTILES + 1)], 10_000)).first()
    bounds = sorted(set(stats[1] or [0]))
    each = min(MOST_RANGES // QUANTILES, max(1, stats[0] // QUANTILES // BUCKET_ROWS))
    limits = F.array(*[F.lit(b).cast("long") for b in bounds])
    below = F.size(F.filter(limits, lambda b: b <= F.col("_key")))
    low, high = F.get(limits, below - 1).cast("double"), F.get(limits, below).cast("double")
    share = F.coalesce((F.col("_key").cast("double") - low) / (high - low), F.lit(0.0))
    dealt = keyed.withColumn("_range", (below * each + F.least(F.floor(share * each), F.lit(each - 1))).cast("long"))

    heads = dealt.groupBy("_range").agg(F.min("_key").alias("_key"))  # at most MOST_RANGES rows
    order = Window.orderBy("_range")
    before = heads.select("_key", F.coalesce(F.lag("_range").over(order), F.max("_range").over(Window.partitionBy())).alias("_before"))
    own, copy = F.struct(F.col("_range").alias("at"), F.lit(False).alias("copy")), F.struct(F.col("_before").alias("at"), F.lit(True).alias("copy"))
    sent = dealt.join(F.broadcast(before), "_key", "left").withColumn(
        "_to", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    )
    ranged = Window.partitionBy("_to.at").orderBy("_to.copy", "_key", *columns)
    following = sent.withColumns({f"next_{c}": F.lead(c).over(ranged) for c in columns})
    return following.where(~F.col("_to.copy")).drop("_key", "_range", "_before", "_to")
