"""Mix sources to target weights by repeating documents a Poisson number of times.

A source's mean number of repetitions is its target share of the text over its present
share. Each document's own number comes from inverting the Poisson distribution at a
uniform value hashed from the document, so it's the same in every run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from ..operators.joins import join_lookup
from .frames import without

# Most sources whose rates are broadcast; more are joined by a salted shuffle.
BROADCAST_SOURCES = 50_000


def uniform(*columns: Column) -> Column:
    """A value in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0 ** -53)


def poisson(mean: str, uniform_value: str) -> Column:
    """The Poisson distribution with the given mean, inverted at a uniform value: how many
    of its cumulative probabilities don't exceed the value. Columns are given by name."""
    return F.expr(f"""aggregate(
        sequence(1, cast(ceil({mean} + 12 * sqrt({mean}) + 20) as int)),
        named_struct('n', 0, 'log_p', -{mean}, 'below', exp(-{mean})),
        (s, k) -> if(s.below > {uniform_value}, s, named_struct(
            'n', k,
            'log_p', s.log_p + ln({mean}) - ln(k),
            'below', s.below + exp(s.log_p + ln({mean}) - ln(k)))),
        s -> s.n)""")


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                     text: str = "text", total_scale: float = 1.0) -> DataFrame:
    """Mean repetitions per source: ``source``, ``rate``. The total amount of text is
    multiplied by ``total_scale``; a share of exp(-rate) of a source's documents gets no copy,
    so a higher scale keeps more of them.

    ``weights`` gives each source's target share, in any unit; sources that it lacks get
    none. By default all sources weigh the same. A null source is a source of its own, and
    has the key '' in ``weights``.
    """
    amounts = docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).agg(
        F.sum(F.coalesce(F.char_length(F.col(text)), F.lit(0)).cast("double")).alias("amount"))
    if weights is None:
        amounts = amounts.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        amounts = amounts.join(given, "source", "left").fillna(0.0, ["weight"])
    amounts = amounts.withColumn("weight", F.when(F.col("amount") > 0, F.col("weight")).otherwise(0.0))
    total = amounts.agg(F.sum("amount").alias("amount"), F.sum("weight").alias("weight")).first()
    scale = total_scale * (total.amount or 0.0) / (total.weight or 1.0)
    return amounts.select("source", F.when(F.col("amount") > 0, F.col("weight") * scale / F.col("amount")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 0,
                source: str = "source", text: str = "text", doc_id: str = "doc_id", total_scale: float = 1.0) -> DataFrame:
    """Repeat each document a Poisson number of times and shuffle the copies globally.

    Adds ``copy`` (int, from 1). The mean repetition is that of :func:`repetition_rates`;
    a document may get no copy. Rows with equal id and text get the same number. Documents
    of a source without any text have no copies. An existing column ``copy`` is replaced.
    """
    rates = repetition_rates(docs, weights, source, text, total_scale)
    held = without(docs, ["copy"])
    held = held.select(F.struct("*").alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                       F.col(doc_id).alias("id"), uniform(F.lit(seed), F.col(doc_id), F.col(text)).alias("u"))
    counted = (join_lookup(held, rates, ["source"], spread="u", max_rows=BROADCAST_SOURCES)
               .filter("rate > 0").withColumn("n", poisson("rate", "u")).filter("n > 0"))
    copies = counted.select("row", "id", "u", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    copies = copies.withColumn("place", F.xxhash64(F.lit(seed), "id", "u", "copy"))
    return copies.repartition("place").sortWithinPartitions("place").select("row.*", "copy")
