"""Mix sources to target weights by repeating whole documents.

Every source gets a target size from its weight. A document of a source whose
target is ``rate`` times its size appears floor(rate) times, and once more with
a probability equal to the fraction. That draw is a hash of the document's key
and a seed, so reruns and restarted tasks agree. One seed out of ``SEEDS`` is
chosen for each source, the one whose draws bring it nearest its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.text import packed, unpacked, word_count
from chatpulse.operators.ordered import row_index
from chatpulse.sources.sinks import land

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2.0
SEEDS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Rows (source, source_size, target) from rows (source, size).

    Sources in code-point order, null last, take the ``weights`` in turn, over
    and over. They split ``share`` times the total size by weight. None gets
    over ``most_repeats`` times its own size; what it leaves is split among the
    others in the same way, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = row_index(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = land(ranked.select("source", "source_size", weight.alias("weight"),
                                (F.col("source_size") * most_repeats).alias("most")), "mix-sources")
    wanted = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight, full = 0.0, -1
    while True:  # each turn fills at least one more source, or ends
        filled = F.col("most") <= F.col("weight") * per_weight
        row = ranked.agg(F.sum(F.when(filled, 1).otherwise(0)), F.sum(F.when(filled, F.col("most")).otherwise(0.0)),
                         F.sum(F.when(filled, 0.0).otherwise(F.col("weight")))).first()
        if row[0] is None or row[0] == full or not row[2]:
            break
        full, per_weight = row[0], (wanted - row[1]) / row[2]
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * per_weight).alias("target"))


def _draw(key: Column, seed: Column | int) -> Column:
    """A number from 0 to 1 that depends on ``key`` and ``seed`` alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``, the times the mix emits the row.

    Null and empty texts have size 0. Rows with equal keys get equal copies.
    Null keys share one draw. Columns with these names are replaced.
    """
    sized = docs.select(packed(docs), F.col(key).alias("key"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size"))
    sizes = land(sized.select("key", "source", "size"), "mix-sizes")
    targets = source_targets(sizes, weights, share, most_repeats)
    rates = land(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                    .otherwise(1.0)), "mix-rates")
    whole, part = F.floor("rate"), F.col("rate") - F.floor("rate")
    # one pass over the thin table tries all seeds; sums combine before the shuffle
    same = F.col("source").eqNullSafe(F.col("of"))
    renamed = rates.withColumnRenamed("source", "of").withColumnRenamed("target", "aim")
    tried = sizes.join(renamed, same).groupBy("of", "aim").agg(
        *(F.sum(F.col("size") * (whole + (_draw(F.col("key"), s) < part).cast("long"))).alias(f"s{s}")
          for s in range(SEEDS)))
    miss = [F.struct(F.abs(F.col(f"s{s}") - F.col("aim")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    seeds = tried.select(F.col("of").alias("named"), F.array_min(F.array(*miss))["seed"].alias("seed"))
    chosen = land(renamed.join(seeds, F.col("of").eqNullSafe(F.col("named"))).drop("named"), "mix-seeds")
    planned = sized.join(chosen, same).withColumn("target", F.col("aim")).withColumn(
        "copies", whole + (_draw(F.col("key"), F.col("seed")) < part).cast("long"))
    return unpacked(planned, ["size", "source_size", "target", "copies"])


def mix(docs: DataFrame, **how) -> DataFrame:
    """The mixed documents: the columns of ``docs``, each row as often as ``plan_mix`` says."""
    planned = plan_mix(docs.select(packed(docs), *(F.col(how.get(c, d)).alias(n) for c, d, n in (
        ("key", "doc_id", "_key"), ("text", "text", "_text"), ("source", "source", "_source")))),
        **{**how, "key": "_key", "text": "_text", "source": "_source"})
    again = planned.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return unpacked(again, [])
