"""Interleaves sources so that every stretch of the result holds them in target proportions.

Each source is a periodic task in the sense of Pfair scheduling: with ``c`` of
the ``C`` blocks of a round, its block ``j`` is released at slot floor(j * C / c)
and due by slot ceil((j + 1) * C / c). Serving the earliest deadline among the
released blocks meets all deadlines, so no source is ever a whole block ahead
of or behind its share. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.numbering import number_rows


def earliest_deadline_first(blocks: Column) -> Column:
    """The source served in each slot of a round.

    ``blocks`` is an array with the number of blocks per source; the result
    lists source positions (0, 1, ...), one per slot.
    """
    total = F.aggregate(blocks, F.lit(0).cast("long"), lambda a, x: a + x)

    def serve(state: Column, slot: Column) -> Column:
        due = F.transform(blocks, lambda c, i: F.when(
            (state["done"][i] < c) & (F.floor(state["done"][i] * total / c) <= slot),
            F.struct(F.ceil((state["done"][i] + 1) * total / c).alias("deadline"), i.alias("i"))))
        chosen = F.array_min(F.filter(due, lambda x: x.isNotNull()))["i"]
        return F.struct(
            F.transform(state["done"], lambda d, i: F.when(i == chosen, d + 1).otherwise(d)).alias("done"),
            F.concat(state["order"], F.array(chosen)).alias("order"))

    start = F.struct(F.transform(blocks, lambda c: F.lit(0).cast("long")).alias("done"),
                     F.array().cast("array<int>").alias("order"))
    slots = F.when(total > 0, F.sequence(F.lit(0).cast("long"), total - 1)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(slots, start, serve)["order"]


def _plan(counts: DataFrame, block: int) -> DataFrame:
    """Where each source's blocks go: one row per source, stretch of rounds and block of a round.

    A round holds ``weight`` blocks of each source. Rounds are alike until a
    source runs out, so the plan has two stretches per source at most: the
    rounds before its last, partly filled one, and that one.
    """
    per_round = F.col("weight") * block
    sources = counts.select("src", "weight", "rows", F.floor(F.col("rows") / per_round).alias("full"),
                            (F.col("rows") % per_round).alias("rest"))
    ends = (sources.select(F.explode(F.array(F.lit(0).cast("long"), "full", F.col("full") + 1)).alias("first"))
            .distinct().agg(F.array_sort(F.collect_list("first")).alias("firsts")))
    listed = sources.agg(F.array_sort(F.collect_list(F.struct(
        F.col("src"), "weight", "full", "rest"))).alias("sources"))
    # Both have one row.
    stretches = (listed.withColumn("one", F.lit(1)).join(ends.withColumn("one", F.lit(1)), "one")
                 .select("sources", "firsts", F.posexplode("firsts").alias("stretch", "first"))
                 .withColumn("rounds", F.coalesce(
                     F.try_element_at("firsts", F.col("stretch") + 2) - F.col("first"), F.lit(1))))
    rows = F.transform("sources", lambda s: F.when(F.col("first") < s["full"], s["weight"] * block)
                       .when(F.col("first") == s["full"], s["rest"]).otherwise(0).cast("long"))
    stretches = (stretches.withColumn("of", rows)
                 .withColumn("round_rows", F.aggregate("of", F.lit(0).cast("long"), lambda a, x: a + x))
                 .withColumn("order", earliest_deadline_first(
                     F.transform("of", lambda n: F.ceil(n / block).cast("long")))))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("start", F.coalesce(
        F.sum(F.col("rounds") * F.col("round_rows")).over(earlier), F.lit(0)))
    slots = stretches.select("stretch", "first", "start", "round_rows", "sources", "of",
                             F.posexplode("order").alias("slot", "i"))
    before = Window.partitionBy("stretch").orderBy("slot")
    nth = F.row_number().over(Window.partitionBy("stretch", "i").orderBy("slot")) - 1
    slots = slots.withColumn("nth", nth.cast("long")).withColumn(
        "size", F.least(F.lit(block).cast("long"), F.col("of")[F.col("i")] - F.col("nth") * block))
    return slots.select(
        F.col("sources")[F.col("i")]["src"].alias("src"), "stretch", "first", "nth", "start", "round_rows",
        (F.sum("size").over(before) - F.col("size")).alias("offset"))


def mix_sources(docs: DataFrame, weights: Mapping[str, int], block: int = 16,
                source: str = "source", key: str = "doc_id", default_weight: int = 1,
                names: tuple[str, str] = ("mix_position", "mix_stretch")) -> DataFrame:
    """Orders all rows so that every prefix follows the target weights.

    ``weights`` are whole numbers: a round takes that many blocks of ``block``
    rows from each source. A source that is not named, and rows without a
    source, which count as one, get ``default_weight``. Adds two columns, called
``names``, which ``docs`` must not have:

    - ``mix_position``: 0, 1, 2, ... over the whole table,
    - ``mix_stretch``: 0 while all sources last; it grows whenever one runs
      low, after which the others share its slots in their own proportions.

    Up to the end of stretch 0 each source is less than one block from its
    target share. Every row is kept exactly once; within a source rows follow
    a hash of ``key``. The plan grows with the number of sources only, not with
    their rows, and is broadcast. An empty table gives an empty result.
    """
    if block < 1 or min([default_weight, *weights.values()]) < 1:
        raise ValueError("weights and block size must be whole numbers from 1")
    src = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    known = F.create_map(*[F.lit(x) for k, v in {"-": 0, **{f"={k}": v for k, v in weights.items()}}.items()
                           for x in (k, v)])
    weight = F.coalesce(F.try_element_at(known, F.col("src")), F.lit(default_weight)).cast("long")
    named = docs.withColumn("__src", src)
    counts = (named.groupBy(F.col("__src").alias("src")).agg(F.count("*").alias("rows"))
              .withColumn("weight", weight))
    plan = _plan(counts, block)
    firsts = (plan.groupBy("src").agg(F.array_sort(F.collect_set(F.struct("first", "stretch"))).alias("__firsts"),
                                      F.first("src").alias("__s"))
              .join(counts, "src").select("__s", "__firsts", F.col("weight").alias("__weight")))
    round_ = F.floor(F.col("__index") / (F.col("__weight") * block))
    numbered = (number_rows(named, "__src", F.col(key), "__index")
                .join(F.broadcast(firsts), F.col("__src") == F.col("__s"))
                .withColumn("__round", round_)
                .withColumn("__stretch", F.array_max(F.filter(
                    "__firsts", lambda s: s["first"] <= F.col("__round")))["stretch"])
                .withColumn("__nth", F.floor(F.col("__index") % (F.col("__weight") * block) / block)))
    slots = plan.select(*[F.col(c).alias(f"__p_{c}") for c in plan.columns])
    placed = numbered.join(F.broadcast(slots), (F.col("__src") == F.col("__p_src"))
                           & (F.col("__stretch") == F.col("__p_stretch")) & (F.col("__nth") == F.col("__p_nth")))
    position = (F.col("__p_start") + (F.col("__round") - F.col("__p_first")) * F.col("__p_round_rows")
                + F.col("__p_offset") + F.col("__index") % block)
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns],
                         position.cast("long").alias(names[0]),
                         F.col("__stretch").cast("int").alias(names[1]))
