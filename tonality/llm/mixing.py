"""Mixes sources to target weights by choosing how often each document is taken."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose probabilities one step of the reduction tree settles together.
FAN_IN = 32
#: Masses are whole multiples of a word's 1/2^20, so that they add up exactly.
SCALE = 1 << 20


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most: int = 3) -> DataFrame:
    """Target size of each source, from one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share the total size by
    them. No target exceeds ``most`` times its source's size; what is above is shared among the
    others by weight. Ordered by the ratio of that limit to the weight, the limited sources come
    first, so one pass of running sums finds them. There is one row per source here, few enough
    for one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    order = Window.orderBy((limit / F.col("weight")), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum(limit).over(earlier), F.lit(0))
    levels = sizes.withColumn("weight", weight).withColumn(
        "level", left / F.sum("weight").over(onward))
    limited = F.col("level") * F.col("weight") >= limit
    level = F.max(F.when(~limited, F.col("level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.when(limited, limit).otherwise(
        level * F.col("weight")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 11) -> DataFrame:
    """How many copies of each document a mix takes so that sources reach their targets.

    A document's size is its number of words, runs of characters other than ASCII white space.
    Every document of a source is taken as often as its target holds the source, rounded down,
    and the fraction that remains is a probability. Pairs of documents pass words of that
    probability to each other at random, without changing the expected copies of either, until
    one of the two is settled; the other goes on to the next pair. Groups of documents do this
    side by side, and a tree of further groups settles what each group leaves over. The last
    document of a source is rounded, so a source misses its target by half a document at most.

    Returns doc_id, source, size, source_size, target, copies (int) and taken (copies times size),
    one row per input row; the same input gives the same result in any partitioning. A null text
    has size 0; null is a source of its own. Rows that repeat an id within a source are drawn
    together. Other columns are not read.
    """
    rows = materialize(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
        .alias("size")), "sizes")
    targets = materialize(source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    same = rows["source"].eqNullSafe(targets["source"])
    rows = rows.join(F.broadcast(targets) if targets.count() < 100_000 else targets, same, "left") \
        .select(rows["*"], "source_size", "target", F.floor(rate).cast("int").alias("whole"),
                (rate - F.floor(rate)).alias("part"))
    units = rows.groupBy("source", "doc_id").agg(
        (F.sum("size") * SCALE).alias("size"), F.first("part").alias("part"))
    units = units.select("source", F.struct(
        F.xxhash64(F.lit(seed), "doc_id", "source").alias("key"), "doc_id", "size",
        F.round(F.col("part") * F.col("size")).cast("long").alias("mass")).alias("unit"))
    extra = settle(units)
    joined = rows.alias("r").join(
        extra.alias("e"), F.expr("r.doc_id <=> e.doc_id and r.source <=> e.source"), "left")
    return joined.select(
        "r.doc_id", "r.source", "r.size", "r.source_size", "r.target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"),
        ((F.col("whole") + F.coalesce("extra", F.lit(0))) * F.col("r.size")).alias("taken"))


def settle(units: DataFrame) -> DataFrame:
    """Turns the masses of units into 0 or their size, as doc_id, source and ``extra`` (0 or 1).

    ``units`` has ``source`` and ``unit``, a struct of key, doc_id, size and mass.
    """
    most = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    n_groups = most // FAN_IN + 1
    level = units.withColumn("group", F.pmod(F.xxhash64("unit.key"), F.lit(n_groups)))
    done = []
    while True:
        folded = materialize(
            level.groupBy("source", "group")
            .agg(_fold(F.array_sort(F.collect_list("unit"))).alias("state"))
            .select("source", "group", "state.*"), "mix")
        done.append(folded.select("source", F.explode("settled").alias("unit")))
        level = folded.select("source", F.floor(F.col("group") / FAN_IN).alias("group"),
                              F.col("open").alias("unit"))
        if n_groups == 1:
            break
        n_groups = (n_groups - 1) // FAN_IN + 1
    settled = reduce(DataFrame.unionByName, [*done, level.select("source", "unit")])
    return settled.select("source", "unit.doc_id",
                          (2 * F.col("unit.mass") >= F.greatest("unit.size", F.lit(1)))
                          .cast("int").alias("extra"))


def _fold(units: Column) -> Column:
    """Pairs the units of an array one after the other: a struct of the units that are settled
    and the one that is still open."""
    first = F.struct(F.slice(units, 1, 0).alias("settled"), units[0].alias("open"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), first, _pair)


def _pair(state: Column, unit: Column) -> Column:
    held = state["open"]
    gain = F.least(held["size"] - held["mass"], unit["mass"])
    loss = F.least(held["mass"], unit["size"] - unit["mass"])
    chance = F.pmod(F.xxhash64(held["key"], unit["key"]), F.lit(1 << 30)) / float(1 << 30)
    moved = F.when(chance * (gain + loss) < loss, gain).otherwise(-loss)

    def with_mass(one: Column, mass: Column) -> Column:
        return F.struct(one["key"].alias("key"), one["doc_id"].alias("doc_id"),
                        one["size"].alias("size"), mass.alias("mass"))

    held, unit = with_mass(held, held["mass"] + moved), with_mass(unit, unit["mass"] - moved)
    is_settled = (held["mass"] == 0) | (held["mass"] == held["size"])
    return F.struct(
        F.concat(state["settled"], F.array(F.when(is_settled, held).otherwise(unit)))
        .alias("settled"), F.when(is_settled, unit).otherwise(held).alias("open"))


def take_copies(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, each as often as ``mix_sources`` takes it."""
    chosen = mix_sources(docs).select("doc_id", "source", "copies").distinct()
    repeats = chosen.select("doc_id", "source", F.explode(
        F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"))
    return docs.alias("d").join(repeats.alias("m"), F.expr(
        "d.doc_id <=> m.doc_id and d.source <=> m.source")).select("d.*")


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    mix = mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
