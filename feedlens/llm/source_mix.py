"""Mix the sources of a corpus to target weights, in whole documents.

Documents of a source are gathered into blocks of similar length.  Each source gets an
exact quota of block copies that meets its target number of words.  A binary tree splits the
quotas of all sources among the shards, level by level, with draws from the multivariate
hypergeometric distribution: every shard is a fair small copy of the whole mix.  Each shard
then draws its quotas from the randomly ordered blocks, so no block copy is drawn twice, and
documents are shuffled inside their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.joins import null_safe_join
from feedlens.llm.frames import saved

#: Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: No document is used more often than this.
MOST_COPIES = 3
#: Blocks that are due from each length class of a source, if it has so many documents.
BLOCKS = 64
#: Groups of blocks (source and length class) whose quotas are split together.
FAMILY = 256
#: Sources that are few enough to send to every task.
FEW_SOURCES = 100_000
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words of every source: source, source_size, target.

    ``sizes`` has source and size.  All words are shared out by weight.  A source never
    gets more than three times its size; what it can't take is shared out again among the
    others.  The result is one level: every source gets the smaller of its cap and
    ``level`` times its weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    cap = MOST_COPIES * F.col("source_size")
    rising = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    filled = sources.withColumn("level", (
        F.sum("source_size").over(Window.partitionBy())
        - F.coalesce(F.sum(cap).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    # The level of the first source, in rising order of its cap, that stays below it.
    level = F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct(
        cap / F.col("weight"), F.col("level").alias("level")))).over(Window.partitionBy())["level"]
    return filled.select("source", "source_size",
                         F.least(cap.cast("double"), F.coalesce(level * F.col("weight"), F.lit(0.0))).alias("target"))


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with size in words (null text: 0), length class and the hash that picks a block."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return docs.withColumn("__size", size).withColumn("__class", F.length(F.bin("__size"))).withColumn(
        "__hash", F.xxhash64(F.lit("block"), "doc_id"))


def _in_blocks(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` with the target and size of their source, and the block that each belongs to.

    The less is taken of a source, the more blocks it has, so that some are due in every class.
    """
    blocks = F.when(F.col("target") > 0, F.ceil(
        BLOCKS * F.greatest(F.col("source_size") / F.col("target"), F.lit(1.0)))).otherwise(BLOCKS)
    known = targets.select(F.col("source").alias("__of"), "source_size", "target", blocks.alias("__blocks"))
    if targets.count() <= FEW_SOURCES:
        known = F.broadcast(known)
    return (rows.join(known, rows["source"].eqNullSafe(F.col("__of")))
            .withColumn("__block", F.pmod("__hash", "__blocks")).drop("__of", "__blocks", "__hash"))


def _uniform(*key) -> Column:
    """A number from 0 to 1 that depends on ``key`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0 ** -53)


def block_copies(sizes: DataFrame, seed: int) -> DataFrame:
    """How often each block (source, class, block) is used, so that a source meets its target.

    ``sizes`` has source, class, block, size and ratio: target by size of the source.  Every block
    gets the whole part of the ratio.  For the rest, blocks are drawn in a random order, class by class
    from the longest documents to the shortest, until the words due are reached.  Whether the
    last block of a class is drawn is left to chance, as long as shorter documents can make up for either.
    """
    within = Window.partitionBy("source", "class")
    blocks = (sizes.groupBy("source", "class", "block").agg(F.sum("size").alias("words"), F.max("ratio").alias("ratio"))
              .where("words > 0").withColumn("order", F.xxhash64(F.lit(seed), "source", "class", "block"))
              .withColumn("all", F.sum("words").over(within))
              .withColumn("before", F.sum("words").over(within.orderBy("order", "block")) - F.col("words"))
              # The draw ends long before the blocks behind this.
              .where(F.col("before") <= 2 * F.col("ratio") * F.col("all")))
    listed = blocks.groupBy("source").agg(F.max("ratio").alias("ratio"), F.array_sort(F.collect_list(F.struct(
        (-F.col("class")).alias("falling"), "order", "class", "block", "words",
        F.when(F.col("before") == 0, F.col("all")).otherwise(0).alias("enters")))).alias("blocks"))
    whole = F.floor(F.col("ratio") + 1e-9)
    part = F.greatest(F.col("ratio") - whole, F.lit(0.0))

    def draw(state: Column, block: Column) -> Column:
        due, shorter = state["due"] + part * block["enters"], state["shorter"] - block["enters"]
        words = block["words"]
        can_take, can_leave = words - due <= part * shorter, due <= (1 - part) * shorter
        chance = _uniform(F.lit(seed), F.lit("last"), "source", block["class"])
        more = (part > 1e-9) & (due > words * F.when(can_take & can_leave, chance).otherwise(0.5))
        extra = F.when(more, 1).otherwise(0)
        return F.struct((due - extra * words).alias("due"), shorter.alias("shorter"),
                        F.concat(state["taken"], F.array((whole + extra).cast("int"))).alias("taken"))

    everything = F.aggregate("blocks", F.lit(0).cast("long"), lambda total, block: total + block["enters"])
    start = F.struct(F.lit(0.0).alias("due"), everything.alias("shorter"), F.array().cast("array<int>").alias("taken"))
    drawn = listed.select("source", "blocks", F.aggregate("blocks", start, draw)["taken"].alias("taken"))
    return (drawn.select("source", F.explode(F.arrays_zip("blocks", "taken")).alias("b"))
            .select("source", F.col("b.blocks.class").alias("class"), F.col("b.blocks.block").alias("block"),
                    F.col("b.blocks.words").alias("words"), F.col("b.taken").alias("copies")).where("copies > 0"))


def _left_counts(counts: Column, share: Column, rounding: Column, node: list[Column]) -> Column:
    """Draw ``share`` of all block copies of a node without replacement: how many of each of ``counts``.

    The counts follow the multivariate hypergeometric distribution: one group after the other
    is drawn from, given what the groups before it have left over.
    """
    total = F.aggregate(counts, F.lit(0), lambda n, count: n + count)
    start = F.struct(total.alias("rest"), F.floor(total * share + rounding).cast("int").alias("due"),
                     F.array().cast("array<int>").alias("taken"))

    def group(state: Column, count: Column) -> Column:
        def one(taken: Column, k: Column) -> Column:
            chance = _uniform(*node, F.size(state["taken"]), k)
            return taken + F.when((k > 0) & (chance * (state["rest"] - k + 1) < state["due"] - taken), 1).otherwise(0)

        return F.transform(F.array(F.aggregate(F.sequence(F.lit(0), count), F.lit(0), one)), lambda taken: F.struct(
            (state["rest"] - count).alias("rest"), (state["due"] - taken).alias("due"),
            F.concat(state["taken"], F.array(taken)).alias("taken")))[0]

    return F.aggregate(counts, start, group)["taken"]


def shard_quotas(copies: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the quotas of block copies among the shards: source, class, weight, shard, quota.

    ``copies`` has source, class, weight and copies.  The shards are the leaves of a binary tree.  At each node the copies
    are divided between both sides in proportion to their shards, at random among the sources.  Blocks of
    about equal weight are divided apart from others, so that shards get equally many words.
    """
    groups = copies.groupBy("source", "class", "weight").agg(F.sum("copies").cast("int").alias("n"))
    place = F.row_number().over(Window.partitionBy("weight").orderBy(F.xxhash64("source", "class"), "source", "class")) - 1
    nodes = (groups.withColumn("family", F.floor(place / FAMILY)).groupBy("weight", "family")
             .agg(F.array_sort(F.collect_list(F.struct("source", "class", "n"))).alias("groups"))
             .select("weight", "family", "groups", F.struct(
                 F.lit(0).alias("low"), F.lit(shards).alias("high"), F.col("groups.n").alias("counts")).alias("node")))
    for _ in range((shards - 1).bit_length()):
        low, high, counts = (F.col(f"node.{name}") for name in ("low", "high", "counts"))
        middle = F.floor((low + high) / 2).cast("int")
        # Where copies don't divide evenly, blocks of neighbouring weights give the odd one to different sides.
        rounding = (_uniform(F.lit(seed), low, high) + (F.col("weight") + F.col("family")) / 2) % 1
        left = _left_counts(counts, (middle - low) / (high - low), rounding,
                            [F.lit(seed), F.col("weight"), F.col("family"), low, high])
        halves = F.transform(F.array(left), lambda taken: F.array(
            F.struct(low.alias("low"), middle.alias("high"), taken.alias("counts")),
            F.struct(middle.alias("low"), high.alias("high"), F.zip_with(counts, taken, lambda n, t: n - t).alias("counts"))))[0]
        nodes = nodes.select("weight", "family", "groups", F.explode(
            F.when(high - low > 1, halves).otherwise(F.array("node"))).alias("node"))
    return (nodes.select("weight", F.col("node.low").alias("shard"), F.explode(
        F.arrays_zip("groups", F.col("node.counts").alias("quota"))).alias("g"))
            .select("g.groups.source", "g.groups.class", "weight", "shard", "g.quota").where("quota > 0"))


def shard_blocks(copies: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal the block copies out to ``shards`` shards: source, class, block and the array shards.

    Each shard draws as many copies as its quota says; they are put in random order and handed out one after the other.
    """
    key = ["source", "class", "weight"]
    weighed = copies.withColumn("weight", F.rint(2 * F.log2("words")).cast("int"))
    quotas = shard_quotas(weighed, shards, seed).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("shard", "quota"))).alias("quotas"))
    order = F.xxhash64(F.lit(seed), F.lit("copy"), "source", "class", "block", "copy")
    permuted = (weighed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).groupBy(*key)
                .agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "block"))).alias("drawn")))
    leaves = F.flatten(F.transform("quotas", lambda q: F.array_repeat(q["shard"], q["quota"])))
    return (null_safe_join(permuted, quotas, key, "inner")
            .select("source", "class", F.explode(F.arrays_zip("drawn", leaves.alias("shard"))).alias("d"))
            .groupBy("source", "class", F.col("d.drawn.block").alias("block"))
            .agg(F.sort_array(F.collect_list("d.shard")).alias("shards")))


def _plan(marked: DataFrame, weights: tuple[int, ...], shards: int, seed: int) -> tuple[DataFrame, ...]:
    """Rows of ``marked`` by size, targets of the sources, and the shards of every block in use."""
    sizes = saved(marked.select("doc_id", "source", F.col("__size").alias("size"), "__class", "__hash"))
    targets = saved(source_targets(sizes, weights))
    blocks = _in_blocks(sizes, targets).select(
        "source", "size", F.col("__class").alias("class"), F.col("__block").alias("block"),
        (F.col("target") / F.nullif("source_size", F.lit(0))).alias("ratio"))
    copies = saved(block_copies(blocks, seed))
    used = saved(shard_blocks(copies, shards, seed).select(
        F.col("source").alias("__from"), F.col("class").alias("__in"), F.col("block").alias("__at"),
        F.col("shards").alias("__shards")))
    return sizes, targets, used


def _same_block(rows: DataFrame):
    return (rows["source"].eqNullSafe(F.col("__from")) & (F.col("__class") == F.col("__in"))
            & (F.col("__block") == F.col("__at")))


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, shards: int = 16, seed: int = 1) -> DataFrame:
    """How the mix uses every row of ``docs`` (doc_id, source, text).

    Columns: doc_id, size (words), source_size, target (both of its source), taken (words that
    the mix takes, repeats counted), shards (where its copies go).  Null texts and texts
    without words have size 0 and are not taken.  Null is a source like any other.  Repeated
    rows count each.  An empty table gives an empty result.
    """
    sizes, targets, used = _plan(_sized(docs.select("doc_id", "source", "text")), weights, shards, seed)
    placed = _in_blocks(sizes, targets)
    return (placed.join(used, _same_block(placed), "left")
            .withColumn("shards", F.when(F.col("size") > 0, F.col("__shards")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.coalesce(F.array_size("shards"), F.lit(0))).alias("taken"), "shards"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, shards: int = 16, seed: int = 1,
                    copy: str | None = None, shard: str | None = None) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, shard by shard and
    shuffled inside each shard.  Keeps all columns; ``copy`` names one to add, which numbers the
    copies of a row from 0, and ``shard`` one that holds the number of the shard."""
    marked = _sized(docs)
    _, targets, used = _plan(marked, weights, shards, seed)
    # Columns of ``docs`` may have the names of columns of the plan.
    kept = F.struct(*[docs[c] for c in docs.columns]).alias("__row")
    placed = _in_blocks(marked.select(kept, "source", "__size", "__class", "__hash"), targets)
    drawn = placed.join(used, _same_block(placed)).where(F.col("__size") > 0)
    placed = drawn.select("__row.*", F.posexplode("__shards").alias("__copy", "__shard"))
    # A large shard is written by many tasks: its rows are split further by their random order.
    order = F.xxhash64(F.lit(seed), "doc_id", "__copy")
    return (placed.withColumn("__order", order)
            .repartition("__shard", F.pmod("__order", F.lit(64)))
            .sortWithinPartitions("__shard", "__order")
            .select(*docs.columns, *[F.col(c).alias(name) for c, name in (("__copy", copy), ("__shard", shard)) if name]))
