"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a schedule of slots of equal length. Slot i stands at the fraction of
i times the golden ratio, and the cumulated target shares of the sources say
which source that point belongs to; because such points spread evenly, every
stretch of the schedule has nearly the target shares. The shuffled documents of
a source are laid end to end, over and over, and its r-th slot takes the r-th
block of words from them. The last block ends where the target is reached, so
every source meets its target to the word.

A block has the same number of words in every corpus; the number of slots grows.

Odd input: a NULL or empty text has size 0 and nothing is taken from it; NULL is
a source of its own and comes last; rows of an id that repeats are allotted one
by one; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import ROW_KEY, keep_stage, map_texts, quoted, read_table, with_row_key

WEIGHTS = (3.0, 1.0, 2.0)
VOLUME = 1.5
REPEATS = 2

#: Words that one slot takes.
BLOCK_WORDS = 128

#: The fraction of the golden ratio in units of 2 to the power -42, so that points of up to 2 to the power 40 slots are exact.
GOLDEN = 2718142227965
UNIT = 1 << 42

#: Slots that are numbered together.
RANGE_SLOTS = 1 << 13

#: Cells a source's documents are dealt into, so that no task sorts a whole source.
CELLS = 4096
SEED = 11


def whole(value):
    """An aggregate over all rows of a small table, such as one row per source."""
    return value.over(Window.partitionBy(F.lit(0)))


def word_sizes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document its id, ``source`` and ``size`` in words (runs of anything but ASCII white space)."""
    def prepare():
        return lambda texts: ([len((t or "").encode().split()) for t in texts],)

    return map_texts(docs, prepare, [("size", "long")], id_col, text_col, [("source", quoted(source_col))])


def source_targets(sizes: DataFrame, weights=WEIGHTS, volume: float = VOLUME, repeats: int = REPEATS) -> DataFrame:
    """``source``, its number ``place``, ``source_size`` and ``target`` words.

    Weights are dealt in the order of the source names. A source gets its share
    of ``volume`` times all words, but at most ``repeats`` times its own size;
    what it cannot take goes to the others by weight. Sources fill up in the
    order of size per weight, so one pass over the sources in that order finds
    the common level at which the others stop, the highest one that the source
    it is computed for can take.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1)
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    filled = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = (totals.withColumn("place", place).withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
              .withColumn("level", (whole(F.sum("source_size")) * float(volume) - filled) / open_weight))
    level = whole(F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))))
    return levels.select("source", "place", "source_size", F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap")).alias("target"))


def golden_point(slot):
    """The fraction of ``slot + 1`` times the golden ratio, in whole numbers until the last step."""
    half = 1 << 20
    turn = slot + 1
    return F.pmod(F.floor(turn / half) * (GOLDEN * half % UNIT) + turn % half * GOLDEN, F.lit(UNIT)) / UNIT


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which block each slot takes: ``place``, ``block`` and ``slot``, in the order of the mix.

    Points and the intervals of the sources meet in cells of the unit interval.
    Slots of a source are numbered within ranges of the schedule, and the counts
    of the ranges before are added. A source gets exactly the blocks its target
    needs: slots beyond them stay empty, and missing ones follow at the end.
    """
    due = targets.select("place", F.ceil(F.col("goal") / block_words).alias("due")).where("due > 0")
    slots = due.agg(F.sum("due")).first()[0] or 0
    order = Window.orderBy("place")
    cells = 1024
    cell = lambda c: F.least(F.floor(c * cells), F.lit(cells - 1))
    shares = (due.withColumn("upto", F.sum("due").over(order) / F.lit(max(slots, 1)))
              .withColumn("start", F.coalesce(F.lag("upto").over(order), F.lit(0.0)))
              .withColumn("cell", F.explode(F.sequence(cell(F.col("start")), cell(F.col("upto"))))))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("point"))
    placed = (points.withColumn("cell", cell(F.col("point"))).join(F.broadcast(shares), "cell").where("point >= start and point < upto")
              .select("place", "due", "slot", F.floor(F.col("slot") / RANGE_SLOTS).alias("range")))
    counts = placed.groupBy("place", "range").agg(F.count("*").alias("held"))
    before = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("place", "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy("place", "range").orderBy("slot")
    numbered = (placed.withColumn("number", F.row_number().over(inner)).join(offsets, ["place", "range"])
                .withColumn("block", F.col("offset") + F.col("number") - 1).where("block < due"))
    held = counts.groupBy("place").agg(F.sum("held").alias("held"))
    missing = (due.join(held, "place", "left").withColumn("held", F.coalesce("held", F.lit(0))).where("held < due")
               .select("place", F.explode(F.sequence("held", F.col("due") - 1)).alias("block")))
    late = missing.withColumn("slot", F.row_number().over(Window.orderBy("block", "place")) + F.lit(slots - 1))
    return numbered.select("place", "block", "slot").union(late)


def shuffled_stretches(sized: DataFrame, seed: int = SEED) -> DataFrame:
    """Where each document begins (``start``, in words) when a source's shuffled documents are laid end to end."""
    dealt = sized.withColumn("draw", F.xxhash64("doc", F.lit(seed))).withColumn("cell", F.pmod("draw", F.lit(CELLS)))
    sums = dealt.groupBy("place", "cell").agg(F.sum("size").alias("cell_size"))
    before = Window.partitionBy("place").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("place", "cell", F.coalesce(F.sum("cell_size").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy("place", "cell").orderBy("draw", "doc", "size")
    return (dealt.join(offsets, ["place", "cell"]).withColumn("number", F.row_number().over(inner))
            .withColumn("start", F.col("offset") + F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))


def mix_pieces(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=WEIGHTS,
               volume: float = VOLUME, repeats: int = REPEATS, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """One row per slot and document: ``slot``, ``first_word`` and ``words``, the stretch of the document taken there.

    ``doc`` is the document's id; ``place``, ``cell`` and ``number`` together name its row.
    A document that the mix does not use has one row without a slot.
    """
    sizes = keep_stage(word_sizes(docs, id_col=id_col, text_col=text_col, source_col=source_col).withColumnRenamed(id_col, "doc"))
    targets = keep_stage(source_targets(sizes, weights, volume, repeats).withColumn("goal", F.round("target").cast("long")))
    sized = sizes.join(F.broadcast(targets.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    # A source's documents follow each other again and again until its goal is reached.
    rounds = F.when((F.col("size") > 0) & (F.col("start") < F.col("goal")),
                    F.sequence(F.lit(0).cast("long"), F.floor((F.col("goal") - F.col("start") - 1) / F.col("source_size"))))
    used = (shuffled_stretches(sized, seed).withColumn("round", F.explode_outer(rounds))
            .withColumn("begin", F.col("round") * F.col("source_size") + F.col("start"))
            .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("goal"))))
    block = lambda c: F.floor(c / block_words)
    covered = F.when(F.col("round").isNotNull(), F.sequence(block(F.col("begin")), block(F.col("end") - 1)))
    first = F.greatest(F.col("begin"), F.col("block") * block_words)
    pieces = (used.withColumn("block", F.explode_outer(covered)).withColumn("first_word", first - F.col("begin"))
              .withColumn("words", F.when(F.col("block").isNotNull(), F.least(F.col("end"), (F.col("block") + 1) * block_words) - first))
              .withColumn("block", F.coalesce("block", -1 - F.col("cell"))))  # unused documents match no slot, and do not meet in one task
    return (pieces.join(slot_schedule(targets, block_words), ["place", "block"], "left")
            .select("doc", "place", "cell", "number", "size", "source_size", "target", "slot",
                    F.when(F.col("slot").isNotNull(), F.col("first_word")).alias("first_word"), F.when(F.col("slot").isNotNull(), F.col("words")).alias("words")))


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", **settings) -> DataFrame:
    """Per document its id, ``size``, ``source_size``, ``target``, ``taken``, the words the mix takes from it, and ``slots``, when it takes them.

    ``settings`` are those of ``mix_pieces``.
    """
    return (mix_pieces(docs, id_col=id_col, **settings).groupBy("place", "cell", "number", "doc", "size", "source_size", "target")
            .agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken"), F.array_sort(F.collect_list("slot")).alias("slots"))
            .select(F.col("doc").alias(id_col), "size", "source_size", "target", "taken", "slots"))


def mixed_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The mix itself: one row per slot and document, whose text is the words taken there.

    Adds ``slot``, the place in the order of the mix, and ``taken_words``. Rows of
    the same id and text follow each other as one document taken more often.
    """
    keyed = with_row_key(docs, id_col=id_col, text_col=text_col)
    taken = (mix_pieces(keyed, id_col=ROW_KEY, text_col=text_col, **settings).where("slot is not null")
             .groupBy(F.col("doc").alias("used")).agg(F.collect_list(F.struct("slot", "first_word", "words")).alias("parts")))
    # Each word with the white space before it, so that a part is a stretch of the original text.
    words = F.regexp_extract_all(quoted(text_col), F.lit(r"\s*\S+"), F.lit(0))
    cut = (keyed.dropDuplicates([ROW_KEY]).join(taken, F.col(ROW_KEY).eqNullSafe(F.col("used")))
           .select(F.struct(*[quoted(c) for c in docs.columns if c != text_col]).alias("doc"), "parts", words.alias("tokens")))
    part = lambda p: F.struct(p["slot"].alias("slot"), p["words"].alias("words"),
                              F.array_join(F.slice("tokens", (p["first_word"] + 1).cast("int"), p["words"].cast("int")), "").alias("text"))
    rows = cut.select("doc", F.explode(F.transform("parts", part)).alias("part"))
    return rows.select(*[F.col("part.text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns],
                       F.col("part.slot").alias("slot"), F.col("part.words").alias("taken_words"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents at the set weights takes from each of them."""
    return mix_sources(read_table(spark, folder, "documents"))
