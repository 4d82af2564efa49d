"""Remove boilerplate: lines that stand in documents of many sites.

How many sites use a line is first estimated with one HyperLogLog sketch per
line hash. Sketches of the parts of a table merge, so a line that is everywhere
costs no more than a rare one. Lines whose estimate lies near the threshold are
counted exactly. Lines at or above it are removed from every document.

A page that many sites copy would make boilerplate of all its lines. So a line
must also stand in as many different texts, which are counted in the same way;
copies are left to near-duplicate removal.

Short lines need a second sign, because "Yes." stands on many sites by chance.
They are removed everywhere if they have no words at all, like a row of stars, or
hold a word that seldom stands elsewhere, and otherwise only where the line before
or after is shared too, as in a menu.

Lines are compared without surrounding blanks; empty lines stay.

Odd input: a NULL text stays NULL and an empty one empty; a NULL site counts as a
site of its own; rows that repeat are treated alike; all columns of the input are
kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import keep_stage, quoted, read_table

LEAST_SITES = 10

#: Lines with fewer characters need a second sign.
SHORT_CHARS = 20

#: A word belongs to a line if at least this share of its uses stands there.
TIED = 0.1

#: Sketches have 2 to this power registers; their error stays far below the band that is counted exactly.
SKETCH_SIZE = 10
BAND = 0.15


def bare(line):
    """A line without surrounding blanks."""
    return F.btrim(line, F.lit(" \t\r\f\v"))


def line_key(line):
    """The hash by which lines are compared, NULL for empty ones."""
    return F.when(bare(line) != "", F.xxhash64(bare(line)))


def words(text):
    """The lower-case words of a text, with empty ones where it begins or ends with other characters."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def shared_lines(docs: DataFrame, *, text_col: str = "text", site_col: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """Every line that stands in documents of ``least_sites`` sites or more, and in as many different texts.

    Columns: ``line``, its hash, ``uses`` and ``short``, the text of a short line.
    """
    whole = quoted(text_col)
    lines = (docs.select(F.xxhash64(quoted(site_col)).alias("site"), F.xxhash64(whole).alias("page"), F.explode(F.split(whole, "\n")).alias("text"))
             .select("site", "page", line_key(F.col("text")).alias("line"), F.when(F.length(bare(F.col("text"))) < SHORT_CHARS, bare(F.col("text"))).alias("short"))
             .where("line is not null"))
    sketch = lambda column: F.hll_sketch_agg(column, F.lit(SKETCH_SIZE))
    spread = keep_stage(lines.groupBy("line").agg(sketch("site").alias("sites"), sketch("page").alias("pages"), F.count("*").alias("uses"), F.first("short").alias("short"))
                        .where(F.col("uses") >= least_sites)
                        .select("line", "uses", "short", F.least(F.hll_sketch_estimate("sites"), F.hll_sketch_estimate("pages")).alias("spread"))
                        .where(F.col("spread") >= least_sites * (1 - BAND)))
    sure = F.col("spread") > least_sites * (1 + BAND)
    near = spread.where(~sure)
    exact = (lines.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"), F.countDistinct("page").alias("pages"))
             .where((F.col("sites") >= least_sites) & (F.col("pages") >= least_sites)))
    return spread.where(sure).drop("spread").union(near.join(exact, "line", "left_semi").drop("spread"))


def telling_lines(docs: DataFrame, shared: DataFrame, *, text_col: str = "text", tied: float = TIED) -> DataFrame:
    """``line`` of the shared lines that are boilerplate wherever they stand: long ones, and short ones without words or with one of their own."""
    uses = (docs.select(F.explode(words(quoted(text_col))).alias("word")).groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("word_uses")))
    parts = (shared.where("short is not null").select("line", "uses", F.explode(words(F.col("short"))).alias("word"))
             .where("word != ''").withColumn("word", F.xxhash64("word")))
    own = parts.join(uses, "word").where(F.col("uses") >= F.col("word_uses") * tied).select("line").distinct()
    wordless = F.size(F.filter(words(F.col("short")), lambda word: word != "")) == 0
    return shared.where(F.col("short").isNull() | wordless).select("line").union(own)


def remove_shared_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                        least_sites: int = LEAST_SITES) -> DataFrame:
    """The documents with boilerplate lines removed from their text."""
    text = quoted(text_col)
    shared = keep_stage(shared_lines(docs, text_col=text_col, site_col=site_col, least_sites=least_sites))
    marked = shared.select("line").join(telling_lines(docs, shared, text_col=text_col).withColumn("telling", F.lit(True)), "line", "left")
    keyed = F.filter(F.transform(F.split(text, "\n"), lambda line, at: F.struct(at.alias("at"), line_key(line).alias("line"))), lambda x: x["line"].isNotNull())
    found = (docs.select(quoted(id_col).alias("used_in"), F.xxhash64(text).alias("used_text"), F.posexplode(keyed).alias("turn", "x"))
             .select("used_in", "used_text", "turn", "x.at", "x.line").join(keep_stage(marked), "line")
             .groupBy("used_in", "used_text").agg(F.sort_array(F.collect_set(F.struct("turn", "at", F.coalesce("telling", F.lit(False)).alias("telling")))).alias("found")))
    beside = lambda i, step: F.coalesce(F.get("found", i + step)["turn"] == F.get("found", i)["turn"] + step, F.lit(False))
    gone = F.transform(F.filter("found", lambda x, i: x["telling"] | beside(i, -1) | beside(i, 1)), lambda x: x["at"])
    uses = found.select("used_in", "used_text", gone.alias("gone")).where(F.size("gone") > 0)
    joined = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), quoted(id_col).alias("doc_key"), F.xxhash64(text).alias("text_key"))
    joined = joined.join(uses, F.col("doc_key").eqNullSafe(F.col("used_in")) & (F.col("text_key") == F.col("used_text")), "left")
    whole = F.col("doc")[text_col]
    split = joined.select("doc", "gone", F.when(F.col("gone").isNotNull(), F.split(whole, "\n")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    cleaned = split.select("doc", F.when(F.col("gone").isNotNull(), F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")).otherwise(whole).alias("own"))
    return cleaned.select(*[F.col("own").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])


def boilerplate_free_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_shared_lines(read_table(spark, folder, "documents"))
