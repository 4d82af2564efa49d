"""Near-duplicates by SimHash fingerprints, joined on signatures with one bit left out.

A fingerprint has 64 bits, each set if it is set in over half of the hashes of
the text's word shingles. For a distance of d bits the fingerprint is cut into
d // 2 + 1 segments (three for 4 bits): two fingerprints within that distance
then have a segment that differs in one bit at most. Every segment is indexed
once for each of its bits, with that bit left out, so such a pair meets in an
equality join, which also checks the whole distance.

Odd input: words are cut at ASCII white space; a text with fewer words than a
shingle is one shingle; texts without words (NULL too) have fingerprint zero and
link like any other. Repeated rows share a component; a NULL id gets the
component of its text, which is NULL only if no member has an id.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import ROW_KEY, keep_stage, map_texts, quoted, read_table, with_row_key
from tillflow.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, unsigned."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(line, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle - 1:].tolist()
    first = [0, *(ends[:len(words) - shingle] + 1).tolist()]
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(first, last)], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        votes += np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its id and ``bits``, the fingerprint as a signed long."""
    def prepare():
        return lambda texts: (np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64),)

    return map_texts(docs, prepare, [("bits", "long")], id_col, text_col)


def segment_bounds(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def variants(max_bits: int):
    """All signatures of ``bits``: each segment once for every bit left out.

    A signature is the segment with that bit cleared, the other segments
    cleared too, hashed together with the number of the bit.
    """
    out = []
    for start, width in segment_bounds(max_bits):
        segment = ((1 << width) - 1) << start
        for bit in range(start, start + width):
            mask = segment & ~(1 << bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            out.append(F.struct(F.lit(bit).cast("byte").alias("bit"), F.col("bits").bitwiseAND(F.lit(signed).cast("long")).alias("rest")))
    return F.array(*out)


def first_signature(differing, bit, max_bits: int):
    """Whether ``bit`` names the first signature that two fingerprints share.

    ``differing`` holds the bits in which they differ. Fingerprints can meet under
    many signatures; counting only the first makes each pair appear once.
    """
    found = F.lit(False)
    for start, width in reversed(segment_bounds(max_bits)):
        mask = ((1 << width) - 1) << start
        part = differing.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))
        here = F.when(part == 0, bit == start).otherwise(part == F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")))
        found = F.when(F.bit_count(part) <= 1, here).otherwise(found)
    return found


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    Fingerprints that meet under one signature and are both close to the
    smallest one there are linked through it, not with each other, so a dense
    group gives about as many links as it has members.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = (prints.select("bits").distinct().repartition(tasks, "bits").select("bits", F.explode(variants(max_bits)).alias("v"))
             .select("bits", "v.bit", "v.rest"))
    together = Window.partitionBy("bit", "rest")
    near = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= max_bits
    members = (index.withColumn("pivot", F.min("bits").over(together)).withColumn("top", F.max("bits").over(together)).where("pivot != top")
               .withColumn("by_pivot", near(F.col("bits"), F.col("pivot"))))
    a, b = members.alias("a"), members.alias("b")
    left, right = F.col("a.bits"), F.col("b.bits")
    alike = ((F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest")) & (left < right) & near(left, right)
             & (~(F.col("a.by_pivot") & F.col("b.by_pivot")) | (left == F.col("a.pivot")))
             & first_signature(left.bitwiseXOR(right), F.col("a.bit"), max_bits))
    return a.join(b, alike).select(left.alias("a"), right.alias("b"))


def simhash_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its id, ``bits`` and ``component_id``, the smallest id reachable over links."""
    prints = keep_stage(fingerprints(docs, id_col=id_col, text_col=text_col, shingle=shingle))
    parts = connected_components(close_pairs(prints, max_bits))
    own = prints.groupBy("bits").agg(F.min(quoted(id_col)).alias("first_id"))
    placed = own.join(parts, own["bits"] == parts["node"], "left").select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(least, "component").select("bits", "component_id"), "bits")


def drop_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-copies: each component keeps the row with its smallest id.

    A row without an id stays only if no other member of its component has one.
    Of rows that share the smallest id one text stays, and once.
    """
    keyed = with_row_key(docs, id_col=id_col, text_col=text_col)
    groups = simhash_groups(keyed, id_col=ROW_KEY, text_col=text_col, shingle=shingle, max_bits=max_bits)
    kept = groups.where(F.col(ROW_KEY).eqNullSafe(F.col("component_id"))).select(F.col("component_id").alias("kept_key")).distinct()
    return keyed.join(kept, F.col(ROW_KEY).eqNullSafe(F.col("kept_key")), "left_semi").dropDuplicates([ROW_KEY]).drop(ROW_KEY)


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
