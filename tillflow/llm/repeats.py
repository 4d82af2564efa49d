"""Remove text that repeats an earlier document, byte by byte, with suffix arrays.

A string of 50 bytes is looked up by its smallest 16-byte substring (by hash),
which is the same wherever the string stands. Neighbouring strings mostly share
it and form one piece of text. Hashes of the pieces meet by substring: a piece
that an earlier document also holds is removed whole, and only different pieces
around the same substring send their text on. Each group of these gets an
enhanced suffix array: its suffixes in order, with the length that neighbours
have in common. One scan with a stack walks the tree of common prefixes and
yields every repeat of 50 bytes or more that is maximal, which means that its
occurrences do not all follow the same byte, with all its occurrences. Each
occurrence in a document other than the first is removed.

Ids are whole numbers; a smaller id is an earlier document. Odd input: a NULL or
empty text has no bytes and nothing is removed; texts under 50 bytes never
repeat; rows that share an id do not count as earlier than each other; a NULL id
comes last.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import quoted, read_table, text_slices
from tillflow.session import ship_package

LEAST_BYTES = 50
MARK_BYTES = 16

#: Texts are hashed in parts of this length, so that positions fit beside the hash.
PART_BYTES = 1 << 22
PLACE = np.uint64((1 << 23) - 1)

#: Rows that need no comparison are spread over this many groups by id.
SPREAD = (1 << 20) - 1

#: Pieces that one suffix array holds before it is scanned, unless one group is larger.
BLOCK_PIECES = 20_000

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
LAST = (1 << 63) - 1


def rolling(values: np.ndarray, width: int, join) -> np.ndarray:
    """Combine every ``width`` neighbours, doubling the reach in each step."""
    out, reach, rest = None, 1, width
    covered = 0
    while rest:
        if rest & 1:
            out = values if out is None else join(out[:len(values) - covered], values[covered:covered + len(out)], reach)
            covered += reach
        rest >>= 1
        if rest:
            values = join(values[:-reach], values[reach:], reach)
            reach *= 2
    return out


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, modulo 2 to the power of 64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def cut_pieces(data: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mark, hash, start and end of each piece of a text; every string of ``least`` bytes lies in one piece."""
    found = []
    hashed = lambda a, b, reach: a * np.uint64(pow(FACTOR, reach, 1 << 64)) + b
    for base in range(0, max(0, len(data) - least + 1), PART_BYTES):
        part = BYTE_VALUES[data[base:base + PART_BYTES + least - 1]]
        grams = rolling(part, MARK_BYTES, hashed)
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        placed = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        least_mark = rolling(placed, least - MARK_BYTES + 1, lambda a, b, _: np.minimum(a[:len(b)], b))
        first = np.flatnonzero(np.concatenate([[True], least_mark[1:] != least_mark[:-1]]))
        end = np.append(first[1:], len(least_mark)) - 1 + least
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers(FACTOR, len(part)))])
        hashes = (sums[end] - sums[first]) * powers(INVERSE, len(part))[first]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        # The mark keeps its place in the number: low bytes of zero compress well in a shuffle.
        found.append((((least_mark[first] & ~PLACE) >> np.uint64(1)).astype(np.int64), (hashes >> np.uint64(1)).astype(np.int64), first + base, end + base))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*found))


def suffix_array(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of ``least`` bytes or more, in order.

    Returns the text and the offset of each, the length it has in common with
    the one before, and the byte before it (-1 at the start of a text).
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    width = -(-int(sizes.max()) // 8) * 8
    flat = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    heads = np.cumsum(sizes) - sizes
    count = sizes - least + 1
    owner = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    length = sizes[owner] - offset
    at = heads[owner] + offset
    rows = np.lib.stride_tricks.sliding_window_view(flat, width)[at]
    rows[np.arange(width) >= length[:, None]] = 0
    order = np.lexsort(rows.view(">u8").astype(np.uint64).T[::-1])
    rows, owner, offset, length = rows[order], owner[order], offset[order], length[order]
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.concatenate([[0], np.minimum(common, np.minimum(length[1:], length[:-1]))])
    before = np.where(offset > 0, flat[at[order] - 1].astype(np.int64), -1)
    return owner, offset, common, before


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int):
    """Length, first and last place in the suffix array of each maximal repeat.

    The stack holds the open intervals of the tree of common prefixes: common
    length, first place, and the one byte that stands before all suffixes so
    far, or -1 if there are several.
    """
    deep = common >= least
    for start in np.flatnonzero(deep & ~np.concatenate([[False], deep[:-1]])).tolist():
        stop = start
        left = [int(before[start - 1])]
        lengths = []
        while stop < len(common) and common[stop] >= least:
            lengths.append(int(common[stop]))
            left.append(int(before[stop]))
            stop += 1
        lengths.append(0)
        stack = []
        for step, now in enumerate(lengths):
            first, byte = start - 1 + step, left[step]
            while stack and stack[-1][0] > now:
                length, first, seen = stack.pop()
                byte = seen if seen == byte else -1
                if byte < 0:
                    yield length, first, start - 1 + step
            if stack and stack[-1][0] == now:
                if stack[-1][2] != byte:
                    stack[-1][2] = -1
            elif now:
                stack.append([now, first, byte])


def later_occurrences(texts: list[bytes], ids: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of every repeat that also stands in a text with a smaller id."""
    owner, offset, common, before = suffix_array(texts, least)
    found = []
    for length, first, last in maximal_repeats(common, before, least):
        group = owner[first:last + 1]
        later = np.flatnonzero(ids[group] > ids[group].min()) + first
        if len(later):
            found.append((owner[later], offset[later], offset[later] + length))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found))


def hashes_of_pieces(batches):
    """Mark and hash of each document's pieces.

    Of the equal pieces in a slice, the first document's is left to be compared.
    The others are known to repeat it; their mark is a negative number made from
    the id, so a passage that is everywhere does not fill one task.
    """
    for batch in batches:
        for part in text_slices(batch, 0):
            cut = [cut_pieces(np.frombuffer((text or "").encode(), np.uint8))[:2] for text in part.column(0).to_pylist()]
            marks, pieces = (np.concatenate(column) for column in zip(*cut))
            if not len(marks):
                continue
            ids = np.repeat(part.column(1).to_numpy(zero_copy_only=False), [len(c[0]) for c in cut])
            order = np.lexsort((ids, pieces, marks))
            marks, pieces, ids = marks[order], pieces[order], ids[order]
            fresh = np.concatenate([[True], (marks[1:] != marks[:-1]) | (pieces[1:] != pieces[:-1])])
            later = ids > ids[np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))]
            made = [np.concatenate([column[fresh], known[later]]) for column, known in ((marks, -1 - (ids & SPREAD)), (pieces, pieces), (ids, ids))]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in made], names=["mark", "piece", "id"])


def pieces_to_compare(batches):
    """Runs of text known to repeat an earlier document, and the pieces that must be compared as text.

    The hashes of the former come as they are, those of the latter inverted. A
    run has an end, but no text and a negative mark.
    """
    for batch in batches:
        for part in text_slices(batch, 0):
            made = {name: [] for name in ("mark", "piece", "id", "row", "start", "end")}
            for text, doc, row, hashes in zip(*(part.column(i).to_pylist() for i in range(3)), part.column(3)):
                data, hashes = (text or "").encode(), hashes.values.to_numpy()
                marks, pieces, starts, ends = cut_pieces(np.frombuffer(data, np.uint8))
                known = np.isin(pieces, hashes)
                compared = np.flatnonzero(np.isin(~pieces, hashes))
                first, last = starts[known], ends[known]
                breaks = first[1:] > last[:-1]
                runs = list(zip(first[np.append(True, breaks)].tolist(), last[np.append(breaks, True)].tolist())) if len(first) else []
                spans = runs + list(zip(starts[compared].tolist(), ends[compared].tolist()))
                made["mark"].extend([-1 - (doc & SPREAD)] * len(runs) + marks[compared].tolist())
                made["piece"].extend([b""] * len(runs) + [data[a:b] for a, b in spans[len(runs):]])
                made["id"].extend([doc] * len(spans))
                made["row"].extend([row] * len(spans))
                made["start"].extend(a for a, _ in spans)
                made["end"].extend([b for _, b in runs] + [0] * len(compared))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(made.values(), kinds)], names=list(made))


def repeated_spans(batches):
    """Removed spans, from pieces sorted by mark; runs known to repeat pass through."""
    held, last = [], None

    def scan():
        if len(held) < 2:
            return
        which, start, end = later_occurrences([h[1] for h in held], np.array([h[2] for h in held], np.int64))
        for i, a, b in zip(which.tolist(), start.tolist(), end.tolist()):
            yield held[i][2], held[i][3], held[i][4] + a, held[i][4] + b

    def packed(spans):
        columns = list(zip(*spans)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
                                           pa.array(columns[3], pa.int32())], names=["id", "row", "start", "end"])

    for batch in batches:
        spans = []
        for piece in zip(*(c.to_pylist() for c in batch.columns)):
            if piece[0] < 0:
                spans.append(piece[2:])
                continue
            if piece[0] != last and len(held) >= BLOCK_PIECES:
                spans.extend(scan())
                held.clear()
            last = piece[0]
            held.append(piece)
        yield packed(spans)
    yield packed(scan())


def remaining_text(batches):
    """Sizes, digest and removed spans of each document."""
    for batch in batches:
        for part in text_slices(batch, 0):
            made = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "span_starts", "span_ends")}
            for text, row, spans in zip(*(c.to_pylist() for c in part.columns[:3])):
                data, runs = (text or "").encode(), []
                for start, end in sorted((s["start"], s["end"]) for s in spans or () if s["row"] == row):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                digest, at = hashlib.sha256(), 0
                for start, end in runs:
                    digest.update(data[at:start])
                    at = end
                digest.update(data[at:])
                for name, value in zip(made, (len(data), sum(b - a for a, b in runs), len(runs), digest.hexdigest(), [r[0] for r in runs], [r[1] for r in runs])):
                    made[name].append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(3), *[pa.array(v, k) for v, k in zip(made.values(), kinds)]], names=["doc", *made])


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``span_starts`` and ``span_ends`` (in bytes)."""
    ship_package(docs.sparkSession)
    ids = F.coalesce(quoted(id_col).cast("long"), F.lit(LAST))
    # The row tells texts apart that share an id. Both joins below read the same shuffle of the texts.
    rows = docs.select(quoted(text_col).alias("text"), ids.alias("id"), F.hash(quoted(text_col)).alias("row"))
    hashes = rows.select("text", "id").mapInArrow(hashes_of_pieces, "mark long, piece long, id long")
    # One sort serves both windows.
    around = Window.partitionBy("mark").orderBy("piece", "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    repeats = (F.col("mark") < 0) | (F.col("id") > F.min("id").over(Window.partitionBy("mark", "piece").orderBy("id")))
    differs = (F.col("least_piece") != F.col("most_piece")) & (F.col("least_id") != F.col("most_id"))
    found = (hashes.select("*", *[f("piece").over(around).alias(f"{n}_piece") for n, f in (("least", F.min), ("most", F.max))],
                           *[f("id").over(around).alias(f"{n}_id") for n, f in (("least", F.min), ("most", F.max))])
             .select("id", F.when(repeats, F.col("piece")).when(differs, F.bitwise_not("piece")).alias("piece")).where("piece is not null"))
    wanted = found.groupBy("id").agg(F.collect_list("piece").alias("pieces"))
    pieces = (rows.join(wanted, "id").select("text", "id", "row", "pieces")
              .mapInArrow(pieces_to_compare, "mark long, piece binary, id long, row int, start int, end int"))
    spans = pieces.repartition("mark").sortWithinPartitions("mark").mapInArrow(repeated_spans, "id long, row int, start int, end int")
    removed = spans.groupBy("id").agg(F.collect_list(F.struct("row", "start", "end")).alias("spans"))
    return (rows.join(removed, "id", "left").select("text", "row", "spans", F.when(F.col("id") != LAST, F.col("id")).alias("doc"))
            .mapInArrow(remaining_text, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, span_starts array<int>, span_ends array<int>")
            .withColumnRenamed("doc", id_col))


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents"))
