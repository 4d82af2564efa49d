"""Language identification by compression.

For each language a raw-content dictionary of its common words is given to
zstandard. A text is compressed piece by piece with every dictionary; the
language whose dictionary leaves the fewest bytes is chosen. The lead over the second best
says how sure the choice is, and a narrow lead can be rejected.

Odd input: a NULL text, or one without a letter, is ``und`` with score 0 and is
rejected; without any training text every document is ``und``; ties go to the
language first in order.
"""

from __future__ import annotations

from collections import defaultdict

import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import bounded_sample, fold, map_texts, quoted, read_table

#: Training documents per language, at most.
SAMPLE_PER_LANGUAGE = 1000

DICTIONARY_WORDS = 3000

#: Pieces this short are matched against the dictionary alone: they have no
#: history of their own and are too short for a Huffman table.
PIECE_BYTES = 60
LEVEL = 3

#: Least saving against the second best language, as a share of its bytes.
LEAST_MARGIN = 0.002

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def fit_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, bytes]:
    """The common words of each language, the most common last.

    They come from the whole texts of at most ``per_language`` documents of each
    language. A word counts once for every different word before it, so copies of
    a document add no more than one of them. Spark counts; only the words found
    reach the driver.
    """
    known = docs.where(quoted(lang_col).isNotNull() & quoted(text_col).isNotNull())
    chosen = bounded_sample(known.select(quoted(id_col).alias("id"), quoted(lang_col).alias("lang")), "lang", "id", per_language)
    words = F.filter(F.split(F.lower(quoted(text_col)), r"[ \t-\r]+"), lambda word: word != "")
    texts = known.select(quoted(id_col).alias("id"), words.alias("words")).join(F.broadcast(chosen), "id")
    pairs = texts.select("lang", F.explode(F.transform("words", lambda word, at: F.struct(word.alias("word"), F.coalesce(F.get("words", at - 1), F.lit("")).alias("before")))).alias("x"))
    counts = pairs.select("lang", "x.*").distinct().groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), F.desc("word")))
    samples = defaultdict(list)
    for lang, word in counts.withColumn("place", place).where(F.col("place") <= DICTIONARY_WORDS).orderBy("lang", F.desc("place")).select("lang", "word").collect():
        samples[lang].append(word.encode())
    return {lang: b" ".join(found) for lang, found in samples.items()}


class CompressionClassifier:
    """Compares texts with the common words of each language."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.packers = []
        for lang in self.languages:
            dictionary = zstandard.ZstdCompressionDict(samples[lang].rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False).compress)

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin of one text."""
        if not self.languages or not LETTER.search(text or ""):
            return UNKNOWN, 0.0, 0.0
        data = text.lower().encode()
        pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(pack(piece)) for piece in pieces) for pack in self.packers]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
        saved = second - sizes[best]
        # Each byte saved makes the best language 256 times as likely as the second.
        return self.languages[best], 1 / (1 + 256.0 ** -min(saved, 100)), saved / second


def identify_languages(docs: DataFrame, samples: dict[str, bytes], *, id_col: str = "doc_id", text_col: str = "text",
                       least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Per document its id, ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``rejected``."""
    def prepare():
        classify = CompressionClassifier(samples).classify
        return lambda texts: list(zip(*map(classify, texts))) or [[], [], []]

    found = map_texts(docs, prepare, [("lang_pred", "string"), ("score", "double"), ("margin", "double")], id_col, text_col)
    return found.withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("margin") < least_margin))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2)))
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "margin", "rejected")
