"""Tell the language of a text by how well it compresses.

Zstandard can start from a dictionary, raw text that it may refer back to. A text
gets shorter the more it shares with the dictionary, so it is encoded once with
sample text of each language, and the language with the shortest encoding wins.
Where two languages come close, the answer is not reliable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwalk.llm.common import text_tag

UNKNOWN = "und"
LETTER = r"\p{L}"
# Longer texts are encoded in blocks of this many bytes, so that each block leans on the dictionary and not on the text itself.
BLOCK = 4096


def language_samples(docs: DataFrame, texts: int = 100, piece: int = 1000) -> dict[str, str]:
    """Sample text of each ``lang``, the language with the most documents first.

    A sample holds the first ``piece`` characters of ``texts`` different texts,
    those with the smallest hashes, so reruns agree. Rows without a language or a
    letter teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("lang", text_tag(F.col("text")).alias("tag"), "text")
    order = Window.partitionBy("lang").orderBy("tag")
    chosen = known.select("lang", "tag").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
    # ``texts`` short rows a language.
    pieces = known.join(F.broadcast(chosen), ["lang", "tag"]).groupBy("lang", "place").agg(F.min(F.substring("text", 1, piece)).alias("piece"))
    found = pieces.groupBy("lang").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "piece"))), lambda x: x["piece"]), "\n").alias("sample"))
    sizes = known.groupBy("lang").count()
    return {r.lang: r.sample for r in found.join(sizes, "lang").orderBy(F.desc("count"), "lang").collect()}


@dataclass
class LanguageModel:
    """Encoders that start from sample text of a language each."""

    samples: dict[str, str]

    def __post_init__(self) -> None:
        import zstandard as z

        # Given in full, since a compression level means other settings for another size of sample.
        search = {"window_log": 17, "hash_log": 17, "chain_log": 17, "search_log": 3, "min_match": 4, "strategy": z.STRATEGY_LAZY}
        settings = z.ZstdCompressionParameters(**search, write_content_size=0, write_checksum=0, write_dict_id=0)
        self.encoders = {}
        for lang, sample in self.samples.items():
            words = z.ZstdCompressionDict(sample.lower().encode(), dict_type=z.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            self.encoders[lang] = z.ZstdCompressor(dict_data=words, compression_params=settings)

    def closest(self, text: str) -> tuple[str, float]:
        """The language with the shortest encoding, and by what share it is shorter than the next; a tie goes to the earlier one."""
        data = text.lower().encode()
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = {lang: sum(len(encoder.compress(block)) for block in blocks) for lang, encoder in self.encoders.items()}
        best = min(sizes, key=sizes.__getitem__)
        others = [size for lang, size in sizes.items() if lang != best]
        return best, 1 - sizes[best] / min(others) if others else 1.0


def languages(docs: DataFrame, samples: dict[str, str], margin: float = 0.01) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``sure`` of every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the share by which the best encoding is shorter than the next,
    and ``sure`` says whether it reaches ``margin``. A text that is null or has no
    letter is 'und' with score 0, and so is every text if there are no samples.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(samples)
        for batch in batches:
            found = [model.closest(text.as_py()) if text.is_valid and samples else (UNKNOWN, 0.0) for text in batch.column("text")]
            lang, score = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lang, score], names=["doc_id", "lang_pred", "score"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text").rlike(LETTER), F.col("text")).alias("text"))
    return own.mapInArrow(read, "doc_id long, lang_pred string, score double").withColumn("sure", F.col("score") >= margin)


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that is never learned from; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def identified_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out; see ``languages``."""
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    return languages(docs, samples).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "sure")
