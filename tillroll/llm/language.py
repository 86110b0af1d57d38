"""Language identification by compression.

A text compresses best with the dictionary of its own language. Each language
seen in labelled documents gets a dictionary of raw text samples; a text is
compressed once with each, and the smallest result names its language. Long
texts are compressed in blocks that each start from the dictionary alone:
otherwise a text's own beginning soon serves as well as any dictionary, and
the lead of the right language stops growing while the text goes on.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
BLOCK_BYTES = 1 << 16  # less than a dictionary, and with it within the compressor's window
_NOT_LETTERS = (string.digits + string.punctuation).encode()


def letters(text: str | None) -> bytes:
    """The text in lower case without ASCII digits and punctuation, white space as single spaces."""
    return b" ".join((text or "").lower().encode(errors="replace").translate(None, _NOT_LETTERS).split())


def learn_samples(labelled: DataFrame, excerpts: int = 400, excerpt_chars: int = 256) -> dict[str, bytes]:
    """Collect a dictionary of at most ``excerpts`` excerpts for each language of ``labelled.lang``.

    An excerpt starts at a hashed position of a document, and hashes choose the
    documents too, so the sample is spread over the whole table and the same on
    every run. Its size depends on the number of languages alone:
    100 KB each by default. Rows without text or language are passed over.
    """
    usable = labelled.where("lang IS NOT NULL AND length(trim(text)) > 0")
    order = F.xxhash64("doc_id", "text")
    start = 1 + F.pmod(order, F.greatest(F.lit(1), F.length("text") - excerpt_chars))
    cuts = usable.select("lang", order.alias("order"), F.substr("text", start.cast("int"), F.lit(excerpt_chars)).alias("excerpt"))
    # A bound on the hash leaves a few times the excerpts needed, however many documents a language has.
    counts = usable.groupBy("lang").agg(F.count("*").alias("n_docs"))
    near = F.abs(F.col("order") / 2.0 ** 63) <= 4.0 * excerpts / F.col("n_docs")
    cuts = cuts.join(F.broadcast(counts), "lang").where(near)
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt"))
    rows = cuts.withColumn("n", first).where(F.col("n") <= excerpts).select("lang", "n", "excerpt").collect()
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows):
        samples.setdefault(row.lang, []).append(letters(row.excerpt))
    return {lang: b" ".join(parts) for lang, parts in samples.items()}


def _compressors(samples: dict[str, bytes]) -> dict[str, zstd.ZstdCompressor]:
    # Matches of three bytes count, since syllables tell languages apart; the standard levels look for longer ones.
    settings = zstd.ZstdCompressionParameters(
        strategy=zstd.STRATEGY_GREEDY, min_match=3, search_log=4, target_length=16, window_log=18, chain_log=16,
        hash_log=16, write_checksum=False, write_content_size=False, write_dict_id=False)
    made = {}
    for lang, sample in sorted(samples.items()):
        words = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        made[lang] = zstd.ZstdCompressor(compression_params=settings, dict_data=words)
    return made


def compressed_size(body: bytes, compressor: zstd.ZstdCompressor) -> int:
    """The bytes that all blocks of ``body`` take, each compressed with a fresh dictionary."""
    view = memoryview(body)
    return sum(len(compressor.compress(view[at:at + BLOCK_BYTES])) for at in range(0, len(view), BLOCK_BYTES))


def decide(sizes: dict[str, int], min_margin: float, min_bytes: int) -> tuple[str, float, bool]:
    """Language, confidence and rejection from the compressed sizes in bytes; ties go to the first language by name."""
    best = min(sizes, key=lambda lang: (sizes[lang], lang))
    second = min((n for lang, n in sizes.items() if lang != best), default=math.inf)
    confidence = 1 / sum(math.exp((sizes[best] - n) / 2) for n in sizes.values())
    return best, confidence, second - sizes[best] < max(min_bytes, min_margin * sizes[best])


def identify(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.002, min_bytes: int = 2) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to ``docs``, replacing columns of those names.

    Whole texts are compressed. A text is rejected if the second-best language
    is less than ``min_margin`` of the compressed size behind, or less than
    ``min_bytes``, which decides for short texts. A text that is null or has
    no letters gets ``und``, score 0 and is rejected, as does every text when
    ``samples`` is empty.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value)
        for batch in rows:
            found = []
            for scalar in batch.column("text"):
                text = scalar.as_py()
                if not compressors or not text or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, True))
                    continue
                body = letters(text)
                found.append(decide({lang: compressed_size(body, c) for lang, c in compressors.items()}, min_margin, min_bytes))
            langs, scores, rejected = zip(*found) if found else ((),) * 3
            yield pa.record_batch([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                   pa.array(rejected, pa.bool_())], schema.names)

    return docs.mapInArrow(batches, schema)
