"""Language identification by compression.

Text compresses best with a dictionary in its own language. A dictionary here is plain sample
text, at most ``DICTIONARY_BYTES`` for each language; every text is compressed whole with each
dictionary, and the language of the smallest result wins. How far it wins is the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: The bound of the labelled sample: about so many texts of a language, and so much of each.
SAMPLE_TEXTS = 150
SAMPLE_CHARS = 1000
DICTIONARY_BYTES = 64 << 10
#: Long texts are compressed in pieces, so that the dictionary matters for all of them.
PIECE_BYTES = 8 << 10
#: A text is rejected when its smallest size is not smaller than the next by this share.
NARROW_MARGIN = 0.002

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    """Lower-case words with one space between them; digits and punctuation tell no language."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """One dictionary for each non-null ``lang``, from a bounded sample of its texts.

    The sample takes the texts whose hashed ``doc_id`` falls below a share that gives about
    SAMPLE_TEXTS of them, so it does not depend on how the table is stored.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    counts = {r.lang: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).toLocalIterator()}
    if not counts:
        return {}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    taken: Column = F.lit(False)
    for lang, n in counts.items():
        taken = taken | ((F.col("lang") == lang) & (share < SAMPLE_TEXTS / n))
    sample: dict[str, list[tuple[int, str]]] = {lang: [] for lang in counts}
    cut = usable.filter(taken).select("doc_id", "lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    for row in cut.toLocalIterator():
        sample[row.lang].append((row.doc_id or 0, _letters(row.text)))
    joined = {lang: " ".join(t for _, t in sorted(texts)).encode() for lang, texts in sample.items()}
    return {lang: text[:DICTIONARY_BYTES] for lang, text in joined.items() if len(text) >= 8}


def _compressors(dictionaries: dict[str, bytes]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST, min_match=4, hash_log=16, chain_log=16, window_log=17,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    out = []
    for lang, text in sorted(dictionaries.items()):
        dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        out.append((lang, zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)))
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A null text and one without letters give ``und`` and 0 and are rejected, and so are all texts
    when there are no dictionaries. Equal sizes give the language that sorts first, which is
    rejected as too narrow a win. Columns of ``docs`` with the names of the new ones are replaced.
    """
    held = docs.drop("lang_pred", "score", "rejected")
    names = held.columns

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(dictionaries)
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                data = _letters(text.as_py() or "").encode()
                if not data or not compressors or not any(map(str.isalpha, data.decode())):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
                langs.append(sizes[0][1])
                scores.append(1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
            rejected = [lang == UNDETERMINED or score < NARROW_MARGIN for lang, score in zip(langs, scores, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=[*names, "lang_pred", "score", "rejected"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema]
    return held.mapInArrow(identify, ", ".join([*fields, "lang_pred string", "score double", "rejected boolean"]))


def held_out_documents() -> Column:
    """A quarter of the documents, by a checksum of their id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text", "lang")
    dictionaries = learn_languages(docs.filter(~held_out_documents()))
    found = identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out_documents().alias("held_out"), "lang_pred", "score", "rejected")
