"""Group spelling variants of words.

Two words are near if one inserted, deleted or replaced character turns one into the other. To find
such pairs without comparing all words, letters are reduced to a few symbols. A reduced word has a
small full neighbourhood: every string of symbols within one edit of it. Near words have reduced
words within one edit, so a join of all neighbourhoods with the reduced vocabulary meets every near
pair, and the words themselves then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.blocks import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[A-Za-zÀ-ÿ]+"
#: More symbols mean larger neighbourhoods, fewer ones more words that share a reduced word.
SYMBOLS = "012345"
MIN_LENGTH = 7
MIN_COUNT = 2
#: Neighbourhoods grow with the square of the length; words longer than this meet by their halves.
LONG = 64
#: A near word is the usual form if it is at least this many times as frequent.
RATIO = 10

_LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
_REDUCED = "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in _LETTERS)


def document_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word``, one row per run of Latin letters of at least ``min_length`` characters.

    Only A-Z are lower-cased. A null text has no words.
    """
    words = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))).alias("word"))
    return words.filter(F.char_length("word") >= min_length).withColumn("word", F.translate("word", UPPER, LOWER))


def reduced(word: Column) -> Column:
    """The word with each character replaced by one of the symbols; unusual ones get the first."""
    return F.regexp_replace(F.translate(word, _LETTERS, _REDUCED), f"[^{SYMBOLS}]", SYMBOLS[0])


def neighbourhood(word: Column) -> Column:
    """Hashes of all strings of symbols within one edit of a reduced word, itself included."""
    length = F.char_length(word)
    places = F.sequence(F.lit(1), length)

    def replaced(symbol: str, skipped: int) -> Column:
        """``symbol`` put at each place, instead of ``skipped`` characters."""
        return F.transform(
            F.sequence(F.lit(1), length + 1 - skipped),
            lambda i: F.xxhash64(F.concat(F.substr(word, F.lit(1), i - 1), F.lit(symbol), F.substr(word, i + skipped))),
        )

    deleted = F.transform(places, lambda i: F.xxhash64(F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))))
    return F.array_distinct(F.concat(deleted, *[replaced(s, n) for s in SYMBOLS for n in (0, 1)]))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each ordered pair of near words in ``words`` (``word``, ``n``).

    Reduced words meet by 64-bit hashes; equal hashes of different ones only cost a comparison.
    """
    short = words.filter(F.char_length("word") <= LONG)
    keyed = short.withColumn("reduced", reduced(F.col("word"))).withColumn("code", F.xxhash64("reduced"))
    vocabulary = keyed.select("reduced", "code").distinct()
    around = vocabulary.select("code", F.explode(neighbourhood(F.col("reduced"))).alias("other"))
    others = keyed.select(F.col("code").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = around.join(others, "other").select("code", "near", "near_n")
    pairs = keyed.select("code", "word").join(met, "code").select("word", "near", "near_n")
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).unionByName(long_near_words(words))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one edit turns ``a`` into the different word ``b``; time grows in proportion to long words.

    The length of the common beginning is found bit by bit, then the rest behind one edit must agree.
    """
    shorter = F.least(F.char_length(a), F.char_length(b))

    def longer_beginning(common: Column, step: Column) -> Column:
        more = common + step
        agrees = (more <= shorter) & (F.substr(a, F.lit(1), more) == F.substr(b, F.lit(1), more))
        return F.when(agrees, more).otherwise(common)

    steps = F.array(*[F.lit(1 << bit) for bit in range(30, -1, -1)])
    common = F.aggregate(steps, F.lit(0), longer_beginning)
    rest_a = F.substr(a, common + F.when(F.char_length(a) >= F.char_length(b), 2).otherwise(1))
    rest_b = F.substr(b, common + F.when(F.char_length(b) >= F.char_length(a), 2).otherwise(1))
    return rest_a == rest_b


def long_near_words(words: DataFrame) -> DataFrame:
    """``near_words`` for pairs with a word longer than ``LONG``: one edit leaves the first or the last
    half of the shorter word as it is, so only words that share a half are compared."""
    length = F.char_length("word")
    half = F.floor(F.col("shorter") / 2).cast("int")
    halves = (
        words.filter(length >= LONG)
        .withColumn("shorter", F.explode(F.array(length, length - 1)))
        .withColumn("half", F.explode(F.array(F.substr("word", F.lit(1), half), F.substr("word", length - half + 1))))
        .select("word", "n", "shorter", F.xxhash64("half").alias("key"))
    )
    others = halves.select("shorter", "key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    long_pair = F.greatest(F.char_length("word"), F.char_length("near")) > LONG
    met = halves.join(others, ["shorter", "key"]).filter(long_pair & (F.col("word") != F.col("near")))
    return met.filter(one_edit_apart(F.col("word"), F.col("near"))).select("word", "near", "near_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    A form is ``RATIO`` times as frequent as its word, so no chain is longer than the digits of the
    largest count. Each round is written to the shared checkpoint folder.
    """
    onward = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        found = stored(found.join(onward, "root", "left").select("word", "root", "next"), "spelling_roots")
        if found.filter("next is not null").isEmpty():
            return found.select("word", "root")
        found = found.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``, one row per distinct word.

    ``words`` has a row with ``word`` per occurrence; null and words that are too short or too rare
    are left out, before anything else is counted. ``n_near`` is the number of near words. ``form``
    is the most frequent of them (the first in code-point order among equals) if it is ``ratio``
    times as frequent as the word, else null. ``root`` follows forms to the last one, and is the
    word itself if it has none. An empty table gives an empty table.
    """
    counted = words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.filter(F.col("n") >= min_count), "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = counted.join(near, "word", "left")
    usual = -F.col("best.rank") >= F.col("n") * ratio
    found = stored(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = last_forms(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spelling(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return spelling_variants(document_words(docs, MIN_LENGTH))
