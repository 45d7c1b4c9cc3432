"""URL filter: listed rules first, a character language model for the rest.

URLs that a rule decides are examples of accepted and rejected ones. Two Markov models of their
characters, one per side, use the longest context they have seen (two characters, one or none) by
Witten-Bell smoothing. Another URL is judged by how much likelier one model finds it per
character than the other, against a threshold calibrated on the examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Every character is one of these, a digit, or another one; 0 stands before the first.
SYMBOLS = LOWER + "/.-_?=&%:#"
DIGIT, OTHER = len(SYMBOLS) + 1, len(SYMBOLS) + 2
N = OTHER + 1

#: (verdict, host and path): a rule holds for the host, its subdomains, and all longer paths.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both are empty when it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _matched(rules: tuple[tuple[str, str], ...], value: int) -> Column:
    """The verdict (0) or text (1) of the longest rule that fits ``host`` and ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule[1].partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule[value]).otherwise(found)
    return found


def _trigrams(url: Column) -> Column:
    """A number below ``N ** 3`` for each character of a URL and the two before it."""
    plain = F.regexp_replace(F.translate(url, UPPER, LOWER), f"[^{LOWER}0-9/._?=&%:#-]", "~")
    characters = F.filter(F.split(plain, "(?!^)"), lambda c: c != "")
    symbols = F.transform(
        characters,
        lambda c: F.when(c == "~", OTHER).when(c.between("0", "9"), DIGIT).otherwise(F.instr(F.lit(SYMBOLS), c)),
    )
    # Shifted copies meet element by element: a lambda that reached back into the whole array
    # would compute that array anew for every element.
    start = F.array(F.lit(0))
    before = F.zip_with(F.concat(start, start, symbols), F.concat(start, symbols), lambda a, b: a * N + b)
    return F.filter(F.zip_with(before, symbols, lambda ab, c: ab * N + c), lambda g: g.isNotNull())


def _smoothed(cells: DataFrame, seen: str) -> DataFrame:
    """Replace the counts ``seen`` by the logarithm of each trigram's smoothed probability."""

    def over(value: Column, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*keys))

    n = F.col(seen).cast("double")
    ones = F.when(F.col("n1") > 0, 1.0).otherwise(0.0)
    return (
        cells.withColumns({"n0": over(n, "all"), "n1": over(n, "middle", "last"), "c1": over(n, "middle"), "c2": over(n, "first", "middle"), "u": over(n, "last")})
        .withColumns({"t1": over(ones / N, "middle"), "t2": over(F.when(n > 0, 1.0).otherwise(0.0), "first", "middle")})
        .withColumn("p", (F.col("u") + 1) / (F.col("n0") + N))
        .withColumn("p", F.when(F.col("c1") > 0, (F.col("n1") + F.col("t1") * F.col("p")) / (F.col("c1") + F.col("t1"))).otherwise(F.col("p")))
        .withColumn("p", F.when(F.col("c2") > 0, (n + F.col("t2") * F.col("p")) / (F.col("c2") + F.col("t2"))).otherwise(F.col("p")))
        .withColumn(seen, F.ln("p"))
        .select("gram", "all", "first", "middle", "last", "accepted", "rejected")
    )


def _model(examples: DataFrame) -> DataFrame:
    """One row with an array of ``N ** 3`` numbers, whatever the size of the input: how much
    likelier an accepted URL continues with each trigram than a rejected one."""
    side = F.col("rule_verdict") == "allow"
    counts = examples.select(side.alias("side"), F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.count_if("side").alias("accepted"), F.count_if(~F.col("side")).alias("rejected")
    )
    cells = examples.sparkSession.range(N**3).select(
        F.col("id").cast("int").alias("gram"),
        F.lit(0).alias("all"),
        F.expr(f"id div {N * N}").alias("first"),
        F.expr(f"id div {N} % {N}").alias("middle"),
        F.expr(f"id % {N}").alias("last"),
    )
    cells = cells.join(counts, "gram", "left").fillna(0)
    ratios = _smoothed(_smoothed(cells, "accepted"), "rejected")
    pairs = F.array_sort(F.collect_list(F.struct("gram", (F.col("accepted") - F.col("rejected")).alias("ratio"))))
    return ratios.agg(F.transform(pairs, lambda p: p.ratio).alias("ratios"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``, one row per page.

    ``rule`` is the longest rule that fits and decides the verdict; where none fits it is null
    and the models decide. ``score`` is the log-likelihood difference per character less the
    threshold; above 0 a URL is allowed. A null or empty URL scores 0 and is allowed, and so is
    every URL without a rule when one side has no examples. Repeated rows get equal results;
    other columns are ignored; an empty table gives an empty table.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    judged = parsed.withColumns({"rule": _matched(rules, 1), "rule_verdict": _matched(rules, 0), "grams": _trigrams(F.coalesce("url", F.lit("")))})
    # A scalar subquery: the model reaches the tasks as one constant of a fixed size.
    spark = pages.sparkSession
    ratios = spark.createDataFrame(_model(judged.filter("rule is not null")).collect(), "ratios array<double>")
    scored = judged.withColumn("ratios", ratios.scalar()).withColumn(
        "raw", F.aggregate("grams", F.lit(0.0), lambda total, g: total + F.get("ratios", g)) / F.greatest(F.size("grams"), F.lit(1))
    )
    sides = scored.filter("rule is not null").groupBy("rule_verdict").agg(F.avg("raw").alias("mean"), F.stddev_pop("raw").alias("spread"))
    found = {r.rule_verdict: r for r in sides.collect()}
    threshold = float("-inf")
    if len(found) == 2:
        yes, no = found["allow"], found["block"]
        share = (no.spread + 1e-9) / (yes.spread + no.spread + 2e-9)
        threshold = no.mean + (yes.mean - no.mean) * share
    score = F.when(F.size("grams") > 0, F.col("raw") - threshold).otherwise(0.0)
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", F.when(score >= 0, "allow").otherwise("block")).alias("verdict"),
        score.alias("score"),
    )


def page_url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return filter_urls(spark.read.parquet(f"{corpus_dir}/pages.parquet"))
