"""Quality rules judged per document and per host.

Single documents fail on simple text statistics. Hosts whose documents mostly fail are
dropped whole, which catches the documents that pass by chance. A host's failure rate is
shrunk towards that of all hosts by a beta prior fitted to them, so that a few failures
of a small host prove nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.llm.rows import annotate
from bizgleaner.operators.relational import reuse

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Further limits of natural text: symbols for a hundred words, repeated ones among a hundred
# lines, and the mean length of words.
MAX_SYMBOLS_PERCENT = 10
MAX_REPEATED_LINES_PERCENT = 50
SHORTEST_MEAN, LONGEST_MEAN = 3, 10

# A host goes when its odds of failure are over so many times those of all hosts, and over one.
HOST_ODDS = 4.0

SYMBOLS = b"#*$%&|<>"
SPACE = b"\t\n\x0b\x0c\r "

STATISTICS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
}


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of STATISTICS for one text; see :func:`apply_host_rules`."""
    text = text or ""
    data = text.encode()
    words = data.split()
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    word_chars = len(text) - (len(data) - len(data.translate(None, SPACE)))
    repeated_lines, lines = 0, set()
    for line in data.split(b"\n"):
        if line in lines:
            repeated_lines += 1
        elif line and not line.isspace():
            lines.add(line)
    triples = list(zip(words, words[1:], words[2:]))
    repeat_words = 0
    if len(set(triples)) < len(triples):
        seen, again = set(), set()
        for triple in triples:
            (again if triple in seen else seen).add(triple)
        covered = 0  # words before this place are counted
        for start, triple in enumerate(triples):
            if triple in again:
                repeat_words += start + 3 - max(start, covered)
                covered = start + 3
    return len(words), word_chars, symbols, repeated_lines, repeat_words


def count_lines(text: str | None) -> int:
    """Lines with a word."""
    return sum(1 for line in (text or "").encode().split(b"\n") if line and not line.isspace())


def host_verdicts(judged: DataFrame, host_col: str, failed_col: str, odds: float = HOST_ODDS) -> DataFrame:
    """(``host_col``, ``host_documents``, ``host_failure_rate``, ``host_failed``) per host.

    The rate is the mean of the host's posterior. The prior beta distribution has the mean
    and the variance of the hosts' rates, by the method of moments; hosts that vary no more
    than chance explains share one rate. A host fails when most of its documents do and the
    odds of that rate are over ``odds`` times those of the prior's mean. Rows without a host are
    left out.
    """
    hosts = judged.where(F.col(host_col).isNotNull()).groupBy(host_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(failed_col).cast("long")).alias("failed"))
    hosts = reuse(hosts, "host-failures")
    sums = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("hosts"),
                     F.sum(F.col("n") * F.col("n")).alias("squares"),
                     F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("between")).first()
    weight, mean = 0.0, 0.0
    if sums.hosts:
        mean = sums.failed / sums.n
        chance = mean * (1 - mean)
        spread = sums.between - sums.n * mean * mean - (sums.hosts - 1) * chance
        scale = sums.n - sums.squares / sums.n
        variance = spread / scale if scale > 0 else 0.0
        weight = min(1e6, max(1.0, chance / variance - 1)) if variance > 0 else 1e6
    rate = (F.col("failed") + F.lit(weight * mean)) / (F.col("n") + F.lit(weight))
    limit = max(0.5, odds * mean / (1 + (odds - 1) * mean))
    return hosts.select(host_col, F.col("n").alias("host_documents"), rate.alias("host_failure_rate"),
                        (rate > limit).alias("host_failed"))


def apply_host_rules(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     odds: float = HOST_ODDS) -> DataFrame:
    """``docs`` without their texts, with statistics, the document's verdict and its host's.

    Statistics of the whole text: ``n_words`` (between white space); ``word_chars``, code
    points in them; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with
    a word that equal an earlier line; ``n_repeat_words``, words within three-word runs
    that the text holds twice or more. ``base_failed``: under 50 words, or over half of
    them repeated. ``kept``: the document did not fail in this way, has at most one symbol for
    ten words, at most half of its lines repeated and words of 3 to 10 characters on average,
    and its host did not fail by all these rules.

    A null text has no words. Documents without a host are judged by their own text alone.
    Host verdicts are joined from a written table of the failing hosts only, so rows of a
    host that holds much of the corpus can be spread over tasks.
    """
    judged = annotate(
        docs, text_col, STATISTICS | {"_lines": "long"},
        lambda: lambda texts: [*zip(*map(text_statistics, texts)), map(count_lines, texts)], keep_source=False)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    failed = (F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words"))
              | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES_PERCENT * F.col("_lines"))
              | ~F.col("word_chars").between(SHORTEST_MEAN * F.col("n_words"), LONGEST_MEAN * F.col("n_words")))
    judged = judged.withColumn("base_failed", base_failed).withColumn("_failed", failed).drop("_lines")
    judged = reuse(judged, "text-statistics")
    verdicts = host_verdicts(judged, host_col, "_failed", odds)
    bad = reuse(verdicts.where("host_failed").select(F.col(host_col).alias("_host"), "host_failed"), "failed-hosts")
    joined = judged.drop("host_failed").join(bad, F.col(host_col) == F.col("_host"), "left").drop("_host")
    host_failed = F.coalesce("host_failed", F.lit(False))
    return joined.withColumn("host_failed", host_failed).withColumn(
        "kept", ~F.col("_failed") & ~F.col("host_failed")).drop("_failed")
