"""Quality rules as weak supervision: many rules vote or abstain, and a latent-class model weighs them.

Each rule looks at text statistics and votes "good", "bad" or abstains.  No
rule decides alone.  The votes of the whole corpus are counted per pattern
(at most ``3 ** rules`` patterns, whatever the size of the corpus), and
expectation-maximisation on those counts estimates how often each rule votes
which way on good and on bad texts.  A text's result is the posterior
probability that it is good.

Everything that touches texts is a DataFrame expression, so it runs inside the
JVM.  Texts with null or without words have zero statistics and fail the base
rules.  Columns named like a result column are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.frames import read_table
from marketframe.session import new_work_dir

_BLANK = r"[\x20\x09-\x0D]+"
_NOT_BLANK = r"[^\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# name -> (votes good if, votes bad if); otherwise the rule abstains.  Lacking one fault says little about the
# others, so fault rules never vote good.
RULES: dict[str, tuple[str, str]] = {
    "length": ("n_words >= 100", "n_words < 50"),
    "prose": ("n_symbols < 0.02 * n_words and n_capitals < 0.15 * word_chars and n_repeat_words < 0.3 * n_words", "false"),
    "word_length": ("false", "word_chars not between 2.5 * n_words and 12 * n_words"),
    "symbols": ("false", "n_symbols > 0.1 * n_words"),
    "repeated_words": ("false", "n_repeat_words > 0.4 * n_words"),
    "repeated_lines": ("false", "n_dup_lines > 0.5 * n_lines"),
    "capitals": ("false", "n_capitals > 0.4 * word_chars"),
    "exclamations": ("false", "n_exclamations > 0.3 * n_words"),
}
MODEL_STATISTICS = [*STATISTICS, "n_lines", "n_capitals", "n_exclamations"]


def text_statistics(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics that the rules look at.

    ``n_repeat_words`` counts the words covered by three-word windows that the
    text holds at least twice.  Windows are sorted by their whole hash and their
    position inside one array per text, so the cost stays close to linear for
    very long texts.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    df = texts.drop(*MODEL_STATISTICS)
    df = df.withColumn("__words", F.filter(F.split(whole, _BLANK), lambda w: w != ""))
    df = df.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    windows = F.when(F.size("__hashes") < 3, F.array().cast("array<bigint>")).otherwise(F.zip_with(
        F.zip_with(F.slice("__hashes", F.lit(1), F.size("__hashes") - 2), F.slice("__hashes", F.lit(2), F.size("__hashes") - 2),
                   lambda a, b: F.xxhash64(a, b)),
        F.slice("__hashes", F.lit(3), F.size("__hashes") - 2),
        lambda ab, c: F.xxhash64(ab, c)))
    df = df.withColumn("__windows", windows)
    keyed = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("key"), i.cast("bigint").alias("at"))))
    df = df.withColumn("__sorted", F.when(F.size(F.array_distinct("__windows")) == F.size("__windows"),
                                          F.array().cast("array<struct<key:bigint,at:bigint>>")).otherwise(keyed))
    n = F.size("__sorted")
    # A plain field access would be repeated for every element; transform() keeps the array once.
    df = df.withColumn("__keys", F.transform("__sorted", lambda k: k["key"]))
    repeated = F.sort_array(F.filter(F.transform("__sorted", lambda k, i: F.when(
        ((i > 0) & (F.get("__keys", i - 1) == F.get("__keys", i))) | ((i < n - 1) & (F.get("__keys", i + 1) == F.get("__keys", i))),
        k["at"])), lambda p: p.isNotNull()))
    df = df.withColumn("__at", repeated)
    covered = F.when(F.size("__at") == 0, F.lit(0)).otherwise(3 + F.aggregate(
        F.zip_with(F.slice("__at", F.lit(2), F.greatest(F.size("__at") - 1, F.lit(0))),
                   F.slice("__at", F.lit(1), F.greatest(F.size("__at") - 1, F.lit(0))),
                   lambda b, a: F.least(b - a, F.lit(3)).cast("int")),
        F.lit(0), lambda total, x: total + x))
    df = df.withColumn("__lines", F.filter(F.split(whole, "\n"), lambda line: line.rlike(_NOT_BLANK)))

    def count_of(pattern: str) -> Column:
        """Characters of the text that the pattern leaves."""
        return F.length(F.regexp_replace(whole, pattern, "")).cast("long")

    return df.select(
        *texts.drop(*MODEL_STATISTICS).columns,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        count_of(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        count_of(r"\P{Lu}+").alias("n_capitals"),
        count_of(r"[^!]+").alias("n_exclamations"))


def fit_rules(counts: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Prior of "good" and, per rule and vote, its probability on good and on bad texts.

    ``counts`` maps vote patterns to numbers of texts.  The first guess holds a
    text with any "bad" vote to be bad: junk comes in kinds, and each kind trips
    few of the rules.  Rules are then weighed by how they agree.
    """
    if not counts:
        return 0.5, []
    n_rules = len(next(iter(counts)))
    belief = {p: 0.05 if -1 in p else 0.95 for p in counts}
    prior, tables = 0.5, []
    for _ in range(rounds):
        good = sum(n * belief[p] for p, n in counts.items())
        total = sum(counts.values())
        bad = total - good
        prior = min(max(good / total, 0.01), 0.99)
        tables = []
        for rule in range(n_rules):
            table = {}
            for vote in (-1, 0, 1):
                g = sum(n * belief[p] for p, n in counts.items() if p[rule] == vote)
                b = sum(n * (1 - belief[p]) for p, n in counts.items() if p[rule] == vote)
                # A vote is held to mean what it says: it never counts for the other side.
                pg, pb = (g + 1) / (good + 3), (b + 1) / (bad + 3)
                if vote and (pg - pb) * vote < 0:
                    pg = pb = (g + b + 1) / (total + 3)
                table[vote] = (pg, pb)
            tables.append(table)
        new = {}
        for p in counts:
            odds = math.log(prior / (1 - prior)) + sum(math.log(t[v][0] / t[v][1]) for t, v in zip(tables, p))
            new[p] = 1 / (1 + math.exp(-max(min(odds, 500), -500)))
        change = max(abs(new[p] - belief[p]) for p in counts)
        belief = new
        if change < 1e-9:
            break
    return prior, tables


def rate_quality(texts: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the statistics, ``base_failed``, ``quality`` (posterior of "good") and ``kept``.

    The statistics are written once to the session's shared folder, because
    the model needs a pass over all votes before any text can be judged.
    """
    spark = texts.sparkSession
    path = new_work_dir(spark, "quality")
    rated = text_statistics(texts, text)
    if not keep_text:
        rated = rated.drop(text)
    rated.write.parquet(path)
    rated = spark.read.schema(rated.schema).parquet(path)

    ballots = {name: F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end") for name, (good, bad) in RULES.items()}
    votes = rated.select(*[vote.alias(name) for name, vote in ballots.items()])
    counts = {tuple(row[:-1]): row[-1] for row in votes.groupBy(*RULES).count().collect()}  # at most 3 ** len(RULES) rows
    prior, tables = fit_rules(counts)
    odds = F.lit(math.log(prior / (1 - prior)))
    for vote, table in zip(ballots.values(), tables):
        weight = {v: math.log(good / bad) for v, (good, bad) in table.items()}
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rated = rated.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))})
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_PROBABILITY))


def drop_low_quality(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    return rate_quality(documents, text).where("kept").select(*documents.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rated = rate_quality(documents, keep_text=False)
    return rated.select("doc_id", *STATISTICS, "base_failed", "kept", "quality")
