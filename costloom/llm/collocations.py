"""Collocations: phrases whose parts occur together far more often than apart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.llm.phrase_counts import BLOCK_BYTES, PhraseCounts
from costloom.llm.relays import FAN_OUT
from costloom.operators.lookup import Lookup
from costloom.settings import shuffle_partitions

UNKNOWN_LANGUAGE = "und"

# The tables of phrases grow with the corpus, and each is joined twice.
_BROADCAST_FRACTION = 1 / 16

_BINS_PER_DOUBLING = 16


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbing_percent: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Every phrase of 2 to `max_words` words that occurs `min_count` times in a language of `docs` (lang, text).

    A row has `lang`, `phrase`, its count `a`, and the language's number of words `n`. Cutting the phrase in two
    gives parts that occur `l` and `r` times, and a `score` of a million times a squared over l times r, rounded down.
    The cut with the lowest score counts, and of equal ones the first. A phrase is left out if a longer one that
    contains it accounts for `absorbing_percent` of its occurrences.

    `PhraseCounts` says what a word is. Overlapping occurrences count, and so do repeated rows. A null text is
    empty, a null language is `und`, and other columns are ignored. Texts of any length count whole.
    """
    if max_words < 2:
        raise ValueError("A phrase has at least two words")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    counts = PhraseCounts(docs, lang, F.col("text"), min_count, block_bytes, fan_out)
    words, *levels = counts.levels(max_words)
    no_counts = F.array().cast("array<long>")
    phrases = words.withColumns(
        {"phrase": F.col("word"), "lefts": no_counts, "rights": no_counts}
    )
    scored = None
    for level, longer in zip(levels, [*levels[1:], None]):
        phrases = _with_phrase_text(level, phrases)
        if longer is not None:
            phrases = materialize(phrases)
        standing = _score_phrases(
            phrases
            if longer is None
            else _drop_subsumed_phrases(phrases, longer, absorbing_percent)
        )
        scored = standing if scored is None else scored.union(standing)
    with_totals = Lookup(counts.totals(), ["lang"]).attach(scored, spread_by="phrase")
    return with_totals.select("lang", "phrase", "a", "l", "r", "n", "score")


def _with_phrase_text(level: DataFrame, shorter: DataFrame) -> DataFrame:
    """The phrases of a level with their text, and the counts of the `lefts` and `rights` of their cuts in order."""
    facts = F.struct("lang", "phrase", "count", "lefts", "rights").alias("half")
    uses = level.select(
        F.explode(F.array("prefix", "suffix")).alias("half_id"),
        F.lit(1).alias("line_count"),
    )
    halves = Lookup(
        shorter.select(F.col("id").alias("half_id"), facts),
        ["half_id"],
        uses,
        share=_BROADCAST_FRACTION,
    )
    for half in ("prefix", "suffix"):
        level = halves.attach(level.withColumnRenamed(half, "half_id"), spread_by="id")
        level = level.drop("half_id").withColumnRenamed("half", half)
    return level.select(
        "id",
        "count",
        "prefix.lang",
        F.concat_ws(
            " ", "prefix.phrase", F.substring_index("suffix.phrase", " ", -1)
        ).alias("phrase"),
        F.concat("prefix.lefts", F.array("prefix.count")).alias("lefts"),
        F.concat(F.array("suffix.count"), "suffix.rights").alias("rights"),
    )


def _drop_subsumed_phrases(
    phrases: DataFrame, longer: DataFrame, percent: int
) -> DataFrame:
    """No phrase is more frequent than its parts, so it is enough to look at those with one word more."""
    extensions = longer.select(
        F.explode(F.array("prefix", "suffix")).alias("id"), "count"
    )
    greatest = extensions.groupBy("id").agg(F.max("count").alias("extended"))
    compared = phrases.join(greatest, "id", "left")
    return compared.where(
        F.isnull("extended") | (100 * F.col("extended") < percent * F.col("count"))
    )


def association_score(together: Column, left: Column, right: Column) -> Column:
    """A million times `together` squared over `left` times `right`, rounded down. Exact for counts of 15 digits."""
    together, left, right = (
        count.cast("decimal(15,0)") for count in (together, left, right)
    )
    return F.call_function("div", together * together * 1_000_000, left * right)


def _score_phrases(phrases: DataFrame) -> DataFrame:
    def cut(left: Column, at: Column) -> Column:
        right = F.col("rights")[at]
        return F.struct(
            association_score(F.col("count"), left, right).alias("score"),
            at,
            left.alias("l"),
            right.alias("r"),
        )

    weakest = phrases.withColumn("cut", F.array_min(F.transform("lefts", cut)))
    return weakest.select(
        "lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "cut.score"
    )


def select_top_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Each language's first collocations with their `rank` from 1: by score, then count, then the phrase's bytes.

    A histogram of the scores says which phrases are in the running. In case very many of those tie, they are dealt
    into lots, of which only the leaders meet in one task.
    """
    scored = materialize(scored)
    band = F.floor(_BINS_PER_DOUBLING * F.log2(F.col("score") + 1))
    bands = scored.groupBy("lang", band.alias("band")).count()
    higher = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    ) - F.col("count")
    needed = bands.withColumn("higher", higher).where(F.col("higher") < per_language)
    lowest = Lookup(
        needed.groupBy("lang").agg(F.min("band").alias("lowest_band")), ["lang"]
    )
    running = lowest.attach(scored, spread_by="phrase").where(
        band >= F.col("lowest_band")
    )

    def leaders(rows: DataFrame, *group: Column | str) -> DataFrame:
        best_first = Window.partitionBy(*group).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked = rows.withColumn("rank", F.row_number().over(best_first))
        return ranked.where(F.col("rank") <= per_language)

    lot = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(scored.sparkSession)))
    ranked = leaders(leaders(running, "lang", lot), "lang")
    return ranked.select(
        "lang", F.col("rank").cast("long"), *scored.drop("lang").columns
    )
