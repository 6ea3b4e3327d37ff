"""Collocation extraction: frequent phrases whose parts co-occur far more often than their own frequencies predict."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.phrase_counts import SHARDS, frequent_phrases
from itinera.operators.joins import JoinSpec, lookup, lookup_all
from itinera.operators.ranking import with_sequence_number
from itinera.sources.scratch import staged

MIN_COUNT = 100
MAX_PHRASE_WORDS = 5
TOP_PHRASES = 2000


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_PHRASE_WORDS,
    top: int = TOP_PHRASES,
    subsumption_percent: int = 100,
    shards: int = SHARDS,
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score) for the `top` phrases of 2 to `max_words` words per `lang`.

    `a` is the phrase count, at least `min_count`, and `n` is the total word count of its language. Each split of the
    phrase into two parts with counts `l` and `r` scores floor(1000 * a * n / (l * r)) in exact arithmetic. The
    lowest-scoring split is used, or the earliest one on a tie. A phrase is dropped as a fragment if a longer phrase
    accounts for at least `subsumption_percent` percent of its occurrences. Ranking ties are broken by descending `a`,
    then by the byte order of the phrase.

    See `frequent_phrases` for tokenisation and the handling of nulls, duplicate rows and extra columns. Texts are never
    truncated, and empty input returns no rows.
    """
    counts = frequent_phrases(docs, min_count, max_words, shards)
    candidates = counts.where("words > 1").withColumnRenamed("count", "a")
    prefix_suffix_sql = "substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)"
    subphrase = f"explode(array({prefix_suffix_sql})) AS phrase"
    # Extending a phrase never increases its count, so checking one-word extensions is sufficient.
    extended = (
        candidates.selectExpr("lang", subphrase, "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    phrases = candidates.join(extended, ["lang", "phrase"], "left")
    phrases = phrases.where(
        f"longer IS NULL OR 100 * longer < {int(subsumption_percent)} * a"
    )

    splits = phrases.selectExpr(
        "lang", "phrase", "a", "words", "explode(sequence(1, words - 1)) AS k"
    )
    part_exprs = (
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - words) AS tail",
    )
    join_specs = [
        JoinSpec(
            counts.selectExpr("lang", "phrase AS head", "count AS l"), ["lang", "head"]
        ),
        JoinSpec(
            counts.selectExpr("lang", "phrase AS tail", "count AS r"), ["lang", "tail"]
        ),
        JoinSpec(
            staged(counts.where("words = 0").selectExpr("lang", "count AS n")), ["lang"]
        ),
    ]
    a, n, left, right = (f"CAST({name} AS decimal(18))" for name in "anlr")
    min_split = F.expr(
        f"min(struct(1000 * {a} * {n} div ({left} * {right}) AS score, k, l, r)) AS cut"
    )
    joined = lookup_all(
        staged(splits.selectExpr("*", *part_exprs)), join_specs, ["phrase"]
    )
    scored = staged(
        joined.groupBy("lang", "phrase", "a", "n")
        .agg(min_split)
        .select("*", "cut.*")
        .drop("cut")
    )

    ordered = with_sequence_number(
        scored, ["lang", F.desc("score"), F.desc("a"), "phrase"], "place"
    )
    lang_offsets = staged(ordered.groupBy("lang").agg(F.min("place").alias("first")))
    ranked = lookup(ordered, lang_offsets, "lang", "place").withColumn(
        "rank", F.expr("place - first + 1")
    )
    return ranked.where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
