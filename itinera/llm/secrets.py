"""Detect credentials in pure SQL, using a few fixed patterns and two Markov models for all other key formats.

One character-level Markov chain is trained on random strings and the other on ordinary identifiers. A long token is
flagged if it is much more likely under the first. Unlike an entropy test, this does not flag long, varied identifiers.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.literals import word_array
from itinera.llm.documents import sample_texts
from itinera.llm.matches import let, pattern_literal, redact_spans, find_regex_spans

# Characters allowed in a token, grouped by class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/=_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)

MIN_LENGTH = 16
MIN_LOG_RATIO = 8.0
SAMPLE_SIZE = 2_000
WORDS_PER_SAMPLE = 8

# Interpolation weight of the class-level transition probability, which generalises to unseen languages.
CLASS_SHARE = 0.25

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""

# Rule-based detectors that need no model: kind -> (regex, SQL for the match score, or null to reject the match).
PATTERNS = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        f"IF(length(regexp_extract(found, {pattern_literal(_ASSIGNMENT_PATTERN)}, 2)) >= 8, 1, NULL)",
    ),
    "access": ("AKIA[A-Z0-9]{12,}+", "1"),
    "hex": ("[0-9a-f]{32,}+", "1"),
}

# Words that are common in source code identifiers, regardless of the corpus language.
_PROGRAMMING_WORDS = """
    abstract access account action adapter add address application array async attribute base buffer build builder cache
    callback change check class client column command component config connection container content context controller
    count create current data database date default delete document download element error event exception execute
    factory field file filter find format from function get global group handler header helper http image index input
    instance item java json key layout length list listener load local log manager map max message method model module
    name network node number object option output package page parse path project property provider proxy public query
    queue read request resource response result row schema server service session set size source state status stream
    string style system table task test text thread time type update user util value version view window with write
""".split()


@dataclass(frozen=True)
class CharacterModel:
    """Log-likelihood ratios (random string vs. identifier) for each `ALPHABET` transition, in row-major order."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: str) -> str:
        """Build SQL for the log-likelihood ratio of a token made up of two or more `ALPHABET` characters."""
        table = f"CAST({word_array(f'{value:.4f}' for value in self.log_ratios)} AS array<double>)"
        codes_expr = (
            f"transform(split({token}, ''), symbol -> instr('{ALPHABET}', symbol) - 1)"
        )
        merge_expr = f"(total, at) -> total + {table}[codes[at - 1] * {len(ALPHABET)} + codes[at]]"
        return let(
            "codes",
            codes_expr,
            f"aggregate(sequence(1, size(codes) - 1), 0D, {merge_expr})",
        )


def fit_character_model(samples: DataFrame) -> CharacterModel:
    """Fit both Markov chains on all `samples` (text, is_secret). Only the ratio table is collected to the driver.

    Rows containing a null and transitions to or from characters outside the alphabet are ignored. A chain without
    samples is uniform, so a model fitted on empty input flags nothing.
    """
    labelled_df = samples.where("is_secret IS NOT NULL")
    chars_df = labelled_df.selectExpr(
        "boolean(is_secret) AS random", "split(text, '') AS c"
    )
    exploded_df = chars_df.selectExpr("random", "c", "posexplode(c) AS (place, this)")
    code_exprs = (
        f"instr('{ALPHABET}', this) - 1 AS a",
        f"instr('{ALPHABET}', get(c, place + 1)) - 1 AS b",
    )
    observed_df = exploded_df.selectExpr("random", *code_exprs, "1D AS n").where(
        "a >= 0 AND b >= 0"
    )
    n_chars = len(ALPHABET)
    transition_ids = samples.sparkSession.range(0, 2 * n_chars**2, 1, 1)
    prior_df = transition_ids.selectExpr(
        "id % 2 = 1",
        f"int(id div 2 div {n_chars})",
        f"int(id div 2 % {n_chars})",
        "0.5D",
    )
    counts_df = (
        observed_df.union(prior_df)
        .groupBy("random", "a", "b")
        .agg(F.sum("n").alias("n"))
    )

    classes = F.lit(
        [class_id for class_id, chars in enumerate(_CHARACTER_CLASSES) for _ in chars]
    )
    char_window = Window.partitionBy("random", "a")
    class_window = Window.partitionBy("random", classes[F.col("a")])
    class_pair_window = Window.partitionBy(
        "random", classes[F.col("a")], classes[F.col("b")]
    )
    class_prob = F.avg("n").over(class_pair_window) / F.sum("n").over(class_window)
    transition_prob = (1 - CLASS_SHARE) * F.col("n") / F.sum("n").over(
        char_window
    ) + CLASS_SHARE * class_prob
    signed_logs = counts_df.select(
        "a", "b", (F.expr("IF(random, 1, -1)") * F.log(transition_prob)).alias("log")
    )
    return CharacterModel(
        tuple(
            ratio
            for _, _, ratio in sorted(
                signed_logs.groupBy("a", "b").agg(F.sum("log")).collect()
            )
        )
    )


def labelled_samples(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE, stride: int = WORDS_PER_SAMPLE
) -> DataFrame:
    """Generate synthetic training rows (text, is_secret) from about `sample_size` unlabelled documents.

    Every `stride` words, a word pair is combined with programming terms into an identifier in a common naming style.
    Each identifier is also hashed and encoded in a common key format to produce a positive sample.
    """
    texts_df = sample_texts(docs, sample_size)
    words_df = texts_df.selectExpr(
        r"regexp_extract_all(lower(text), r'\b[a-z]{2,14}\b', 0) AS words"
    )
    pairs_df = words_df.selectExpr("words", "posexplode(words) AS (place, word)")
    pairs_df = pairs_df.where(f"place > 0 AND (place - 1) % {int(stride)} = 0")
    seeded_df = pairs_df.selectExpr(
        "word",
        "words[place - 1] AS other",
        "xxhash64(word, other, place) >>> 8 AS seed",
    )
    vocab = word_array(_PROGRAMMING_WORDS)
    vocab_size = len(_PROGRAMMING_WORDS)
    terms = [f"{vocab}[int((seed >> {shift}) % {vocab_size})]" for shift in (8, 24)]
    number = "IF((seed >> 40) % 4 = 0, (seed >> 42) % IF(seed % 7 < 4, 10, 2100), NULL)"
    phrases_df = seeded_df.selectExpr(
        "seed",
        f"concat_ws(' ', {terms[0]}, other, {number}, {terms[1]}, word) AS phrase",
    )
    digest = "sha2(concat(phrase, seed), 256)"
    key = f"left(base64(unhex({digest})), 40)"
    alnum_key = f"translate({key}, '+/', '')"
    separators = "", "_", "-", "/"
    identifiers = [
        f"replace({cased}, ' ', '{sep}')"
        for cased in ("phrase", "initcap(phrase)")
        for sep in separators
    ]
    identifiers += [
        "replace(initcap(phrase), ' ', '')",
        "replace(upper(phrase), ' ', '_')",
    ]
    keys = [
        key,
        f"translate({key}, '+/', '-_')",
        alnum_key,
        f"upper({alnum_key})",
        f"lower({alnum_key})",
    ]
    keys += [f"left({digest}, 20)"]
    samples_sql = ", ".join(
        f"elt(int(seed % {len(styles)}) + 1, {', '.join(styles)})"
        for styles in (identifiers, keys)
    )
    samples_df = phrases_df.selectExpr(
        f"posexplode(array({samples_sql})) AS (label, text)"
    )
    return samples_df.selectExpr("text", "label = 1 AS is_secret")


def find_secrets(
    docs: DataFrame,
    model: CharacterModel,
    min_length: int = MIN_LENGTH,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add `spans` (start, end, kind, score), sorted by position, and `redacted`, with each span replaced by `<KIND>`.

    Matches of `PATTERNS` score 1. A run of at least `min_length` alphabet characters is flagged as `random` if its
    log-likelihood ratio is at least `min_log_ratio`; its score is the posterior probability given equal priors.
    Spans of different kinds may overlap. Null or empty text has no spans and is left unchanged.
    """
    pattern_spans = f"concat({', '.join(find_regex_spans(kind, *rule) for kind, rule in PATTERNS.items())})"
    posterior_expr = (
        f"IF(ratio >= {float(min_log_ratio)}D, 1 / (1 + exp(-ratio)), NULL)"
    )
    score_expr = let("ratio", model.log_ratio("found"), posterior_expr)
    model_spans = find_regex_spans(
        "random",
        f"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{{{max(int(min_length), 2)},}}+",
        score_expr,
    )
    spans = F.expr(f"sort_array(concat({pattern_spans}, {model_spans}))")
    return docs.withColumn("spans", spans).withColumn(
        "redacted", F.expr(redact_spans("spans"))
    )
