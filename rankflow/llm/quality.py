"""Rule-based quality filtering: a table of thresholds compiled into one projection.

Every measure is a column expression over the text, so a table of rules costs
one pass without user functions, shuffles or joins.  A text is kept when it
passes the base checks (enough words, not mostly repeated phrases) and every
rule of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was with as be on at by this are from have not "
    "der die das und ist nicht ein eine zu von mit den sich auf für im dem auch als "
    "le la les un une des est et que qui du dans pour pas sur au avec en "
    "el los las una es y que no por con para su del se lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; an open end is ``None``."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Ratios are per word or per line.
DEFAULT_RULES = (
    Rule("mean_word_length", low=2.0, high=15.0),
    Rule("symbol_ratio", high=0.1),
    Rule("exclamation_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.05),
    Rule("duplicate_line_ratio", high=0.3),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of ``text``; none for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_CLASS)).otherwise(F.array().cast("array<string>"))


def repeated_phrase_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a ``window``-word phrase that occurs twice or more.

    Phrases are sorted by hash, so equal ones are neighbours; the positions of
    those with an equal neighbour are sorted again and the words they cover
    are summed, overlaps counted once.
    """
    n = F.size(words)
    last = n - window

    def phrase(i: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(window)]).alias("h"), i.alias("i"))

    def repeats(phrases: Column) -> Column:
        def has_twin(p: Column, k: Column) -> Column:
            return (F.get(phrases, k - 1)["h"] == p["h"]) | (F.get(phrases, k + 1)["h"] == p["h"])

        # Past either end of the array there is no neighbour: null, which filters out unless the other one matches.
        return F.transform(F.filter(phrases, has_twin), lambda p: p["i"])

    def covered(starts: Column) -> Column:
        def adds(i: Column, k: Column) -> Column:
            return F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - i, F.lit(window)))

        return F.aggregate(F.transform(starts, adds), F.lit(0), lambda a, b: a + b)

    phrases = F.sort_array(F.transform(F.sequence(F.lit(0), last), phrase))
    return F.when(last >= 1, _let(F.sort_array(_let(phrases, repeats)), covered)).otherwise(0).cast("long")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one struct column ``quality`` of measures of the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)

    def with_lines(words: Column, filled_lines: Column) -> Column:
        n, n_lines = F.size(words).cast("long"), F.size(filled_lines).cast("long")
        per_word, per_line = F.greatest(n, F.lit(1)), F.greatest(n_lines, F.lit(1))
        chars = F.length(F.translate(text, SPACES, "")).cast("long")
        symbols = F.regexp_count(text, F.lit(SYMBOLS)).cast("long")
        repeated_lines = n_lines - F.size(F.array_distinct(filled_lines))
        stops = F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))
        return F.struct(
            n.alias("n_words"),
            chars.alias("word_chars"),
            symbols.alias("n_symbols"),
            repeated_lines.alias("n_dup_lines"),
            repeated_phrase_words(words).alias("n_repeat_words"),
            (chars / per_word).alias("mean_word_length"),
            (symbols / per_word).alias("symbol_ratio"),
            (F.regexp_count(text, F.lit("!")) / per_word).alias("exclamation_ratio"),
            (stops / per_word).alias("stop_word_ratio"),
            (repeated_lines / per_line).alias("duplicate_line_ratio"),
        )

    measures = _let(words_of(text), lambda words: _let(lines, lambda filled: with_lines(words, filled)))
    return docs.withColumn("quality", measures)


def judged(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text_col: str = "text",
           min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` with ``quality`` (measures), ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` is true for a text with fewer than ``min_words`` words or
    with more than ``max_repeat_percent`` of its words in repeated phrases.
    ``failed_rules`` names the measures outside their bounds.  Null and blank
    texts have no words, so they fail.  Columns of ``docs`` with the names of
    the added ones are replaced; repeated rows are judged alike.
    """
    out = measured(docs, text_col)
    q = F.col("quality")
    failed_base = (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > max_repeat_percent * q["n_words"])

    def breaks(rule: Rule) -> Column:
        value = q[rule.measure]
        below = value < rule.low if rule.low is not None else F.lit(False)
        above = value > rule.high if rule.high is not None else F.lit(False)
        return F.when(below | above, F.lit(rule.measure))

    broken = F.array_compact(F.array(*[breaks(r) for r in rules])) if rules else F.array().cast("array<string>")
    return (
        out.withColumn("base_failed", failed_base)
        .withColumn("failed_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def quality_report(spark, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    q = F.col("quality")
    return judged(docs).select(
        "doc_id", q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"),
        q["n_dup_lines"].alias("n_dup_lines"), q["n_repeat_words"].alias("n_repeat_words"),
        "base_failed", "kept", "failed_rules",
    )
