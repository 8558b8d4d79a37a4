"""Parsers for edge-list text and rank-state text, with quarantine.

Both formats arrive as lines: either raw text files (read with
``spark.read.text``) or a table of ``(file|snapshot, line_no, line)`` rows.
Every parser classifies each line as ``blank`` (skipped), ``bad``
(quarantined with its location and text) or ``good``, instead of failing the
whole job on the first malformed line.  All of it is built-in expressions:
tokenizing is a regex split, pairing is ``transform`` over an index sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.functions.text import decimal_or_null, token_pairs, tokens

BLANK, BAD, GOOD = "blank", "bad", "good"


#: Where a line of a text file lies: its file, the block it was read with, and a number that grows by 1 a line within it.
PLACE = ("file", "block", "seq")


class MalformedLinesError(ValueError):
    """A text file has lines that cannot be parsed."""


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file, block, seq, line)``; :func:`with_line_numbers` turns places into line numbers."""
    return spark.read.text(path).select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"),
    )


def with_line_numbers(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` that come from ``lines``, with ``line_no``, from 1 in each file, in the place of ``block`` and ``seq``.

    Only the number of lines of each block is gathered, so no line moves but
    those in ``rows``.
    """
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
        .select("file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    numbered = rows.join(blocks, ["file", "block"])
    others = [c for c in rows.columns if c not in PLACE]
    return numbered.select("file", (F.col("before") + F.col("seq") - F.col("first") + 1).alias("line_no"), *others)


def _only_good(parsed: ParsedEdgeLines | ParsedStateLines, lines: DataFrame, bad_lines: str) -> None:
    """Fail, with the places of the first malformed lines, unless they are to be dropped."""
    if bad_lines not in ("fail", "drop"):
        raise ValueError(f"bad_lines is 'fail' or 'drop', not {bad_lines!r}")
    if bad_lines == "fail":
        found = with_line_numbers(parsed.quarantine(), lines).orderBy("file", "line_no").limit(5).collect()
        if found:
            raise MalformedLinesError("; ".join(f"{r['file']}, line {r['line_no']}: {r['reason']}: {r['line'][:100]!r}" for r in found))


# ---------------------------------------------------------------------------
# Edge lists
# ---------------------------------------------------------------------------


@dataclass
class ParsedEdgeLines:
    """Edge-list lines split into classified lines, edges and quarantine."""

    lines: DataFrame  # <keys>, line, toks, status

    @property
    def keys(self) -> list[str]:
        return [c for c in self.lines.columns if c not in ("line", "toks", "status")]

    def edges(self) -> DataFrame:
        """One row per pair on a good line: ``<keys>, pair_no, src, dst``."""
        good = self.lines.where(F.col("status") == GOOD)
        return good.select(*self.keys, F.inline(token_pairs(F.col("toks"))))

    def quarantine(self) -> DataFrame:
        """Malformed lines (odd token count) with their location and text."""
        return self.lines.where(F.col("status") == BAD).select(
            *self.keys, "line", F.lit("odd token count").alias("reason")
        )

    def counts(self, by: list[str] | None = None) -> DataFrame:
        """Lines read, blank, bad and good, and edges produced, per ``by``."""
        n_pairs = F.when(F.col("status") == GOOD, F.size("toks") / 2).otherwise(0).cast("long")
        return self.lines.groupBy(*(by or [])).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("status") == BLANK, 1)).alias("blank_lines"),
            F.count(F.when(F.col("status") == BAD, 1)).alias("bad_lines"),
            F.count(F.when(F.col("status") == GOOD, 1)).alias("good_lines"),
            F.coalesce(F.sum(n_pairs), F.lit(0)).cast("long").alias("edges"),
            F.coalesce(F.max(n_pairs), F.lit(0)).cast("long").alias("max_pairs"),
        )


def parse_edge_lines(lines: DataFrame, keys: tuple[str, ...] = ("file", "line_no")) -> ParsedEdgeLines:
    """Classify edge-list lines.

    Tokens pair up in order as ``(src, dst)``; a line with no token is blank,
    a line with an odd number of tokens is bad and yields nothing.
    """
    toks = tokens(F.col("line"))
    n = F.size("toks")
    classified = lines.select(*keys, "line", toks.alias("toks")).withColumn(
        "status",
        F.when(n == 0, F.lit(BLANK)).when(n % 2 == 1, F.lit(BAD)).otherwise(F.lit(GOOD)),
    )
    return ParsedEdgeLines(classified)


def read_edge_list(spark: SparkSession, path: str, bad_lines: str = "fail") -> DataFrame:
    """Edges ``(src, dst)`` from edge-list text files.

    A malformed line is an error that names its file and number, found in a scan
    of its own before anything else runs; ``bad_lines="drop"`` leaves such lines out.
    """
    lines = read_text_lines(spark, path)
    parsed = parse_edge_lines(lines, keys=PLACE)
    _only_good(parsed, lines, bad_lines)
    return parsed.edges().select("src", "dst")


# ---------------------------------------------------------------------------
# Rank state and rankings
# ---------------------------------------------------------------------------


@dataclass
class ParsedStateLines:
    """Rank-state lines: ``vertex rank n1 n2 ...`` split by runs of whitespace."""

    lines: DataFrame  # <keys>, line, vertex, rank_text, rank, neighbors, status

    @property
    def keys(self) -> list[str]:
        fields = ("line", "vertex", "rank_text", "rank", "neighbors", "status")
        return [c for c in self.lines.columns if c not in fields]

    def good(self) -> DataFrame:
        """One row per good line: ``<keys>, vertex, rank, neighbors``."""
        return self.lines.where(F.col("status") == GOOD).select(*self.keys, "vertex", "rank", "neighbors")

    def quarantine(self) -> DataFrame:
        """Bad lines with their location, text and the reason."""
        return self.lines.where(F.col("status") == BAD).select(
            *self.keys,
            "line",
            F.when(F.col("rank_text").isNull(), F.lit("fewer than two tokens"))
            .otherwise(F.lit("rank is not a finite decimal"))
            .alias("reason"),
        )

    def counts(self, by: list[str] | None = None) -> DataFrame:
        """Lines read, blank and bad, per ``by``."""
        return self.lines.groupBy(*(by or [])).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("status") == BLANK, 1)).alias("blank_lines"),
            F.count(F.when(F.col("status") == BAD, 1)).alias("bad_lines"),
        )


def parse_state_lines(lines: DataFrame, keys: tuple[str, ...] = ("snapshot", "line_no")) -> ParsedStateLines:
    """Classify rank-state lines.

    Blank lines are skipped; a line with fewer than two tokens, or whose
    second token is not a finite decimal, is bad.  The neighbours are the
    remaining tokens in line order, repeats kept.
    """
    toks = F.col("toks")
    n = F.size(toks)
    parsed = lines.select(*keys, "line", tokens(F.col("line")).alias("toks")).select(
        *keys,
        "line",
        F.element_at(toks, 1).alias("vertex"),
        F.when(n >= 2, F.element_at(toks, 2)).alias("rank_text"),
        F.when(n >= 2, decimal_or_null(F.element_at(toks, 2))).alias("rank"),
        F.when(n >= 2, F.slice(toks, 3, F.greatest(n - 2, F.lit(0)))).alias("neighbors"),
        F.when(n == 0, F.lit(BLANK)).otherwise(F.lit(None)).alias("_blank"),
    )
    classified = parsed.withColumn(
        "status",
        F.coalesce(F.col("_blank"), F.when(F.col("rank").isNull(), F.lit(BAD)).otherwise(F.lit(GOOD))),
    ).drop("_blank")
    return ParsedStateLines(classified)


def read_rank_state(spark: SparkSession, path: str, bad_lines: str = "fail") -> DataFrame:
    """``(vertex, rank, neighbors)`` from saved rank-state text; malformed lines as in :func:`read_edge_list`."""
    lines = read_text_lines(spark, path)
    parsed = parse_state_lines(lines, keys=PLACE)
    _only_good(parsed, lines, bad_lines)
    return parsed.good().select("vertex", "rank", "neighbors")


def read_ranks(spark: SparkSession, path: str, bad_lines: str = "fail") -> DataFrame:
    """``(vertex, rank)`` from rank-state text or a final ranking (extra tokens ignored)."""
    return read_rank_state(spark, path, bad_lines).select("vertex", "rank")
