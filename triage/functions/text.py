"""Column expressions for message text: normalize, tokenize, count and bin.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole tokens the word tokenizer splits in two, after the first three letters:
# cannot, gimme, gonna, gotta, lemme, wanna.
CONTRACTIONS = ["cannot", "gimme", "gonna", "gotta", "lemme", "wanna"]

_CONTRACTION_PATTERN = r"\b(" + "|".join(
    f"{w[:3]}(?={w[3:]}\\b)" for w in CONTRACTIONS) + ")"


def normalize(text: Column) -> Column:
    """Lower-case, then blank out every character but a-z and 0-9."""
    return F.regexp_replace(F.lower(text), "[^a-z0-9]", " ")


def tokenize_normalized(normalized: Column) -> Column:
    """Maximal runs of a-z0-9, with the six fused contractions split."""
    split = F.regexp_replace(normalized, _CONTRACTION_PATTERN, "$1 ")
    return F.regexp_extract_all(split, F.lit("[a-z0-9]+"), 0)


def tokenize(text: Column) -> Column:
    """Tokens of raw text; null text gives an empty list."""
    return tokenize_normalized(normalize(F.coalesce(text, F.lit(""))))


def whole_words(text: Column) -> Column:
    """Maximal runs of ASCII letters and digits and of all non-ASCII characters, so that accented words stay whole."""
    return F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"), 0)


def word_count(text: Column) -> Column:
    return F.size(tokenize(text)).cast("int")


# Right-closed length bins in order; a message without tokens has no bin.
BIN_LABELS = ["0-9", "10-19", "20-29", "30-39", "40-49", "50+"]
BIN_EDGES = [0, 10, 20, 30, 40, 50]


def bin_order(count: Column, closed: str = "right") -> Column:
    """1 to 6 for the bins of BIN_LABELS, null for no tokens.

    ``closed='right'`` puts 1-10 tokens in the first bin, as the profile does;
    ``closed='left'`` gives bins that match their names (0-9, 10-19, ...).
    """
    expr = None
    if closed == "right":
        for order, upper in enumerate(BIN_EDGES[1:], start=1):
            cond = count <= upper
            expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
        expr = expr.otherwise(F.lit(len(BIN_LABELS)))
        return F.when(count > 0, expr)
    if closed == "left":
        for order, upper in enumerate(BIN_EDGES[1:], start=1):
            cond = count < upper
            expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
        expr = expr.otherwise(F.lit(len(BIN_LABELS)))
        return F.when(count > 0, expr)
    raise ValueError("closed must be 'right' or 'left'")


def bin_label(order: Column) -> Column:
    """Bin name of a bin_order value; null stays null."""
    return F.when(order.isNotNull(), F.element_at(F.array(*[F.lit(b) for b in BIN_LABELS]), order))


def word_count_bin(count: Column, closed: str = "right") -> Column:
    return bin_label(bin_order(count, closed))
