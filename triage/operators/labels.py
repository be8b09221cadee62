"""Decoding packed label strings (``name-d;name-d;...``) into label columns.

Label names are taken once from the packed string of the lowest id and then
carried by name. Every field is decoded by position: the value is the last
character of the field as a digit, and values above 1 become 1.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = ";"

# Reasons a packed row is set aside, in the order they are checked.
REASONS = ["null", "field_count", "name_mismatch", "bad_value"]


def split_fields(packed: Column) -> Column:
    """Fields between semicolons; empty fields count, trailing ones too."""
    return F.split(packed, SEPARATOR, -1)


def field_name(field: Column) -> Column:
    """A field less its last two characters ('' when shorter)."""
    return F.when(F.length(field) <= 2, F.lit("")).otherwise(
        field.substr(F.lit(1), F.length(field) - 2))


def last_char(field: Column) -> Column:
    return F.substring(field, -1, 1)


def field_value(field: Column) -> Column:
    """The last character read as a digit 0-9, else null."""
    ch = last_char(field)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int"))


def clamp(value: Column) -> Column:
    """Values above 1 become 1, below 0 become 0; null stays null."""
    return F.when(value > 1, F.lit(1)).when(value < 0, F.lit(0)).otherwise(value)


def label_split(categories: DataFrame) -> DataFrame:
    """One row per packed row and field: id, pos (from 1), field."""
    return (categories.where(F.col("categories").isNotNull())
            .select("id", F.posexplode(split_fields(F.col("categories"))).alias("p", "field"))
            .select("id", (F.col("p") + 1).cast("int").alias("pos"), "field"))


def label_values(split: DataFrame) -> DataFrame:
    """Decode each field leniently: id, pos, value (null when not a digit)."""
    return split.select("id", "pos", field_value(F.col("field")).alias("value"))


def label_clamp(values: DataFrame) -> DataFrame:
    return values.select("id", "pos", clamp(F.col("value")).alias("value"))


def names_row(categories: DataFrame) -> DataFrame:
    """The packed string naming the labels: lowest id, then smallest value."""
    first = (categories.where(F.col("categories").isNotNull())
             .agg(F.min(F.struct("id", "categories")).alias("first")))
    return first.select(F.col("first.categories").alias("categories"))


def label_names(categories: DataFrame) -> DataFrame:
    """pos (from 1) and name of every label, from the first packed row."""
    return (names_row(categories)
            .select(F.posexplode(split_fields(F.col("categories"))).alias("p", "field"))
            .select((F.col("p") + 1).cast("int").alias("pos"),
                    field_name(F.col("field")).alias("name")))


def resolve_label_names(categories: DataFrame) -> list[str]:
    """The ordered label names as a Python list (one small row is collected)."""
    row = names_row(categories).first()
    if row is None or row["categories"] is None:
        return []
    return [f[:-2] for f in row["categories"].split(SEPARATOR)]


# A field less its last two characters, for every field at once.
_FIELD_TAIL = r"[^;]{1,2}(?=;|\z)"
# Every field ends in an ASCII digit.
_ALL_DIGIT_ENDS = r"^(?:[^;]*[0-9];)*[^;]*[0-9]\z"


def rejection_reason(packed: Column, names: list[str]) -> Column:
    """First failing check of a packed row against the names, or null.

    With the field count equal, a row whose fields are each its name plus two
    characters passes the name check; it is well-formed when the second of
    those characters is a digit. Both tests are one anchored pattern over the
    literal names, so no field needs splitting. When a name is empty (a short
    field in the names row), the general per-field rule is used instead.
    """
    n = len(names)
    if any(name == "" for name in names):
        stripped = F.regexp_replace(packed, _FIELD_TAIL, "")
        names_ok = stripped == F.lit(SEPARATOR.join(names))
        digits_ok = packed.rlike(_ALL_DIGIT_ENDS)
    else:
        names_ok = packed.rlike("^" + ";".join(re.escape(x) + "[^;]{2}" for x in names) + r"\z")
        digits_ok = packed.rlike("^" + ";".join(re.escape(x) + "[^;][0-9]" for x in names) + r"\z")
    return (F.when(packed.isNull(), F.lit("null"))
            .when(F.size(split_fields(packed)) != n, F.lit("field_count"))
            .when(~names_ok, F.lit("name_mismatch"))
            .when(~digits_ok, F.lit("bad_value")))


def validate_categories(categories: DataFrame, names: list[str]) -> DataFrame:
    """Packed rows with a ``reason`` column: null for well-formed rows."""
    return categories.withColumn("reason", rejection_reason(F.col("categories"), names))


def category_row_validation(categories: DataFrame, names: list[str]) -> DataFrame:
    """Rejected packed rows with the first failing check."""
    return (validate_categories(categories, names)
            .where(F.col("reason").isNotNull())
            .select("id", "categories", "reason"))


def well_formed(categories: DataFrame, names: list[str]) -> DataFrame:
    return (validate_categories(categories, names)
            .where(F.col("reason").isNull()).select("id", "categories"))


def label_flags(packed: Column) -> Column:
    """The clamped values of a well-formed row, whose fields all end in a digit, as a string of 0 and 1."""
    return F.translate(F.regexp_replace(packed, r"[^;]*([0-9])(?:;|\z)", "$1"), "23456789", "1" * 8)


def widen(joined: DataFrame, names: list[str], base: list[str]) -> DataFrame:
    """Replace the column ``flags`` by one int column per label name."""
    labels = [(F.ascii(F.substring("flags", i, 1)) - 48).cast("int").alias(name) for i, name in enumerate(names, 1)]
    return joined.select(*[F.col(c) for c in base], *labels)
