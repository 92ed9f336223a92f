"""How the operators of this package carry input rows beside what they compute.

An operator returns the input row as one struct column ``doc`` beside its own
columns, so that no input column can clash with a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def as_struct(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The named columns (default: all) of ``df`` as the struct column ``doc``."""
    names = df.columns if columns is None else columns
    return F.struct(*[df[_quoted(name)] for name in names]).alias("doc")


def with_rows(df: DataFrame, columns: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """(doc, text): the carried columns and the text to work on."""
    return df.select(as_struct(df, columns), df[_quoted(text)].cast("string").alias("text"))


def row_type(df: DataFrame) -> str:
    """The DDL type of the struct column ``doc``."""
    return df.schema["doc"].dataType.simpleString()


def unpacked(df: DataFrame) -> DataFrame:
    """The input rows alone, with their columns as they came."""
    return df.select("doc.*")


def text_bytes(df: DataFrame, text: str = "text") -> int:
    """Bytes of text in the table, to size groups by."""
    return df.select(F.sum(F.octet_length(df[_quoted(text)]))).first()[0] or 0


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
