"""Positions of records within a shard.

A position is a sequence number followed by a sub-sequence number. Sequence numbers are decimal strings
of arbitrary length, too long for Spark's decimal type, so a position is represented as the struct
``(digits, sequence, sub)``: the length and the text of the number without leading zeros, then the
sub-sequence number. Spark's ordering of this struct matches numeric order, so ``<``, ``max`` and
``orderBy`` all work on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    ltrim,
    octet_length,
    struct,
    when,
)


def is_sequence_number(sequence_col: str = "sequence_number") -> Column:
    """Check whether a column consists of one or more ASCII digits and nothing else."""
    return col(sequence_col).rlike(r"\A[0-9]+\z")


def position_from_valid_sequence(
    sequence_col: str = "sequence_number", sub_sequence_col: str = "sub_sequence_number"
) -> Column:
    """Build the position of a row known to pass :func:`is_sequence_number`. A null sub-sequence defaults to 0."""
    digits = ltrim(sequence_col, lit("0"))
    length = octet_length(digits)
    return struct(
        length.alias("digits"),
        when(length > 0, digits).otherwise("0").alias("sequence"),
        coalesce(sub_sequence_col, lit(0)).cast("bigint").alias("sub"),
    )


def position(
    sequence_col: str = "sequence_number", sub_sequence_col: str = "sub_sequence_number"
) -> Column:
    """Build a position from the two columns, or return null if the sequence number is not numeric."""
    return when(
        is_sequence_number(sequence_col),
        position_from_valid_sequence(sequence_col, sub_sequence_col),
    )


def sortable_sequence(sequence_col: str = "sequence_number") -> Column:
    """Build a length-prefixed string sort key that orders values passing :func:`is_sequence_number` numerically."""
    digits = ltrim(sequence_col, lit("0"))
    return concat(lpad(octet_length(digits).cast("string"), 10, "0"), digits)
