"""String column expressions and regex patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif

UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def env_app_pattern(followed_by: str) -> str:
    """Build a Java regex that matches ``env--app`` before ``followed_by``, splitting at the last usable ``--``.

    The two names are the first capture groups, so ``followed_by`` must not contain any. Matching takes linear time
    on any input, because the lookahead runs before any split is tried and a match can start only at a name boundary.
    """
    return f"(?<![a-z0-9-])(?=[a-z0-9-]++{followed_by})([a-z0-9-]+)--([a-z0-9-]++)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))
