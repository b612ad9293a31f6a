"""Deterministic identifiers that are stable across retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(*key_columns: str) -> Column:
    """Build a name-based UUID from the key columns, which must be non-null.

    Each value is length-prefixed so that different keys cannot concatenate to the same string.
    """
    digest = F.md5(
        F.expr(
            " || ".join(
                f"length(STRING({name})) || ':' || STRING({name})"
                for name in key_columns
            )
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
