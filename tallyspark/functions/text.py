"""Text parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a boolean flag, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def parse_flag(text: Column, name: str = "flag") -> Column:
    """Parse a textual boolean; NULL stays NULL and any other text fails the job.

    Case and surrounding white space are ignored. The check runs inside the
    generated code of the stage (``raise_error``), not in Python.
    """
    norm = F.lower(F.regexp_replace(text.cast("string"), r"^\s+|\s+$", ""))
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(norm.isin(*TRUE_WORDS), F.lit(True))
        .when(norm.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"unparseable {name} value: '"), text.cast("string"), F.lit("'"))).cast(
                "boolean"
            )
        )
    )
