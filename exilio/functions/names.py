"""Column-name normalisation to lower snake case.

Headers are metadata, so this runs once on the driver per table, never per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def snake_case(name: str) -> str:
    """Normalise one header to lower snake case.

    White space, dots and hyphens separate words, as does a capital letter that
    starts a lower-case word or follows a lower-case letter or digit. Other
    characters survive: ``Female 60+`` becomes ``female_60+``. Idempotent.
    """
    text, out = name.strip(), []
    for before, char, after in zip(" " + text, text, text[1:] + " "):
        capital = "A" <= char <= "Z"
        starts_word = capital and out and ("a" <= after <= "z" or "a" <= before <= "z" or "0" <= before <= "9")
        separator = char.isspace() or char in ".-_"
        if (separator or starts_word) and out[-1:] != ["_"]:
            out.append("_")
        if not separator:
            out.append(char.lower())
    return "".join(out)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`snake_case` in one projection."""
    return df.toDF(*[snake_case(c) for c in df.columns])
