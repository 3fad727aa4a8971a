"""Column expressions shared across operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so the optimizer cannot inline it and re-evaluate it at every reference."""
    return F.explode_outer(F.array(expr))
