"""Medical code expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalize_code(col: Column | str) -> Column:
    """Catalogue-comparable form of a diagnosis or procedure code.

    Null becomes ``''``; otherwise every dot is removed and surrounding white
    space (spaces, tabs, line breaks) is stripped. Case is kept, so ``v5869``
    and ``V5869`` stay different.
    """
    c = F.col(col) if isinstance(col, str) else col
    no_dots = F.regexp_replace(c, r"\.", "")
    return F.coalesce(F.regexp_replace(no_dots, r"^\s+|\s+$", ""), F.lit(""))


def strip_space(col: Column | str) -> Column:
    """Removes leading and trailing white space of any kind (not only blanks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")
