"""Text normalisation for comparing names that exact-match rules treat as different."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space, including the no-break space and other Unicode space separators.
_SPACE_RUN = r"[\s\p{Z}]+"


def name_key(c: Column) -> Column:
    """Lower-case (Unicode) with every run of white space made one plain space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), _SPACE_RUN, " "))
