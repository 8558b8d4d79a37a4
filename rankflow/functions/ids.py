"""Column expressions for vertex ids.

Vertex ids are exact text: ``123``, ``0123`` and ``123 `` are three
different vertices, and every operator compares them as stored.  The
canonical form below is only used to *report* ids that probably denote the
same account, never to merge them silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_id(vertex: Column) -> Column:
    """Trim surrounding whitespace, then drop leading zeros (keeping one ``0``)."""
    trimmed = F.regexp_replace(vertex, r"^\s+|\s+$", "")
    stripped = F.regexp_replace(trimmed, r"^0+", "")
    return F.when((stripped == "") & (trimmed != ""), F.lit("0")).otherwise(stripped)
