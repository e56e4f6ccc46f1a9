"""Table upkeep: conform a result to its declared layout and label sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def domain_violations(df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows holding a label outside its column's allowed set (NULL allowed)."""
    bad = None
    for col, allowed in domains.items():
        cond = F.col(col).isNotNull() & ~F.col(col).isin(*allowed)
        bad = cond if bad is None else bad | cond
    return df.where(bad) if bad is not None else df.limit(0)


def conform_schema(df: DataFrame, schema: StructType, domains: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Select and cast ``df``'s columns by name into ``schema``'s order and types.

    Labels outside ``domains`` make the query fail when it runs (with the
    offending value in the message) instead of being stored; the check is
    an expression evaluated in the same pass as the casts.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target layout: {missing}")
    out = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if domains and f.name in domains:
            allowed = list(domains[f.name])
            c = F.when(c.isNull() | c.isin(*allowed), c).otherwise(
                F.raise_error(F.concat(F.lit(f"{f.name} outside {allowed}: "), c.cast("string")))
            ).cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)
