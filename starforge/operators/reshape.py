"""Dimension restructuring: move attributes out into their own table, or join a chain back into one."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keys import with_surrogate_keys


def normalize_dimension(dim: DataFrame, columns: list[str], new_key: str) -> tuple[DataFrame, DataFrame]:
    """Move ``columns`` into a new table of their distinct values, leaving ``new_key`` behind.

    Distinct values compare exactly, NULL equal to NULL; the new key is their
    rank ordered by the columns ascending, NULLs first. The dimension is
    matched back null-safely, so every row gets an id and keeps its keys.
    Returns (new table, rewritten dimension).
    """
    if len(dim.columns) <= 2:
        raise ValueError("a dimension of two columns or fewer cannot be normalised")
    missing = [c for c in columns if c not in dim.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the dimension")
    values = dim.select(*columns).distinct()
    table = with_surrogate_keys(values, columns, new_key, keep_null_keys=True).select(new_key, *columns)
    aliases = {c: f"_n_{c}" for c in columns}
    side = table.select(new_key, *[F.col(c).alias(a) for c, a in aliases.items()])
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in aliases.items()]
    kept = [c for c in dim.columns if c not in columns]
    rewritten = dim.join(side, cond, "inner").select(*kept, new_key)
    return table, rewritten


def denormalize_dimensions(
    chain: list[DataFrame], keys: list[str], renames: list[dict[str, str]] | None = None
) -> DataFrame:
    """Join a chain of dimensions into one table of distinct rows.

    ``keys[i]`` joins ``chain[i]`` to ``chain[i + 1]`` (inner, equal keys only)
    and appears once. Any other column name present in two tables is refused
    unless renamed through ``renames[i]`` (old -> new) first.
    """
    if len(keys) != len(chain) - 1:
        raise ValueError("one join key is needed between each pair of tables")
    renames = renames or [{} for _ in chain]
    frames = [df.withColumnsRenamed(r) if r else df for df, r in zip(chain, renames)]
    counts = Counter(c for df in frames for c in df.columns if c not in keys)
    clashes = sorted(c for c, n in counts.items() if n > 1)
    if clashes:
        raise ValueError(f"column names {clashes} appear in more than one table; rename them first")
    out = frames[0]
    for key, nxt in zip(keys, frames[1:]):
        out = out.join(nxt, key, "inner")
    ordered = []
    for df in frames:
        ordered += [c for c in df.columns if c not in ordered]
    return out.select(*ordered).distinct()
