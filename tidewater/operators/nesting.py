"""Nested records and lists turned into plain columns and rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _names(paths: list[tuple[str, ...]]) -> list[str]:
    """A field's own name where no other has it, else its whole path."""
    own = Counter(path[-1].lower() for path in paths)
    return [path[-1] if own[path[-1].lower()] == 1 else "_".join(path) for path in paths]


def flatten(df: DataFrame) -> DataFrame:
    """``df`` with a column for every value in its records and a row for every
    element of its lists.

    The schema decides what is done, so any depth works.  A row without elements
    stays, with nulls.  Lists beside each other advance together, the shorter ones
    followed by nulls; the values around a list repeat for each element.  A map is a
    list of its keys and values.  Columns are named by their field, or by the path
    to it (``buyer_name``) if several fields have that name."""
    # Columns are numbered while they are unpacked: field names may clash or hold dots.
    found = {f"c{i}": ((i,), (name,)) for i, name in enumerate(df.columns)}
    df = df.toDF(*found)
    while True:
        kinds = {f.name: f.dataType for f in df.schema}
        maps = {c: F.map_entries(c) for c, kind in kinds.items() if isinstance(kind, T.MapType)}
        lists = [c for c, kind in kinds.items() if isinstance(kind, T.ArrayType)]
        if maps:
            df = df.withColumns(maps)
        elif any(isinstance(kind, T.StructType) for kind in kinds.values()):
            columns: list[Column] = []
            for c, kind in kinds.items():
                if not isinstance(kind, T.StructType):
                    columns.append(F.col(c))
                    continue
                place, path = found.pop(c)
                for i, field in enumerate(kind):
                    columns.append(F.col(c).getField(field.name).alias(f"{c}_{i}"))
                    found[f"{c}_{i}"] = ((*place, i), (*path, field.name))
            df = df.select(*columns)
        elif lists:
            full = [F.coalesce(c, F.array().cast(kinds[c])).alias(c) for c in lists]
            rest = [c for c in kinds if c not in lists]
            df = df.select(*rest, *full).select(*rest, F.explode_outer(F.arrays_zip(*lists)).alias("element"))
            df = df.select(*rest, *[F.col("element")[c].alias(c) for c in lists])
        else:
            break
    order = sorted(found, key=lambda c: found[c][0])
    return df.select(*order).toDF(*_names([found[c][1] for c in order]))
