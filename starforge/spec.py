"""Table specifications: columns, declared widths, keys and references.

Spark files enforce no keys, widths or NOT NULL constraints, so the warehouse
jobs carry that metadata themselves and turn every constraint into a check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Logical column types of the source model and their Spark types.
SPARK_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "money": T.DecimalType(10, 2),
    "ts": T.TimestampNTZType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    width: int | None = None
    required: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.dtype]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def non_key_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.name not in self.key]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required_columns(self) -> list[str]:
        """Key columns first, then the columns declared NOT NULL."""
        out = list(self.key)
        out += [c.name for c in self.columns if c.required and c.name not in self.key]
        return out

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


def parents_first(specs: dict[str, TableSpec]) -> list[str]:
    """Names of the tables in an order where each table follows its parents.

    Self-references (a manager pointing at another employee) impose no order.
    """
    done: list[str] = []
    pending = list(specs)
    while pending:
        ready = [
            n for n in pending
            if all(fk.parent == n or fk.parent in done or fk.parent not in specs
                   for fk in specs[n].foreign_keys)
        ]
        if not ready:
            raise ValueError(f"reference cycle among {pending}")
        for n in ready:
            done.append(n)
            pending.remove(n)
    return done
