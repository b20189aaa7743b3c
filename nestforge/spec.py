"""Declarative description of source tables and the documents built from them.

A :class:`Table` lists the columns a source table is declared to hold, each
with its Spark SQL type and whether it may be absent.  An :class:`Entity`
says how rows of a table become (sub-)documents: which columns become which
fields, and which child entities are embedded as arrays.  Renames are an
explicit mapping, never derived from a naming rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    """A declared source column.

    ``required=False`` marks a column the table may lack; reading such a
    table yields a NULL column of the declared type instead of failing.
    """

    name: str
    dtype: str
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A source table: its name and declared columns, in order."""

    name: str
    columns: tuple[Column, ...]
    identifier: str | None = None

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"table {self.name} declares no column {name}")

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


@dataclass(frozen=True)
class Field:
    """One document field taken from one source column.

    ``iso_date`` turns a DATE column into 'YYYY-MM-DD' text.
    """

    column: str
    name: str
    iso_date: bool = False


@dataclass(frozen=True)
class Embed:
    """Embeds ``entity`` rows in a parent as the array field ``name``.

    A child row belongs to every parent row whose ``parent_key`` equals the
    child's ``child_key``.  With ``null_safe`` a NULL child key matches a NULL
    parent key, as a dictionary lookup on the key would.
    """

    entity: "Entity"
    child_key: str
    parent_key: str
    name: str
    null_safe: bool = True


@dataclass(frozen=True)
class Entity:
    """Rows of ``table`` shaped as documents with ``fields``, then ``children``."""

    table: Table
    fields: tuple[Field, ...]
    children: tuple[Embed, ...] = field(default=())

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]
