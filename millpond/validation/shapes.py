"""Types for declaring the expected schema of a JSON document::

    POSITION = Object.of(required(NUMBER, "lon", "lat"), optional(STRING, "label"))

``millpond.validation.checks`` compiles such a declaration into a Column expression.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Scalar:
    """A scalar type. The JSON types it accepts depend on whether validation is lax or strict."""

    label: str


STRING = Scalar("string")
NUMBER = Scalar("number")
INTEGER = Scalar("integer")
BOOLEAN = Scalar("boolean")
TIME = Scalar("time")
ANY = Scalar("any")


@dataclass(frozen=True)
class ListOf:
    """A JSON array. Its elements are nullable only if they are declared as ``ANY``."""

    element: Shape
    label = "list"


@dataclass(frozen=True)
class MapOf:
    """An object with arbitrary keys. Its values are nullable only if they are declared as ``ANY``."""

    element: Shape
    label = "map"


@dataclass(frozen=True)
class OneOf:
    """A union type. A value that does not fully match any option produces a single violation at its own path."""

    options: tuple[Shape, ...]

    @property
    def label(self) -> str:
        return " or ".join(option.label for option in self.options)


@dataclass(frozen=True)
class Field:
    key: str
    shape: Shape
    may_be_absent: bool
    may_be_null: bool

    @property
    def alias(self) -> str:
        """The key normalized to a column name: ``@id`` becomes ``id`` and ``end-date`` becomes ``end_date``."""
        return self.key.removeprefix("@").replace("-", "_")


@dataclass(frozen=True)
class Object:
    """An object with declared fields. Extra keys are allowed unless it is ``closed``."""

    fields: tuple[Field, ...] = ()
    closed: bool = False
    label = "object"

    @classmethod
    def of(cls, *field_groups: list[Field], closed: bool = False) -> Object:
        return cls(tuple(field for group in field_groups for field in group), closed)

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.fields]


Shape = Scalar | ListOf | MapOf | OneOf | Object


def required(shape: Shape, *keys: str, may_be_null: bool = False) -> list[Field]:
    """Declare fields that must be present."""
    return [
        Field(key, shape, may_be_absent=False, may_be_null=may_be_null) for key in keys
    ]


def optional(shape: Shape, *keys: str, may_be_null: bool = True) -> list[Field]:
    """Declare fields that may be absent."""
    return [
        Field(key, shape, may_be_absent=True, may_be_null=may_be_null) for key in keys
    ]
