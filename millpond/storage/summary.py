"""Summary of a successful write: the table's schema, shape and size, taken from its commit metadata."""

from dataclasses import dataclass
from typing import Self

from millpond.storage.tables import Commit

BYTES_PER_MB = 1_048_576


@dataclass(frozen=True)
class TableSummary:
    table_name: str
    row_count: int
    column_count: int
    schema_text: str
    size_mb: float

    @classmethod
    def of(cls, table_name: str, commit: Commit) -> Self:
        columns = [
            f"{field.name}:{field.dataType.simpleString()}" for field in commit.schema
        ]
        return cls(
            table_name,
            commit.row_count,
            len(columns),
            ", ".join(columns),
            commit.size_bytes / BYTES_PER_MB,
        )

    @property
    def shape(self) -> str:
        return f"{self.row_count} rows by {self.column_count} columns, {self.size_mb:.3f} MB stored"

    @property
    def message(self) -> str:
        return f"Published {self.table_name}: {self.shape}. Schema: {self.schema_text}"
