"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName, let, struct_of


def map_from_entries_keep_last(entries: ColumnOrName) -> Column:
    """Build a map from an array of ``key``/``value`` structs, keeping each key's last entry and preserving order."""

    def deduplicate_entries(entries: Column) -> Column:
        indexed = F.transform(
            entries,
            lambda entry, index: struct_of(key=entry["key"], place=index, entry=entry),
        )
        deduplicated = let(F.sort_array(indexed), keep_last_per_key)
        return F.sort_array(
            F.transform(deduplicated, lambda item: item.dropFields("key"))
        )["entry"]

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda item, index: ~item["key"].eqNullSafe(
                F.get(sorted_entries, index + 1)["key"]
            ),
        )

    def build_map(entries: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
        return F.map_from_entries(
            F.when(has_duplicates, deduplicate_entries(entries)).otherwise(entries)
        )

    return let(entries, build_map)


def last_non_empty(strings: ColumnOrName) -> Column:
    """Return the last string that is neither null nor empty, or '' if there is none."""
    return F.aggregate(
        strings, F.lit(""), lambda acc, x: F.when(x != "", x).otherwise(acc)
    )


def first_non_null(values: ColumnOrName) -> Column:
    return F.get(F.array_compact(values), 0)
