"""Table writers: append with continuing ids, insert only new keys, replace a
season partition, and delivery to a relational database over JDBC."""

from pitwall.sinks.tables import (
    append_with_ids,
    append_with_unique_ids,
    insert_new_keys,
    path_exists,
    read_or_empty,
    replace_partition,
)

__all__ = [
    "append_with_ids",
    "append_with_unique_ids",
    "insert_new_keys",
    "path_exists",
    "read_or_empty",
    "replace_partition",
]
