"""Generic DataFrame operators the jobs are composed from."""

from backstitch.operators.changes import (
    append_rows,
    delete_by_keys,
    prune_candidates,
    prune_non_default,
    prune_superseded,
    repoint_defaults,
    restore_columns,
    restore_pruned,
)
from backstitch.operators.compare import change_set, multiset_difference, tables_equal
from backstitch.operators.dedup import distinct_keys, keep_first, keep_last
from backstitch.operators.digest import ordered_checksum, ordered_concat, table_digest
from backstitch.operators.ids import assign_dense_ids
from backstitch.operators.membership import any_not_in, filter_by_keys, not_in, not_in_flag

__all__ = [
    "any_not_in",
    "append_rows",
    "assign_dense_ids",
    "change_set",
    "delete_by_keys",
    "distinct_keys",
    "filter_by_keys",
    "keep_first",
    "keep_last",
    "multiset_difference",
    "not_in",
    "not_in_flag",
    "ordered_checksum",
    "ordered_concat",
    "prune_candidates",
    "prune_non_default",
    "prune_superseded",
    "repoint_defaults",
    "restore_columns",
    "restore_pruned",
    "table_digest",
    "tables_equal",
]
