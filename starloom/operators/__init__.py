"""DataFrame operators: each takes and returns DataFrames and composes with ``transform``."""

from starloom.operators.cleaning import distinct_rows, fill_unknown, impute_mean, null_missing_tokens
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import (
    broadcast_if_small,
    filter_by_dimension,
    filter_not_null,
    lookup_no_match,
    lookup_surrogate_key,
    lookup_table,
    project_columns,
    star_join,
    update_from_lookup,
)
from starloom.operators.measures import cube_measures, partial_measures, resum_measures
from starloom.operators.quality import (
    check_foreign_keys,
    check_hierarchy,
    check_keys,
    conform_strings,
    hierarchy_members,
)

__all__ = [
    "assign_surrogate_keys",
    "broadcast_if_small",
    "check_foreign_keys",
    "check_hierarchy",
    "check_keys",
    "conform_strings",
    "cube_measures",
    "distinct_rows",
    "fill_unknown",
    "filter_by_dimension",
    "filter_not_null",
    "hierarchy_members",
    "impute_mean",
    "lookup_no_match",
    "lookup_surrogate_key",
    "lookup_table",
    "null_missing_tokens",
    "partial_measures",
    "project_columns",
    "resum_measures",
    "star_join",
    "update_from_lookup",
]
