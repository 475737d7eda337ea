"""Scalar building blocks: validation rules, parsing, keys and seeded hashing."""

from coinlake.functions.hashing import distinct_ordinals, seeded_hash, seeded_ordinal
from coinlake.functions.keys import asset_key, audit_date, bridge_key, null_date, snapshot_label
from coinlake.functions.parsing import null_text_as_null, to_double, to_instant, to_int, utc_date
from coinlake.functions.rules import (
    decimal_rule,
    non_empty_text_rule,
    not_null_rule,
    numeric_rule,
)

__all__ = [
    "asset_key",
    "audit_date",
    "bridge_key",
    "decimal_rule",
    "distinct_ordinals",
    "non_empty_text_rule",
    "not_null_rule",
    "null_date",
    "null_text_as_null",
    "numeric_rule",
    "seeded_hash",
    "seeded_ordinal",
    "snapshot_label",
    "to_double",
    "to_instant",
    "to_int",
    "utc_date",
]
