"""Declarative row validation.

A rule attaches a predicate and a message to a column; a rule set is a list
of rules. The same rule set drives two operators that always agree:

* ``drop_invalid_rows`` keeps rows that pass every rule (one ``filter``),
* ``validation_errors`` emits one row per failing row, column and rule.

Valid rows and rows with at least one error partition the input exactly,
because every predicate is NULL-safe (see ``coinlake.functions.rules``).
Callers may add their own rules with ``custom_rule``; a predicate written
with Spark column functions stays in the JVM, and an opaque Python
predicate is wrapped as a vectorised pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.functions.rules import not_null_rule, numeric_rule
from coinlake.schemas import MARKET_CHECKED_NUMERIC

NULL_MESSAGE = "field is cannot be null"
NUMERIC_MESSAGE = "is not integer"


@dataclass(frozen=True)
class Rule:
    """One check on one column."""

    column: str
    predicate: Callable[[Column], Column]
    message: str

    def passes(self) -> Column:
        return F.coalesce(self.predicate(F.col(self.column)), F.lit(False))


def custom_rule(column: str, predicate: Callable[[Column], Column], message: str) -> Rule:
    """Attach any predicate over a column, with a message, as a rule."""
    return Rule(column, predicate, message)


def python_rule(column: str, fn: Callable[[object], bool], message: str) -> Rule:
    """Attach an opaque per-value Python predicate as a rule.

    The predicate runs in a pandas UDF over Arrow batches, never row by row
    through the Python worker protocol. Prefer ``custom_rule`` with column
    functions wherever the check can be written that way.
    """
    @F.pandas_udf(T.BooleanType())
    def _check(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(fn(None if pd.isna(v) else v)))

    return Rule(column, _check, message)


def not_null(column: str) -> Rule:
    return Rule(column, not_null_rule, NULL_MESSAGE)


def numeric(column: str) -> Rule:
    return Rule(column, numeric_rule, NUMERIC_MESSAGE)


# Rule sets for the staged feeds.
COIN_RULES: tuple[Rule, ...] = (not_null("id"),)
MARKET_RULES: tuple[Rule, ...] = (not_null("market_id"), *(numeric(c) for c in MARKET_CHECKED_NUMERIC))
EXCHANGE_RULES: tuple[Rule, ...] = (not_null("id"), numeric("trust_score"), numeric("trust_score_rank"))
DERIVATIVES_RULES: tuple[Rule, ...] = (not_null("id"),)
CATEGORY_RULES: tuple[Rule, ...] = (not_null("category_id"),)

RULE_SETS: dict[str, tuple[Rule, ...]] = {
    "coins": COIN_RULES,
    "market": MARKET_RULES,
    "exchanges": EXCHANGE_RULES,
    "derivatives": DERIVATIVES_RULES,
    "categories": CATEGORY_RULES,
}


def rule_set(name: str) -> tuple[Rule, ...]:
    """Look up a named rule set; an unknown name is an error, not an empty set."""
    try:
        return RULE_SETS[name]
    except KeyError:
        raise KeyError(f"unknown rule set {name!r}; known: {sorted(RULE_SETS)}") from None


def all_pass(rules: Sequence[Rule]) -> Column:
    """One boolean: the row passes every rule."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def drop_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every rule, as one pushed-down ``filter``."""
    return df.where(all_pass(rules))


def invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that fail at least one rule; the complement of ``drop_invalid_rows``."""
    return df.where(~all_pass(rules))


def validation_errors(df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[str]) -> DataFrame:
    """One row per failing (row, column, rule): ``id_cols``, column_name, value, message.

    Each rule becomes a struct that is NULL when the rule passes; the array of
    structs is compacted and inlined, so a row that passes everything emits
    nothing and no join or union over the input is needed.
    """
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    ~r.passes(),
                    F.struct(
                        F.lit(r.column).alias("column_name"),
                        F.col(r.column).cast("string").alias("value"),
                        F.lit(r.message).alias("message"),
                    ),
                )
                for r in rules
            ]
        )
    )
    return df.select(*id_cols, F.inline(failures))
