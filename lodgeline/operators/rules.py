"""Declarative row rules and how they route rows into clean, quarantine and unrouted.

A rule is a reason name plus a *violation* column that may be TRUE, FALSE or NULL
(three-valued logic, exactly as the predicate evaluates). For a rule set:

* a row is **clean** when every violation is FALSE;
* in mode ``all`` each TRUE violation gives one quarantine record;
* in mode ``first`` a rule fires only when it is TRUE and every earlier rule is FALSE,
  so a row gets at most one record (a plain CASE chain would be wrong: it would let a
  later rule fire behind an earlier rule that is NULL);
* any other row is **unrouted**: neither clean nor quarantined.

Everything is a per-row expression, so routing never shuffles and both outputs of a
table come from narrow plans over the same scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.dates import is_unparseable_date
from lodgeline.functions.numbers import rejection_time

MODE_ALL = "all"
MODE_FIRST = "first"


@dataclass(frozen=True)
class Rule:
    """A named check; ``violation()`` builds the TRUE/FALSE/NULL violation column."""

    reason: str
    violation: Callable[[], Column]


def reject_null(column: str, reason: str) -> Rule:
    """Violated when the column is NULL. Empty strings and NaN are values, not NULL."""
    return Rule(reason, lambda: F.col(column).isNull())


def reject_sentinel(column: str, value, reason: str) -> Rule:
    """Violated when the column equals a sentinel value; NULL when the column is NULL."""
    return Rule(reason, lambda: F.col(column) == F.lit(value))


def reject_unparseable(column: str, reason: str) -> Rule:
    """Violated when a non-NULL date string does not parse; NULL when it is NULL."""
    return Rule(reason, lambda: is_unparseable_date(column))


def _violations(rules: Sequence[Rule]) -> list[Column]:
    return [r.violation() for r in rules]


def keep_valid_condition(rules: Sequence[Rule]) -> Column:
    """TRUE only when every violation is FALSE; a plain conjunction so it pushes down."""
    cond = None
    for v in _violations(rules):
        term = ~v
        cond = term if cond is None else cond & term
    return cond if cond is not None else F.lit(True)


def keep_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows for which every rule is FALSE; UNKNOWN rows are dropped, as a filter does."""
    return df.filter(keep_valid_condition(rules))


def fired_reasons(rules: Sequence[Rule], mode: str = MODE_ALL) -> Column:
    """array<string> of the reasons that fire for a row, in rule order."""
    vs = _violations(rules)
    fired = []
    for i, (rule, v) in enumerate(zip(rules, vs)):
        cond = v
        if mode == MODE_FIRST:
            for earlier in vs[:i]:
                cond = cond & ~earlier
        elif mode != MODE_ALL:
            raise ValueError(f"unknown rule mode {mode!r}")
        fired.append(F.when(cond, F.lit(rule.reason)))
    if not fired:
        return F.array().cast("array<string>")
    return F.filter(F.array(*fired), lambda x: x.isNotNull())


def route_flags(rules: Sequence[Rule], mode: str = MODE_ALL) -> tuple[Column, Column]:
    """(is_clean, reasons) columns for one pass over a table."""
    is_clean = F.coalesce(keep_valid_condition(rules), F.lit(False))
    return is_clean, fired_reasons(rules, mode)


def tag_errors(df: DataFrame, reason: Column | str, run_ts=None) -> DataFrame:
    """Append ``error_reason`` and the run's ``error_timestamp`` to rejected rows."""
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return df.withColumns({"error_reason": reason_col, "error_timestamp": rejection_time(run_ts)})


def reject_rows(df: DataFrame, rules: Sequence[Rule], mode: str = MODE_ALL, run_ts=None,
                keep: Sequence[Column] | None = None) -> DataFrame:
    """Quarantine records: one per fired rule per row, with reason and rejection time.

    The bag union of the per-rule rejects is produced in a single scan by exploding the
    array of fired reasons, so a row breaking two rules appears twice.
    """
    cols = list(keep) if keep is not None else [F.col(c) for c in df.columns]
    reasons = fired_reasons(rules, mode)
    tagged = df.select(*cols, reasons.alias("_reasons")).filter(F.size("_reasons") > 0)
    out_cols = [c for c in tagged.columns if c != "_reasons"]
    return tagged.select(*out_cols, F.explode("_reasons").alias("error_reason"),
                         rejection_time(run_ts).alias("error_timestamp"))


def unrouted_rows(df: DataFrame, rules: Sequence[Rule], mode: str = MODE_ALL) -> DataFrame:
    """Rows that are neither clean nor quarantined."""
    is_clean, reasons = route_flags(rules, mode)
    return df.filter(~is_clean & (F.size(reasons) == 0))
