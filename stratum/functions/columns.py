"""Column builders.

Each function returns a ``pyspark.sql.Column`` made only of built-in Spark
expressions, so it stays inside whole-stage code generation and never leaves
the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text


def normalize_text(c: str | Column) -> Column:
    """Title-case, then trim ASCII spaces.

    Lower-cases the value, upper-cases each letter at the start or after an
    ASCII space, then trims leading and trailing ASCII spaces only; tabs and
    no-break spaces survive.  ``'  aB cD '`` gives ``'Ab Cd'``; an all-space
    value gives ``''``; NULL stays NULL.
    """
    return F.trim(F.initcap(_col(c)))


def is_identity(mapping: Sequence[tuple[str, str]]) -> bool:
    """True when every entry maps a value to itself (recoding changes nothing)."""
    return all(k == v for k, v in mapping)


def recode(c: str | Column, mapping: Sequence[tuple[str, str]]) -> Column:
    """Map a value through a dictionary, keeping it when it has no entry."""
    c = _col(c)
    if is_identity(mapping):
        # An identity dictionary with a keep-on-miss fallback is the identity.
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


# ----------------------------------------------------------- CSV fields

# One CSV field after a separating comma: runs of characters that are not a
# comma or a quote, and double-quoted sections (which may hold commas).  An
# unterminated quote runs to the end of the line.  Possessive quantifiers
# keep the JVM regex linear and non-recursive on long junk fields.
CSV_FIELD_PATTERN = r',([^,"]*+(?:"[^"]*+"?[^,"]*+)*+)'

def csv_fields(line: str | Column) -> Column:
    """Split a CSV line into its raw fields at commas outside double quotes."""
    line = _col(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), F.lit(1))
    # Without quotes every comma separates fields, which needs no pattern.
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def unquote_field(raw: Column) -> Column:
    """Drop enclosing double quotes; an empty field becomes NULL.

    Plain prefix, suffix and substring tests: no regex per field.
    """
    enclosed = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    text = F.when(enclosed, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
    return F.nullif(text, F.lit(""))


def strict_int(text: Column) -> Column:
    """An optionally signed digit string within int range, else NULL.

    Spaces, signs without digits, decimals and exponents all fail; an
    out-of-range number fails through ``try_cast``.  That accepts blanks and
    control characters around a number, so the first and the last character
    are compared too: cheap work, no regex per field.
    """
    last = text.substr(-1, 1)
    bare = (text >= "+") & (text < ":") & (last >= "0") & (last <= "9")
    return F.when(bare, text.try_cast("int"))


def is_bad_int(text: Column) -> Column:
    """True for a non-empty field that is not a strict integer."""
    return text.isNotNull() & strict_int(text).isNull()


# ---------------------------------------------------- derived features


def ordinal(c: str | Column, scores: Sequence[tuple[str, int]]) -> Column:
    """Score a category through a literal map; any other value gives NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in scores for x in kv])
    return F.try_element_at(lookup, _col(c))


def indicator(c: str | Column, value: str) -> Column:
    """1 when the value equals ``value`` exactly, otherwise 0 (NULL too)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


_COMPARE = {
    "<": lambda c, b: c < b,
    "<=": lambda c, b: c <= b,
    ">": lambda c, b: c > b,
    ">=": lambda c, b: c >= b,
    "==": lambda c, b: c == b,
}


def compare(c: str | Column, op: str, bound) -> Column:
    return _COMPARE[op](_col(c), F.lit(bound))


def bucket(c: str | Column, rules: Iterable, default: str) -> Column:
    """First-match bucket labels.

    ``rules`` holds objects with ``op``, ``bound`` and ``label``; a value that
    matches no rule, NULL included, gets ``default``.
    """
    expr = None
    for r in rules:
        cond = compare(c, r.op, r.bound)
        expr = F.when(cond, r.label) if expr is None else expr.when(cond, r.label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def weighted_sum(terms: Sequence[tuple[str | Column, int, bool]]) -> Column:
    """Sum of ``weight x column``; a term flagged True counts NULL as 0.

    NULL if the sum does not fit its type.
    """
    total = None
    for c, weight, null_as_zero in terms:
        t = _col(c)
        if null_as_zero:
            t = F.coalesce(t, F.lit(0))
        if weight != 1:
            t = F.try_multiply(t, F.lit(weight))
        total = t if total is None else F.try_add(total, t)
    return total


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double when ``den > 0``, else NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def rule_flag(
    any_of: Sequence[tuple[str, str, float]], all_of: Sequence[tuple[str, str, float]]
) -> Column:
    """``(any_of[0] OR any_of[1] ...) AND all_of[0] AND ...`` in SQL logic."""
    anyc = None
    for c, op, b in any_of:
        cond = compare(c, op, b)
        anyc = cond if anyc is None else (anyc | cond)
    out = anyc
    for c, op, b in all_of:
        cond = compare(c, op, b)
        out = cond if out is None else (out & cond)
    return out
