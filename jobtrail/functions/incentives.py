"""Keyword flags that say whether a posting offers incentives.

The board's tools use four profiles: the map marks ``incentive`` only, alerts also
count salary packaging and annual leave, the ingest log looks at the title alone, and
one exact-case test exists for completeness.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROFILES = ("map", "alert", "title", "literal")


def _any_contains(cols: list[Column], needles: list[str], ignore_case: bool = True) -> Column:
    tests = []
    for c in cols:
        hay = F.lower(c) if ignore_case else c
        for n in needles:
            tests.append(F.coalesce(hay.contains(n.lower() if ignore_case else n), F.lit(False)))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def has_incentives(title: Column, incentives: Column, profile: str = "map") -> Column:
    """Null-safe incentive flag under one of :data:`PROFILES`."""
    if profile == "map":
        return _any_contains([title, incentives], ["incentive"])
    if profile == "alert":
        return _any_contains([title, incentives], ["incentive", "salary packaging", "annual leave"])
    if profile == "title":
        return F.coalesce(title.rlike(r"(?i)incentives\s*offered"), F.lit(False))
    if profile == "literal":
        return _any_contains([title, incentives], ["Incentives Offered"], ignore_case=False)
    raise ValueError(f"unknown incentive profile {profile!r}; expected one of {PROFILES}")
