"""Two location rules: the geocoding key (``place``) and the dashboard label.

They differ on purpose: the geocoding key drops facility words and vague values so
that the same town resolves once; the dashboard label keeps the first named place and
sends vague values to a default city.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtrail.functions.text import before_first, is_blank, strip, upper_first

#: Words from which a location stops naming a town (matched as whole words, any case).
FACILITY_WORDS = ["Hospital", "Community", "Health", "Centre", "Clinic", "Justice"]

#: Values that are not places when a cleaned location consists only of them (any case).
NON_PLACE_WORDS = ["multiple", "various", "additional", "locations", "unknown", "other", "negotiable"]

#: Dashboard values (compared ignoring case, not spaces) that mean "anywhere".
VAGUE_DISPLAY_VALUES = ["n/a", "statewide", "location negotiable"]

DEFAULT_CITY = "Sydney"


def clean_place(location: Column, compat: bool = False) -> Column:
    """The geocoding key of a raw location, or NULL when it names no place.

    ``compat=True`` keeps the older rule set: ``and`` without word boundaries, a leading
    1-5 letter word dropped in any case, and no stop-word-only rejection beyond exact
    single words.
    """
    s = strip(location)
    s = strip(before_first(s, "|"))
    s = strip(before_first(s, ","))
    if compat:
        s = strip(F.regexp_replace(s, r"(?s)\s*and\s+.*$|\s*\+.*$", ""))
        s_acr = F.regexp_replace(s, r"(?i)^[a-z]{1,5}\s+", "")
        # the older rule needs at least one character before a facility word
        facility = r"(?is)(?<=.)\s*(?:" + "|".join(FACILITY_WORDS) + r").*$"
        s = strip(F.regexp_replace(s_acr, facility, ""))
        stop = r"(?i)^(?:" + "|".join(NON_PLACE_WORDS) + r")$"
    else:
        s = strip(F.regexp_replace(s, r"(?s)(?:\band\b|\+).*$", ""))
        s = F.regexp_replace(s, r"(?s)^[A-Z]{1,5}\s+(?=.*[a-z])", "")
        facility = r"(?is)\b(?:" + "|".join(FACILITY_WORDS) + r")\b.*$"
        cut = F.regexp_replace(s, facility, "")
        s = strip(F.when(strip(cut) == "", s).otherwise(cut))
        word = "(?:" + "|".join(NON_PLACE_WORDS) + ")"
        stop = r"(?i)^" + word + r"(?:\s+" + word + r")*$"
    bad_input = is_blank(location) | F.lower(location).contains("negotiable")
    return F.when(bad_input | (s == "") | s.rlike(stop), F.lit(None).cast("string")).otherwise(s)


def display_place(location: Column, default_city: str = DEFAULT_CITY) -> Column:
    """The dashboard label of a raw location; vague or missing values give ``default_city``."""
    low = F.lower(location)
    vague = (
        is_blank(location)
        | low.isin(*VAGUE_DISPLAY_VALUES)
        | low.contains("multiple locations")
    )
    s = strip(before_first(strip(location), "|"))
    s = strip(before_first(s, ","))
    label = upper_first(s)
    return F.when(vague | (label == ""), F.lit(default_city)).otherwise(label)
