"""Rule tables: the fixed values the scorecards and rankings depend on.

These are data, not code paths; every operator takes them as arguments with
these values as defaults.
"""

from __future__ import annotations

# The eight cities in their fixed display order, which also breaks ranking
# ties: slug, city name, state code, state full name, default court, case source.
CITY_REGISTRY = [
    ("san-francisco", "San Francisco", "CA", "California", "San Francisco Superior Court", "docket"),
    ("new-york", "New York", "NY", "New York", "NY State Criminal Court", "arraignments"),
    ("chicago", "Chicago", "IL", "Illinois", "Cook County Circuit Court", "dispositions"),
    ("atlanta", "Atlanta", "GA", "Georgia", "Fulton County Superior Court", "dispositions"),
    ("miami", "Miami", "FL", "Florida", "Miami-Dade County Court", "outcome_feed"),
    ("seattle", "Seattle", "WA", "Washington", "King County Superior Court", "opinions"),
    ("texas", "Houston", "TX", "Texas", "Harris County Criminal Court", "dispositions"),
    ("los-angeles", "Los Angeles", "CA", "California", "Los Angeles Superior Court", "opinions"),
]

# Court-name search term per city for registry rosters (people with a judicial post).
ROSTER_TERMS = {
    "san-francisco": "California", "los-angeles": "California", "new-york": "New York",
    "chicago": "Illinois", "atlanta": "Georgia", "miami": "Florida",
    "seattle": "Washington", "texas": "Texas",
}

# Cities whose judge list is a registry roster scored by opinion mentions.
OPINION_CITY_TERMS = {"seattle": "Washington", "los-angeles": "California", "new-york": "New York"}

# Hearing and assignment names that denote no real judge (case-sensitive prefixes).
GENERIC_JUDGE_PREFIXES = ["Family", "Non-Complex", "Complex", "Judge,", "Unassigned"]

# New York City counties kept by the arraignment county filter (lower case).
NYC_COUNTIES = ["bronx", "kings", "new york", "new york county", "queens", "richmond"]

# Free-text flag values, compared after trim and lower case.
TRUTHY_VALUES = ["y", "yes", "1", "true"]
TRUTHY_VALUES_EXTENDED = ["y", "yes", "1", "true", "t", "issued"]
REARREST_NEGATIVE_VALUES = ["", "no arrest", "null", "0", "n"]

# Docket proceedings that mark a missed court date or a revoked release.
MISSED_COURT_PROCEEDING = "Bench Warrant Issued"
REVOKED_CONTAINS = "Administratively Revoked"
REVOKED_PREFIX = "Probation Revoked"

# Calendar-duty designations (lower-case substrings) and the fallback label.
CALENDAR_TERMS = ["master calendar", "arraignment"]
CALENDAR_FALLBACK = "Master Calendar / Arraignment"

# Cook feed dispositions, exact match.
COOK_CONVICTED = ["Plea Of Guilty", "Finding Guilty", "Verdict Guilty", "Finding Guilty - Lesser Included"]
COOK_WARRANT = ["BFW"]
COOK_NOT_GUILTY = ["FNG", "Verdict-Not Guilty", "Finding Not Not Guilty"]

# Fulton feed dispositions, case-sensitive substrings that may overlap.
FULTON_TRANSFERRED = "Export"
FULTON_UNREPORTED = "Do Not Report"

# Harris and prosecutor feeds, lower-case substrings.
GUILTY_TERMS = ["guilty", "conviction"]
HARRIS_DISMISSED_TERMS = ["dismiss", "nolle"]
PROSECUTOR_DISMISSED_TERMS = ["dismiss", "1385"]

# Metric label synonyms: stored label text -> canonical label (exact match).
LABEL_SYNONYMS = {
    "FTA Cases": "Missed Court",
    "FTA Count": "Missed Court",
    "FTA": "Missed Court",
    "Failure to Appear": "Missed Court",
    "Bench Warrants": "Missed Court",
    "FTA Rate": "Missed Court Rate",
    "Bench Warrant (Missed Court) Rate": "Missed Court Rate",
    "DA Convictions": "Convicted",
    "Convictions": "Convicted",
    "Found Guilty": "Convicted",
    "DA Conviction Rate": "Conviction Rate",
    "Conviction Rate": "Conviction Rate",
    "Acquittals": "Not Guilty",
    "Found Not Guilty": "Not Guilty",
    "Cleared": "Not Guilty",
    "Acquittal Rate": "Not Guilty Rate",
    "Cleared Rate": "Not Guilty Rate",
    "Revocations": "Release Revoked",
    "Revocation Rate": "Release Revoked Rate",
    "Rearrests": "Rearrested",
    "Rearrest Rate": "Rearrested Rate",
}

# Knowledge-base occupation codes that mark a judge.
JUDICIAL_OCCUPATIONS = ["Q16533", "Q185351"]

# Titles stripped from the front of a judge name before keys are derived.
NAME_TITLES = ["The Honorable", "Honorable", "Hon.", "Hon", "Judge", "Justice"]

# What each city's counters mean, written with its judges: six labels and
# whether a higher fta, rearrest and revocation count is worse.
CITY_METRIC_LABELS = {
    "san-francisco": ("Missed Court", "Rearrests", "Revocations", "Missed court (bench warrant issued)",
                      "New case filed within a year (rearrest proxy)", "Probation or parole revoked",
                      True, True, True),
    "new-york": ("Missed Court", "Rearrests", "Release Revoked", "Missed court (warrant ordered)",
                 "Rearrested while the case was pending", "Remanded to jail at arraignment",
                 True, True, True),
    "chicago": ("Bench Warrants", "Convictions", "Acquittals", "Bench warrant rate",
                "Conviction rate", "Not guilty rate", True, True, False),
    "atlanta": ("Pending Cases", "Transferred", "No Outcome Filed", "Pending backlog",
                "Transferred to another court", "No outcome reported", True, False, False),
    "miami": ("Missed Court", "Rearrested", "Release Revoked", "Missed Court", "Rearrested", "Release Revoked",
              True, True, True),
}

# Score and display thresholds.
STALE_DAYS = 7
STATS_STALE_DAYS = 30
SHRINK_FLOOR = 0.5
DROP_ALERT_PCT = 40
