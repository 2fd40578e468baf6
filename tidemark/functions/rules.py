"""Default rule sets: field lists, the category vocabulary, keyword lists and
rewrite tables.

Every operator takes these as arguments, so a caller can pass its own; the
values below are the defaults the scores and cleaning steps are defined with.
Order matters in every list.
"""

from __future__ import annotations

# Fields whose completeness is scored, in the configured order.
CRITICAL_FIELDS = ["event_id", "summary", "category", "found_at", "confidence", "company_name"]
OPTIONAL_FIELDS = ["location", "amount", "effective_date", "contact", "award", "product"]

# The 10 standard event categories, in their defined order.
STANDARD_CATEGORIES = [
    "receives_award",
    "recognized_as",
    "launches",
    "receives_financing",
    "hires",
    "announces",
    "partners_with",
    "acquires",
    "expands",
    "is_developing",
]

# How much an event of a category matters to the business, for the categories that are rated.
CATEGORY_IMPACT = [
    ("receives_award", "medium"),
    ("launches", "high"),
    ("hires", "medium"),
    ("receives_financing", "high"),
    ("is_developing", "medium"),
]

# Synonyms that map straight to a standard category.
CATEGORY_SYNONYMS = {
    "receives_award": ["awarded", "wins_award", "honored"],
    "recognized_as": ["named_as", "designated_as"],
    "launches": ["introduces", "unveils", "releases"],
    "receives_financing": ["raises_funding", "secures_investment"],
    "hires": ["appoints", "recruits", "employs"],
    "announces": ["declares", "reveals"],
    "partners_with": ["collaborates_with", "teams_up"],
    "acquires": ["purchases", "buys"],
    "expands": ["grows", "extends"],
    "is_developing": ["develops", "creates"],
}

# Keywords used to infer a missing category from the summary text.
CATEGORY_KEYWORDS = {
    "receives_award": ["award", "honored", "recognized", "winner", "wins"],
    "launches": ["launch", "introduce", "unveil", "release", "debut"],
    "receives_financing": ["funding", "investment", "financing", "capital", "raise"],
    "hires": ["hire", "appoint", "recruit", "join", "employee"],
    "announces": ["announce", "declare", "reveal", "disclose"],
    "partners_with": ["partner", "collaborate", "alliance", "team"],
    "acquires": ["acquire", "purchase", "buy", "acquisition"],
    "expands": ["expand", "grow", "extension", "increase"],
}

# Location rewrites, applied in this order: prefixes (with an optional dot),
# countries, states, cities.
LOCATION_PREFIXES = [
    ("St", "Saint"),
    ("Mt", "Mount"),
    ("N", "North"),
    ("S", "South"),
    ("E", "East"),
    ("W", "West"),
]
LOCATION_COUNTRIES = [
    ("USA", "United States"),
    ("US", "United States"),
    ("U.S.", "United States"),
    ("United States of America", "United States"),
    ("UK", "United Kingdom"),
    ("U.K.", "United Kingdom"),
    ("Britain", "United Kingdom"),
    ("Great Britain", "United Kingdom"),
]
LOCATION_STATES = [
    ("CA", "California"),
    ("NY", "New York"),
    ("TX", "Texas"),
    ("FL", "Florida"),
    ("IL", "Illinois"),
    ("PA", "Pennsylvania"),
    ("OH", "Ohio"),
    ("GA", "Georgia"),
    ("NC", "North Carolina"),
    ("MI", "Michigan"),
]
LOCATION_CITIES = [
    ("NYC", "New York City"),
    ("SF", "San Francisco"),
    ("LA", "Los Angeles"),
    ("Chi", "Chicago"),
    ("Philly", "Philadelphia"),
]

# Legal suffixes and their standard spelling, tried in this order when
# standardizing company names.
COMPANY_SUFFIXES = [
    "Inc.", "Incorporated", "Corp.", "Corporation", "Ltd.", "Limited",
    "LLC", "Co.", "Company", "LP", "LLP", "PLC", "AG", "GmbH",
]
# Suffixes stripped before comparing company names for spelling variants.
VARIANT_SUFFIXES = ["Inc.", "Ltd.", "LLC", "Corp.", "Corporation", "Limited", "Company", "Co."]

# Dimension weights of the overall score.
DIMENSION_WEIGHTS = {
    "completeness": 0.25,
    "uniqueness": 0.20,
    "validity": 0.25,
    "consistency": 0.15,
    "timeliness": 0.15,
}
DIMENSIONS = ["completeness", "uniqueness", "validity", "consistency", "timeliness"]

# Pass marks of each dimension score.
PASS_MARKS = {
    "completeness": 95.0,
    "uniqueness": 99.0,
    "validity": 95.0,
    "consistency": 95.0,
    "timeliness": 80.0,
}

# Monitoring targets below which a dimension is reported as a breach.
MONITOR_TARGETS = {
    "completeness": 75.0,
    "uniqueness": 95.0,
    "validity": 90.0,
    "consistency": 75.0,
    "timeliness": 70.0,
}

# How far a score may fall between two runs before an alert.
ALERT_DROPS = {"completeness": 5.0, "uniqueness": 2.0}

# What a low score of each dimension says about the table.
DIMENSION_IMPACT = {
    "completeness": "Fields are empty in so many rows that filters and joins on them pass events over",
    "uniqueness": "The same event id or summary stands in several rows, so counts come out too high",
    "validity": "Ids, times, amounts or categories have forms that later steps turn into nulls",
    "consistency": "One company, place or category is spelled in several ways, so its events are counted apart",
    "timeliness": "Events are found long after their article, or most of them are over a month old",
}

# Advice that holds for a dimension whatever its metrics say, after the actions they trigger.
STANDING_ACTIONS = {
    "completeness": ["Agree with each feed which fields it must fill", "Hold back files whose critical fields are mostly empty"],
    "uniqueness": ["Drop events that were delivered before as they arrive", "Compare new events by company, category and date too"],
    "validity": ["Check types and formats when a feed is read", "Keep rejected rows with their reasons, and review them", "Watch the share of valid values from run to run"],
    "consistency": ["Keep lists of standard names for categories, places and companies", "Review new spellings every day, before they spread"],
    "timeliness": ["Read feeds as they arrive instead of once a day", "Raise an alert when a feed falls silent"],
}
