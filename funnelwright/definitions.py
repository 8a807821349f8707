"""Business definitions shared by all jobs."""

from datetime import datetime, timedelta

from funnelwright.functions.times import MICROSECOND, TimeRange

# Default as-of timestamp for a run. All times are UTC.
RUN_TIME = datetime(2025, 1, 1)

# Months of history before the run time in monthly reports, unless the caller specifies dates.
REPORTED_MONTHS = 8

# Event timestamps at or before this cutoff are treated as clock errors.
MIN_EVENT_TIME = datetime(2010, 1, 1)

# The events that mark the two funnel milestones.
ACTIVATION_EVENT = "complete_quiz"
TRIAL_EVENT = "start_trial"

# The feature under test, and the aliases used during its rollout.
QUICKSTART = "quickstart"
QUICKSTART_ALIASES = ("qs_v1", "quickstart_v1")

# The campaigns with an any-touch flag; one of them is the campaign under test.
TRACKED_CAMPAIGNS = ("new_user", "retargeting", "promo_q3", "summer_sale")
TRIAL_CAMPAIGN = "promo_q3"

CONTROL = "control"
UNKNOWN_CHANNEL = "Unknown"
UNKNOWN_CAMPAIGN = "unknown"

# Canonical country names mapped to their uppercase aliases.
COUNTRY_ALIASES = {
    "United States": ("U.S.", "US", "USA", "UNITED STATES"),
    "Canada": ("CANADA",),
    "Germany": ("GERMANY",),
    "France": ("FRANCE",),
    "United Kingdom": ("UK", "UNITED KINGDOM"),
}

# The gold table's 0/1 outcome columns mapped to their report labels.
OUTCOMES = {
    "activated": "activation",
    "retained_7d": "retention",
    "started_trial": "trial",
    "paid": "paid",
}

# Inactivity timeout: a longer gap between a user's consecutive events ends the session.
SESSION_GAP = timedelta(minutes=30)

# Time ranges relative to signup.
BEFORE_SIGNUP = TimeRange(end=-MICROSECOND)
SINCE_SIGNUP = TimeRange(start=timedelta(0))
FIRST_48_HOURS = TimeRange(timedelta(0), timedelta(hours=48))
RETENTION_WEEK = TimeRange(timedelta(days=1) + MICROSECOND, timedelta(days=7))
