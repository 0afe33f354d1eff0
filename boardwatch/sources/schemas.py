"""Output table schemas for the batch and streaming jobs."""

from boardwatch.sources import inputs

POLL_KEY = "feed string, time_fetched timestamp_ntz"
PLAYER_DAY_KEY = "feed string, date date, player string"

HISTORY = (
    f"{POLL_KEY}, buzz_index bigint, player string, team_position string, drops bigint, adds bigint,"
    " pct_of_total_adds float, total bigint, time_stored timestamp_ntz, fetch_date date"
)
REBUILT_HISTORY = (
    f"{POLL_KEY}, buzz_index bigint, player string, team_position string, drops bigint, adds bigint,"
    " total bigint, prev_time_fetched timestamp_ntz, adds_per_minute decimal(20,2), fetch_date date"
)
OBSERVATIONS = f"{POLL_KEY}, buzz_index bigint, player string, adds bigint"
LAST_OBSERVATIONS = (
    "feed string, player string, time_fetched timestamp_ntz, buzz_index bigint,"
    " team_position string, adds bigint"
)
RATES = (
    f"{OBSERVATIONS}, prev_adds bigint, adds_since_last_fetch bigint,"
    " pct_change_from_prev decimal(20,2), adds_per_minute decimal(20,2),"
    " prev_time_fetched timestamp_ntz, seconds_since_last_fetch bigint,"
    " minutes_since_last_fetch decimal(20,2)"
)
RATE_CHANGES = f"{RATES}, action string, old_adds_per_minute decimal(20,2)"
RATE_LOG = f"{RATE_CHANGES}, spelling string, load bigint"
DAILY_SUMMARIES = (
    f"{PLAYER_DAY_KEY}, max_adds bigint, max_drops bigint, best_buzz_index bigint,"
    " first_seen timestamp_ntz, last_seen timestamp_ntz"
)
DAILY_LEADERS = f"{PLAYER_DAY_KEY}, max_adds bigint, daily_rank bigint"
DAILY_RATE_LEADERS = (
    f"{PLAYER_DAY_KEY}, daily_max_adds_per_minute decimal(20,2), daily_rank bigint"
)

PAGE_LOG = f"page_id bigint, {POLL_KEY}, poll_time timestamp_ntz, outcome string"
LAST_POLLS = "feed string, poll_time timestamp_ntz"
BOARD_ROWS = (
    f"page_id bigint, buzz_index bigint, {POLL_KEY}, player string, team_position string, drops bigint,"
    " adds bigint, pct_of_total_adds double, total bigint"
)
CANDIDATES = f"page_id bigint, row_pos bigint, {POLL_KEY}, name string, pct_rost double"
PAGE_QUARANTINE = f"kind string, page_id bigint, {POLL_KEY}, reason string, html string"
ROW_QUARANTINE = (
    f"{POLL_KEY}, row_pos bigint, player string, pct_rost double, reason string"
)

BUZZ_ALERTS = (
    f"{PLAYER_DAY_KEY}, time_fetched timestamp_ntz, buzz_index bigint, adds bigint,"
    " adds_per_minute decimal(20,2)"
)
BUZZ_LEDGER = (
    f"{POLL_KEY}, row_index bigint, player string, max_buzz_index bigint, max_daily_adds bigint,"
    " max_daily_apm decimal(20,2)"
)
COOLDOWN_ALERTS = (
    f"{POLL_KEY}, reason string, names array<string>,"
    " candidates array<struct<row_pos:bigint,name:string,pct_rost:double>>"
)
PAGE_ALERTS = f"page_id bigint, {COOLDOWN_ALERTS}"
OUTBOX = (
    f"{POLL_KEY}, alert_id string, recipient string, sender string, subject string, players bigint,"
    " body string"
)

EPISODES = (
    "feed string, player string, first_time timestamp_ntz, last_time timestamp_ntz,"
    " observations bigint, peak_apm decimal(20,2)"
)
LATE_ROWS = f"{inputs.HISTORY.schema}, newest_seen timestamp_ntz"
LATEST_FETCH_TIMES = "feed string, player string, time_fetched timestamp_ntz"
FEED_ACTIVITY = f"{POLL_KEY}, first_poll timestamp_ntz"
FEED_OUTAGES = "feed string, last_poll timestamp_ntz, resumed_at timestamp_ntz"
SEEN_LISTINGS = f"{POLL_KEY}, row_pos bigint, player string, pct_rost double"
STILL_AVAILABLE = (
    f"{POLL_KEY}, row_pos bigint, alert_time timestamp_ntz, player string, pct_rost double,"
    " adds_per_minute decimal(20,2)"
)
