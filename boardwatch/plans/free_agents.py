"""Queries for league listings, ledger files and alert cooldowns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import has_min_age, timestamp_literal
from boardwatch.jobs import backfill
from boardwatch.jobs.ingest import Quarantine
from boardwatch.operators import free_agents, spells
from boardwatch.operators.cooldown import EXPIRED, NEW
from boardwatch.plans.rates import AS_OF
from boardwatch.plans.snapshots import numbered_polls_sql
from boardwatch.rules import FreeAgentRule
from boardwatch.session import get_work_folder
from boardwatch.sources import ledger_csv
from boardwatch.sources.inputs import COOLDOWN_FILES, LISTINGS

_CANDIDATE_COLUMNS = ("feed", "row_pos", "time_fetched", "name")


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger from the stored CSV files."""
    return ledger_csv.ledger_from_files(COOLDOWN_FILES.read(spark, data_dir))


ABBREVIATE_NAME_SQL = """
SELECT DISTINCT feed, time_fetched, row_pos, player,
       split(player, ' ')[1] || ' ' || nullif(left(split(player, ' ')[2], 1), '') || '.' AS name,
       pct_rost
FROM listings
"""


def abbreviate_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct listing rows with the short name used in alerts, or null if there is none."""
    abbreviated_df = free_agents.with_short_names(LISTINGS.read(spark, data_dir))
    return abbreviated_df.select(
        *free_agents.LISTING_ROW_COLUMNS, "name", "pct_rost"
    ).distinct()


HIGHLY_ROSTERED_SQL = f"""
{ABBREVIATE_NAME_SQL} WHERE name IS NOT NULL AND pct_rost >= 30 AND NOT isnan(pct_rost)
"""


def highly_rostered(
    spark: SparkSession,
    data_dir: str,
    rule: FreeAgentRule = FreeAgentRule(),
    tables: str | None = None,
) -> DataFrame:
    """Return the highly rostered free agents in the listings and quarantine malformed names."""
    listings_df = LISTINGS.read(spark, data_dir)
    Quarantine(spark, get_work_folder(spark, "quarantine", tables)).keep_malformed(
        listings_df
    )
    return free_agents.highly_rostered(listings_df, rule)


LEDGER_CSV_READ_SQL = r"""
WITH lines AS (
    SELECT feed, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
    FROM (SELECT feed, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM cooldown_files)
), split AS (
    SELECT feed, line_no,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines WHERE line_no > 1 AND line <> ''
)
SELECT feed, line_no, nullif(fields[1], '') AS name,
       if(fields[2] ~ '^[0-9]+(\.[0-9]+)?$', try_cast(fields[2] AS DOUBLE), NULL) AS pct_rost,
       if(fields[3] ~ '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$',
          try_cast(fields[3] AS TIMESTAMP), NULL) AS time_fetched,
       len(fields) = 3 AND name IS NOT NULL AND pct_rost IS NOT NULL AND time_fetched IS NOT NULL
           AS valid
FROM split
"""


def ledger_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each league's ledger file into typed entries, flagging malformed lines."""
    return ledger_csv.parse_ledger_files(COOLDOWN_FILES.read(spark, data_dir))


COOLDOWN_CUTOFF_SQL = f"""
SELECT feed, line_no, name, time_fetched,
       time_fetched <= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAYS AS expired
FROM ({LEDGER_CSV_READ_SQL}) WHERE valid
"""


def cooldown_cutoff(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rule: FreeAgentRule = FreeAgentRule(),
) -> DataFrame:
    """Return valid ledger entries, flagging those whose cooldown has expired at ``as_of``."""
    is_expired = has_min_age(
        "time_fetched", timestamp_literal(as_of), rule.cooldown
    ).alias("expired")
    valid_df = ledger_csv_read(spark, data_dir).filter("valid")
    return valid_df.select("feed", "line_no", "name", "time_fetched", is_expired)


COOLDOWN_STATUS_SQL = f"""
SELECT *, bool_or(status <> 'cooling') OVER (PARTITION BY feed) AS alert_due
FROM (
    SELECT feed, row_pos, time_fetched, name, sent_at,
           CASE WHEN sent_at IS NULL THEN 'new'
                WHEN sent_at <= time_fetched - INTERVAL 7 DAYS THEN 'expired'
                ELSE 'cooling' END AS status
    FROM ({HIGHLY_ROSTERED_SQL})
    JOIN (SELECT feed, max(time_fetched) AS time_fetched FROM listings GROUP BY feed)
        USING (feed, time_fetched)
    LEFT JOIN (
        SELECT feed, name, min(time_fetched) AS sent_at
        FROM ({LEDGER_CSV_READ_SQL}) WHERE valid GROUP BY ALL
    ) USING (feed, name)
)
"""


def cooldown_status(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Classify each league's latest candidates as new, expired or cooling, and flag due alerts."""
    listings_df = LISTINGS.read(spark, data_dir)
    status_df = free_agents.cooldown_status(
        listings_df, stored_ledger(spark, data_dir), rule
    )
    return status_df.select(*_CANDIDATE_COLUMNS, "sent_at", "status", "alert_due")


NEVER_ALERTED_SQL = f"""
SELECT feed, row_pos, time_fetched, name FROM ({COOLDOWN_STATUS_SQL}) WHERE status = 'new'
"""


def never_alerted(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return each league's latest candidates whose names are not in its ledger."""
    return (
        cooldown_status(spark, data_dir, rule)
        .filter(F.col("status") == NEW)
        .select(*_CANDIDATE_COLUMNS)
    )


COOLDOWN_EXPIRED_SQL = f"""
SELECT feed, row_pos, time_fetched, name, sent_at
FROM ({COOLDOWN_STATUS_SQL}) WHERE status = 'expired'
"""


def cooldown_expired(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return each league's latest candidates whose alert cooldown has expired."""
    expired_df = cooldown_status(spark, data_dir, rule).filter(
        F.col("status") == EXPIRED
    )
    return expired_df.select(*_CANDIDATE_COLUMNS, "sent_at")


ALERT_GATE_SQL = f"""
SELECT feed, time_fetched, max(nullif(status, 'cooling')) AS reason, bool_or(alert_due) AS alert_due
FROM ({COOLDOWN_STATUS_SQL}) GROUP BY ALL
"""


def alert_gate(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return whether and why an alert is due for each league whose latest poll has candidates."""
    reasons_df = free_agents.get_alert_reasons(cooldown_status(spark, data_dir, rule))
    return reasons_df.withColumn("alert_due", F.col("reason").isNotNull())


LEDGER_CSV_OVERWRITE_SQL = f"""
WITH sent AS (
    SELECT feed, name, pct_rost, time_fetched
    FROM ({COOLDOWN_STATUS_SQL})
    JOIN ({HIGHLY_ROSTERED_SQL}) USING (feed, time_fetched, row_pos, name)
    WHERE alert_due
)
SELECT * FROM sent UNION ALL
SELECT feed, name, pct_rost, time_fetched
FROM ({LEDGER_CSV_READ_SQL}) WHERE valid AND feed NOT IN (SELECT feed FROM sent)
"""


def ledger_csv_overwrite(
    spark: SparkSession,
    data_dir: str,
    rule: FreeAgentRule = FreeAgentRule(),
    tables: str | None = None,
) -> DataFrame:
    """Overwrite the CSV ledgers of leagues with an alert due, then read back all player entries."""
    ledger_store = ledger_csv.CsvLedgerStore(
        spark, get_work_folder(spark, "ledger-files", tables)
    )
    ledger_store.write(stored_ledger(spark, data_dir), origin="earlier")
    backfill.replace_due_ledgers(LISTINGS.read(spark, data_dir), ledger_store, rule)
    return ledger_csv.filter_player_entries(ledger_store.read())


COOLDOWN_ALERTS_SQL = f"""
WITH RECURSIVE polls AS MATERIALIZED (
    SELECT feed, time_fetched, poll_no, coalesce(listed, []) AS names
    FROM ({numbered_polls_sql("listings")}) LEFT JOIN (
        SELECT feed, time_fetched, list(name ORDER BY row_pos) AS listed
        FROM ({HIGHLY_ROSTERED_SQL}) GROUP BY ALL
    ) USING (feed, time_fetched)
), steps AS (
    SELECT *, 'first' AS reason, names AS sent_names, time_fetched AS sent_at
    FROM polls WHERE poll_no = 1
    UNION ALL
    SELECT p.*,
           CASE WHEN NOT list_has_all(s.sent_names, p.names) THEN 'new'
                WHEN len(p.names) > 0 AND p.time_fetched >= s.sent_at + INTERVAL 7 DAYS
                THEN 'expired' END AS why,
           if(why IS NULL, s.sent_names, p.names), if(why IS NULL, s.sent_at, p.time_fetched)
    FROM steps s JOIN polls p ON p.feed = s.feed AND p.poll_no = s.poll_no + 1
)
SELECT feed, time_fetched, reason, names FROM steps WHERE reason IS NOT NULL
"""


def cooldown_alerts(
    spark: SparkSession,
    data_dir: str,
    rule: FreeAgentRule = FreeAgentRule(),
    tables: str | None = None,
) -> DataFrame:
    """Backfill free-agent alerts from all listings, saving each league's latest as its ledger."""
    ledger_path = get_work_folder(spark, "cooldown-ledger", tables)
    alerts_df = backfill.record_cooldown_alerts(
        LISTINGS.read(spark, data_dir), ledger_path, rule
    )
    return alerts_df.select("feed", "time_fetched", "reason", "names")


PLAYER_COOLDOWN_ALERTS_SQL = f"""
WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT feed, name, time_fetched, max(pct_rost) AS pct_rost
    FROM ({HIGHLY_ROSTERED_SQL}) GROUP BY ALL
), alerts AS (
    SELECT feed, name, min(time_fetched) AS time_fetched, 1::BIGINT AS alert_no
    FROM sightings GROUP BY feed, name
    UNION ALL
    SELECT feed, name, min(s.time_fetched), a.alert_no + 1
    FROM alerts a JOIN sightings s USING (feed, name)
    WHERE s.time_fetched >= a.time_fetched + INTERVAL 7 DAYS GROUP BY ALL
)
SELECT * FROM sightings JOIN alerts USING (feed, name, time_fetched)
"""


def player_cooldown_alerts(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return free-agent alerts with a per-name cooldown (default one week) to suppress repeats."""
    return free_agents.player_cooldown_alerts(LISTINGS.read(spark, data_dir), rule)


ABBREVIATION_COLLISIONS_SQL = f"""
SELECT feed, name, list(DISTINCT player ORDER BY player) AS players,
       count(DISTINCT player) FILTER (pct_rost >= 30 AND NOT isnan(pct_rost)) AS candidate_players,
       count(DISTINCT time_fetched) FILTER (together > 1) AS shared_polls
FROM (
    SELECT *, count(DISTINCT player) OVER (PARTITION BY feed, name, time_fetched) AS together
    FROM ({ABBREVIATE_NAME_SQL}) WHERE name IS NOT NULL
)
GROUP BY feed, name HAVING len(players) > 1
"""


def abbreviation_collisions(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Find short name collisions per league, where one player's alert can suppress another's."""
    return free_agents.abbreviation_collisions(LISTINGS.read(spark, data_dir), rule)


AVAILABILITY_SPELLS_SQL = f"""
WITH sightings AS (
    SELECT feed, player, time_fetched, max(pct_rost) FILTER (NOT isnan(pct_rost)) AS pct_rost
    FROM listings WHERE player IS NOT NULL GROUP BY ALL
)
SELECT feed, player, min(time_fetched) AS first_time, max(time_fetched) AS last_time,
       count(*) AS polls, max(pct_rost) AS max_pct_rost, last(next_poll ORDER BY poll_no) AS gone_at
FROM (
    SELECT *, poll_no - row_number() OVER (PARTITION BY feed, player ORDER BY poll_no) AS spell
    FROM sightings JOIN ({numbered_polls_sql("listings")}) USING (feed, time_fetched)
)
GROUP BY feed, player, spell HAVING max_pct_rost >= 30
"""


def availability_spells(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return the continuous availability periods of highly rostered players in each league."""
    return spells.availability_spells(LISTINGS.read(spark, data_dir), rule)
