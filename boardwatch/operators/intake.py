"""Classify captured pages for ingestion.

A page's ``outcome`` is either the reason it failed validation or one of the constants below.
Only ``ACCEPTED`` and ``UNCHANGED`` pages count as polls.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.operators.sequences import get_last_per_key, with_lag_lead

ACCEPTED = "accepted"
UNCHANGED = "unchanged"
LATE = "late"
SAME_TIME = "same_time"


def is_poll() -> Column:
    """Check whether a page's outcome counts as a poll of its feed."""
    return F.col("outcome").isin(ACCEPTED, UNCHANGED)


def is_first_capture() -> Column:
    """Check whether a valid page is the earliest valid capture for its feed and ``poll_time``."""
    dedup_window = Window.partitionBy("poll_time", "feed", "reason").orderBy(
        "time_fetched", "page_id"
    )
    return F.row_number().over(dedup_window) == 1


def classify_pages(checked_pages: DataFrame, last_polls: DataFrame) -> DataFrame:
    """Add each checked page's ``outcome`` and its feed's ``last_poll`` before this batch.

    A page that is not newer than that poll is late. Among a feed's valid pages with the same
    ``poll_time``, only the earliest capture is accepted.
    """
    last_poll_lookup = last_polls.select(
        "feed", F.struct(*last_polls.columns).alias("last_poll")
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("poll_time") <= F.col("last_poll.poll_time"), LATE)
        .when(~is_first_capture(), SAME_TIME)
        .otherwise(ACCEPTED)
    )
    return checked_pages.join(last_poll_lookup, "feed", "left").withColumn(
        "outcome", outcome
    )


def mark_unchanged(classified_pages: DataFrame) -> DataFrame:
    """Mark accepted boards as unchanged if their ``content`` matches the feed's previous poll.

    Comparing with the previous poll is equivalent to comparing with the last stored one: if the
    previous poll was not stored, the two have the same content.
    """
    prev_content = F.coalesce("prev_content", "last_poll.content")
    is_unchanged = (F.col("outcome") == ACCEPTED) & (F.col("content") == prev_content)
    order_cols = ["poll_time", "page_id"]
    return (
        with_lag_lead(
            classified_pages,
            ["feed", "outcome"],
            order_cols,
            {"prev_content": "content"},
        )
        .withColumn(
            "outcome", F.when(is_unchanged, UNCHANGED).otherwise(F.col("outcome"))
        )
        .drop("prev_content")
    )


def update_last_polls(last_polls: DataFrame, classified_pages: DataFrame) -> DataFrame:
    """Return each feed's latest poll after merging in the classified pages."""
    new_polls = classified_pages.filter(is_poll()).select(*last_polls.columns)
    return get_last_per_key(last_polls.unionByName(new_polls), ["feed"], ["poll_time"])
