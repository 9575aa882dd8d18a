"""Factories for synthetic visits and visit messages, so tests specify only the relevant fields."""

from datetime import UTC, datetime

from tidyward.plans.hospital import FEED_SCHEMA

NOON = datetime(2025, 10, 1, 12, tzinfo=UTC)


def make_message(
    row_id, visit_id, patient_id=None, cost=None, specialty=None, received=NOON
) -> tuple:
    """Build a row matching ``FEED_SCHEMA``."""
    return (
        row_id,
        received,
        visit_id,
        patient_id,
        None,
        None,
        specialty,
        None,
        None,
        cost,
    )


def make_feed_df(table, *messages):
    return table(FEED_SCHEMA, messages)


def make_raw_visits_df(table, *messages):
    """Build a raw visits DataFrame from feed messages."""
    return make_feed_df(table, *messages).drop("recibido")
