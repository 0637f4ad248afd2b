"""Structured Streaming jobs: the log split, change routing, daily actives and the wide order join.

Every job checkpoints its progress, so a restart resumes where it stopped,
and writes replay-safe outputs (``shopflow.sources.sinks``): a micro-batch
delivered again, or a record read twice, leaves the logical tables as they
were. ``trigger`` defaults to a micro-batch every 5 seconds; pass
``{"availableNow": True}`` to process what is there and stop (backfills, tests).
"""

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def trigger_of(trigger: dict | None) -> dict:
    """Trigger options for ``writeStream.trigger``; a 5-second micro-batch by default."""
    return dict(trigger) if trigger else dict(DEFAULT_TRIGGER)
