"""Streaming jobs. Each processes a table's available files and returns its current result."""

from lossrun.streaming.alerts import stream_referral_alerts
from lossrun.streaming.claim_state import stream_claim_upsert
from lossrun.streaming.exposure import stream_open_exposure
from lossrun.streaming.intake import stream_daily_intake
from lossrun.streaming.quarantine import stream_quarantine

__all__ = [
    "stream_claim_upsert",
    "stream_daily_intake",
    "stream_open_exposure",
    "stream_quarantine",
    "stream_referral_alerts",
]
