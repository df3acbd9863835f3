"""Default run parameters of the jobs.

Jobs never read the clock: a run is identified by the run time and run date its
caller passes, so a rerun with the same parameters reproduces the same rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

RUN_TIME = "2024-02-01T02:00:00"
RUN_DATE = "2024-02-01"
AS_OF = "2024-02-01"
# Incremental FHIR run of the following day: resources updated since the full run.
INCREMENTAL_RUN_TIME = "2024-02-02T02:00:00"
INCREMENTAL_RUN_DATE = "2024-02-02"
INCREMENTAL_CUTOFF = "2024-02-01T02:00:00Z"
# Claims lookback: last successful run date and the days reprocessed before it.
CLAIMS_LAST_RUN = "2024-01-01"
LOOKBACK_DAYS = 3
# Encounter merge demo: rows extracted at or after this instant are the update batch.
ENCOUNTER_SPLIT = "2024-01-01T00:00:00Z"
ZIP_THRESHOLD = 20000
K_ANONYMITY = 5
# The bed census covers these days; the extracts end with the last one.
CENSUS_FIRST_DAY, CENSUS_LAST_DAY = "2023-01-01", "2024-03-31"
DATA_END = "2024-03-31"


def iso_seconds(ts: str) -> str:
    """A run time as YYYY-MM-DDTHH:MM:SS (UTC, no offset)."""
    t = ts.strip().replace("Z", "+00:00")
    d = datetime.fromisoformat(t)
    if d.tzinfo is not None:
        d = d.astimezone(timezone.utc).replace(tzinfo=None)
    return d.strftime("%Y-%m-%dT%H:%M:%S")
