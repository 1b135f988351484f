"""Default cutoff for time-based data splits."""

from datetime import UTC, datetime

# End of the historical period: models train on earlier data, and merges treat the rest as an incremental load.
CUTOFF = datetime(2024, 4, 15, tzinfo=UTC)
