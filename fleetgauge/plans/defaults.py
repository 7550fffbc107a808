"""Default values for job parameters."""

from datetime import datetime

# Use a fixed timestamp instead of the system clock so reruns are deterministic. Scheduled runs pass their own ``now``.
AS_OF = datetime(2024, 1, 31)
NEXT_MONTH_RANGE = datetime(2024, 2, 1), datetime(2024, 3, 1)

APPLICATION_DATABASE = "ledger"
