"""Default parameters of the registered jobs.

``RUN_TS`` is the run time the registered jobs stamp on their rows, so a rerun
over the same input writes identical tables; callers of the job functions pass
their own (or ``None`` for the current time).
"""

from __future__ import annotations

from datetime import date, datetime, timezone

RUN_TS = datetime(2024, 12, 20, 0, 0, 0, tzinfo=timezone.utc)
RUN_DATE = date(2024, 12, 20)
LOG_YEAR = 2024
SEED = 42
