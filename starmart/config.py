"""Settings shared by every mart job.

A refresh stamps every table with one load date and one audit user, so both
are fixed once per run here instead of being read from the clock per query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Label of the unknown member in every descriptive column of a dimension.
UNKNOWN_LABEL = "NÃO INFORMADO"
# Surrogate key of the unknown member in every dimension and fact key column.
UNKNOWN_KEY = "-1"
# Offset of the local business clock ("today" for the load date): UTC-3.
LOCAL_ZONE_OFFSET = dt.timedelta(hours=-3)

# The ten columns every transaction source must carry.
SOURCE_COLUMNS = (
    "cd_transacao",
    "cd_usuario",
    "dt_hr_transacao",
    "vlr_transacao",
    "bd_cartao",
    "est_transacao",
    "mtd_captura",
    "mtd_pagamento",
    "mun_usuario",
    "uf_usuario",
)

# Tiebreak after the event time when two versions of a transaction compete.
VERSION_TIEBREAK = (
    "vlr_transacao",
    "bd_cartao",
    "est_transacao",
    "mtd_captura",
    "mtd_pagamento",
    "mun_usuario",
    "uf_usuario",
)


def local_today() -> dt.date:
    """Today's date on the UTC-3 business clock, read once on the caller's side."""
    now = dt.datetime.now(dt.timezone.utc) + LOCAL_ZONE_OFFSET
    return now.date()


@dataclass(frozen=True)
class MartConfig:
    """Parameters of one mart run.

    load_date: stamped in dt_incl_reg; None means today on the UTC-3 clock,
        resolved once when the run starts so every table agrees.
    audit_user: stamped in usr_incl_reg (the deployment target that loaded it).
    calendar_start, calendar_years: the calendar holds calendar_years * 365
        consecutive days from calendar_start.
    as_written: reproduce the original model literally: a NULL event time wins
        the latest-version choice, status keys hash the raw text, and the
        weekend flag marks Mondays.
    broadcast_max_rows: a stored dimension is broadcast to the fact only when
        its counted row number is at most this; larger ones are shuffle-joined.
    hot_key_share: a lookup key holding at least this share of the probe rows
        is treated as hot and joined through a broadcast of its few dimension
        rows instead of the shuffle.
    """

    load_date: dt.date | None = None
    audit_user: str = "prod"
    calendar_start: dt.date = dt.date(2010, 1, 1)
    calendar_years: int = 20
    as_written: bool = False
    broadcast_max_rows: int = 200_000
    hot_key_share: float = 0.01

    def resolved(self) -> "MartConfig":
        """Copy with the load date fixed, so one run never straddles midnight."""
        if self.load_date is not None:
            return self
        return replace(self, load_date=local_today())

    @property
    def calendar_days(self) -> int:
        return self.calendar_years * 365

    @property
    def calendar_end(self) -> dt.date:
        return self.calendar_start + dt.timedelta(days=self.calendar_days - 1)


# Pinned parameters of the packaged jobs, so reruns give identical tables.
JOB_CONFIG = MartConfig(load_date=dt.date(2025, 1, 20), audit_user="prod")
# Load date of the first refresh when a job replays an incremental update.
FIRST_LOAD_DATE = dt.date(2025, 1, 1)
