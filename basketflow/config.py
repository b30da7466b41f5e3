"""Business constants of the recommendation run, gathered in one frozen object."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Order status codes that never feed recommendations (cancelled and void orders).
EXCLUDED_STATUSES = (0, 10)

# Sales channel codes that feed recommendations (the web and app channels).
ALLOWED_SOURCES = (1, 2, 13, 14, 15, 20, 21)

# Successors kept per SKU from the item model, ranked by frequency.
SUCCESSORS_PER_SKU = 20

# Support at which a model score counts in full; below it the score is damped.
SUPPORT_THRESHOLD = 300

# Items kept per customer list.
ITEMS_PER_LIST = 30

# Whole calendar days of orders a nightly run reads: yesterday.
LOOKBACK_DAYS = 1

# Time of day at which the nightly run is stamped.
RUN_TIME = _dt.time(2, 0, 0)

# Site and status given to a serving row inserted for a user seen for the first time.
NEW_USER_SITE_ID = 1
NEW_USER_STATUS = 1

# Status of an active bought-together list.
ACTIVE_STATUS = 1


@dataclass(frozen=True)
class RecommendConfig:
    """Parameters of one recommendation run; the defaults are the production constants."""

    excluded_statuses: tuple[int, ...] = EXCLUDED_STATUSES
    allowed_sources: tuple[int, ...] = ALLOWED_SOURCES
    successors_per_sku: int = SUCCESSORS_PER_SKU
    support_threshold: float = SUPPORT_THRESHOLD
    items_per_list: int = ITEMS_PER_LIST
    lookback_days: int = LOOKBACK_DAYS
    run_time: _dt.time = RUN_TIME
    new_user_site_id: int = NEW_USER_SITE_ID
    new_user_status: int = NEW_USER_STATUS


DEFAULTS = RecommendConfig()
