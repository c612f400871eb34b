"""Move cold rows from operational stores into a day-partitioned archive, verify the copy, and purge the source."""

from frostline.plans.entity import Child, Entity
from frostline.plans.windows import DayRange, TimeWindow
from frostline.session import get_session

__all__ = ["Child", "DayRange", "Entity", "TimeWindow", "get_session"]
