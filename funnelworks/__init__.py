"""Marketing-funnel analytics on Spark, from ad spend and clicks to bookings, revenue and commission."""

from funnelworks.business import Business
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.rules import RuleBook, SourceRule
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.store import Store
from funnelworks.sources.tables import Tables

__all__ = [
    "DEFAULT_CALENDAR",
    "Business",
    "Calendar",
    "Funnel",
    "RuleBook",
    "SourceRule",
    "Store",
    "Tables",
]
