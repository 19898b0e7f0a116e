"""Turn cumulative turnstile counters into clean ridership tables with Apache Spark."""

from gatetally.operators.decumulation import decumulate
from gatetally.plans.download import download
from gatetally.plans.mapping import map_stations
from gatetally.plans.refresh import refresh
from gatetally.plans.warehouse import Warehouse
from gatetally.rules import CleaningRules, DateRange, NoFilesInRange
from gatetally.session import local_session
from gatetally.sources.publishers import fetch_index_pages, web_publisher

__all__ = [
    "CleaningRules",
    "DateRange",
    "NoFilesInRange",
    "Warehouse",
    "decumulate",
    "download",
    "fetch_index_pages",
    "local_session",
    "map_stations",
    "refresh",
    "web_publisher",
]
