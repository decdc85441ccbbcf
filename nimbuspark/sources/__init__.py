"""Reading the raw feed and storing warehouse tables."""

from nimbuspark.sources.feed import Feed, check_required_columns, describe_sources, scan_source
from nimbuspark.sources.store import TableStore

__all__ = ["Feed", "TableStore", "check_required_columns", "describe_sources", "scan_source"]
