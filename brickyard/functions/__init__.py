"""Column expressions shared by the jobs. Each returns a native Spark Column (no Python UDFs)."""

from brickyard.functions.text import (billable, clean_key, indian_grouping, rupee_text,
                                      timestamp_text, trim_ws)
from brickyard.functions.phones import dial_number

__all__ = ["billable", "clean_key", "dial_number", "indian_grouping", "rupee_text",
           "timestamp_text", "trim_ws"]
