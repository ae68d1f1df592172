"""Reading tables and decoding landed feed responses."""

from feedmart.sources.payloads import (
    classify_payloads,
    decode_media,
    decode_people_pages,
    decode_positions,
    decode_presence,
    people_fetch_completeness,
    people_pages,
)
from feedmart.sources.tables import read_table, scan_payloads

__all__ = [
    "classify_payloads",
    "decode_media",
    "decode_people_pages",
    "decode_positions",
    "decode_presence",
    "people_fetch_completeness",
    "people_pages",
    "read_table",
    "scan_payloads",
]
