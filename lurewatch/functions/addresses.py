"""Extract addresses, domains and display names from From, Reply-To and Return-Path headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from lurewatch.functions.text import SPACE_CLASS, empty_to_null

_ADDRESS_PART = f"[^@<>{SPACE_CLASS}]++"

# Matches a bare address or the one in the last pair of angle brackets. Using the last pair
# ignores a spoofed address in the display name.
_ADDRESS = rf"(?s)\A(?: *+({_ADDRESS_PART}@{_ADDRESS_PART}) *+|.*< *+({_ADDRESS_PART}@{_ADDRESS_PART}) *+>[^<]*+[^>]*+|.*+)\z"


def address(header: Column | str) -> Column:
    """Return the lowercased address in a header, or null if it is missing or malformed."""
    return lower(empty_to_null(regexp_replace(header, _ADDRESS, "$1$2")))


def extract_domain(mail_address: Column | str) -> Column:
    """Return the domain part of an address."""
    return substring_index(mail_address, "@", -1)


def extract_display_name(header: Column | str) -> Column:
    """Return the lowercased display name before a bracketed address, or an empty string."""
    return lower(btrim(regexp_extract(header, r"(?s)\A(.*)<[^<>]*+>", 1), lit(' "')))
