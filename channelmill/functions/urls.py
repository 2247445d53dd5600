"""Extract hosts and campaign parameters from URLs, including malformed ones."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName

# The character that decoders substitute for invalid UTF-8, and its percent-encoded form.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_ENCODED_REPLACEMENT_CHAR = "%EF%BF%BD"


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host between the first `://` and the port or path; null if absent."""
    return F.nullif(F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1)), F.lit(""))


def extract_query_string(url: ColumnOrName) -> Column:
    """Extract the query string between the first `?` and the fragment; empty if absent."""
    return F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)


def extract_query_param(query: ColumnOrName, name: str) -> Column:
    """Return the named parameter's first value, decoded; null if missing, empty or malformed."""
    encoded_value = F.regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]*)", 1)
    return F.nullif(percent_decode(encoded_value), F.lit(""))


def percent_decode(value: Column) -> Column:
    """Decode `+` and percent escapes; null unless each escape is two hex digits of valid UTF-8."""
    decoded = F.try_url_decode(value)
    expected_replacements = F.regexp_count(
        value, F.lit(f"(?i){_REPLACEMENT_CHAR}|{_ENCODED_REPLACEMENT_CHAR}")
    )
    is_lossless = (
        F.regexp_count(decoded, F.lit(_REPLACEMENT_CHAR)) == expected_replacements
    )
    return F.when(~value.rlike(r"%(?!\p{XDigit}{2})") & is_lossless, decoded)
