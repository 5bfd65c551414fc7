"""Expressions for cleaning post text and extracting hashtags, mentions and links."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
)

from feedtide.functions.columns import as_column

# Removed from sentiment model input, in order: links, mentions, and anything but letters and whitespace.
# Java's regex engine matches explicitly listed characters more than twice as fast as character ranges.
NOISE_PATTERNS = (r"http\S+", r"@\w+", f"[^{string.ascii_letters}{string.whitespace}]")

MARKUP = r"<[^>]*>"
MENTION = r"@(\w+)"
# Capture the host in a lookahead so that a link starting inside it is also matched.
LINK_HOST = r"(?i)https?://(?=([a-z0-9.-]*[a-z0-9-]))"


def clean_text(text: Column | str) -> Column:
    """Remove links, mentions and anything but ASCII letters and whitespace, preserving case and spacing."""
    cleaned = as_column(text)
    for pattern in NOISE_PATTERNS:
        cleaned = regexp_replace(cleaned, pattern, "")
    return cleaned


def strip_markup(html: Column | str) -> Column:
    """Replace each HTML tag with a space. HTML entities are not decoded."""
    return regexp_replace(html, MARKUP, " ")


def tag_set(hashtags: Column | str) -> Column:
    """Lowercase, deduplicate and sort hashtags by code point, dropping null and empty values."""
    non_empty_tags = F.filter(hashtags, lambda tag: tag != "")
    return sort_array(array_distinct(transform(non_empty_tags, lower)))


def mentioned_names(content: Column | str) -> Column:
    """Extract the distinct usernames from ``@`` mentions."""
    return array_distinct(regexp_extract_all(content, lit(MENTION), 1))


def linked_hosts(content: Column | str) -> Column:
    """Extract the distinct lowercase hostnames from HTTP(S) links, without trailing dots."""
    return array_distinct(
        transform(regexp_extract_all(content, lit(LINK_HOST), 1), lower)
    )
