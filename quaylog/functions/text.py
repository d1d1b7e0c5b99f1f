"""Text expressions for PII masking, tokenization and file name slugs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# PII patterns and their replacement string.
PHONE_PATTERN = r"\b\+?\d[\d\-\s]{6,}\d\b"
EMAIL_PATTERN = r"[\w.-]+@[\w.-]+\.\w+"
MASK = "****"

# Anchor email matches to the start of a run of address characters or the end of the last match.
# This keeps matching time linear on long words.
_ADDRESS_START = r"(?:\G|(?<![\w.-]))"

_READABLE_NAME_LENGTH = 64


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def concat_length_prefixed(*texts: Column) -> Column:
    """Concatenate non-null strings with length prefixes, so distinct inputs never collide."""
    return F.concat_ws(
        ":", *(part for text in texts for part in (F.octet_length(text), text))
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint, returning null for any other input."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def mask_contacts(text: Column) -> Column:
    """Mask phone numbers, then emails. ISO dates match the phone pattern and are also masked."""
    phones_masked = F.regexp_replace(text, f"(?U){PHONE_PATTERN}", MASK)
    contacts_masked = F.regexp_replace(
        phones_masked, f"(?U){_ADDRESS_START}{EMAIL_PATTERN}", MASK
    )
    return F.when(text.contains("@"), contacts_masked).otherwise(phones_masked)


def keywords(text: Column) -> Column:
    """Extract lowercased report keywords of three or more ASCII letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9_]{3,}"), 0)


def words(text: Column) -> Column:
    """Split text in any script on whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def search_tokens(text: Column) -> Column:
    """Tokenize text into lowercased search terms made of Unicode letters and digits."""
    token_pattern = F.lit(r"[\p{L}\p{N}]+")
    # A dotted capital I lowercases to a letter and a combining mark, which must not split a token.
    joined_tokens = F.lower(
        F.array_join(F.regexp_extract_all(text, token_pattern, 0), " ")
    )
    return F.when(text.contains("İ"), F.split(joined_tokens, " ")).otherwise(
        F.regexp_extract_all(F.lower(text), token_pattern, 0)
    )


def dash_slug(name: Column) -> Column:
    """``[Ops] North Yard`` as ``Ops-North-Yard``."""
    return F.btrim(F.regexp_replace(name, "[^A-Za-z0-9._]+", "-"), F.lit("-"))


def underscore_slug(name: Column) -> Column:
    """``[Ops] North Yard`` as ``_Ops_North_Yard``, at most 64 characters long."""
    stripped = F.regexp_replace(name, r"(?U)\A\s+|(?<!\s)\s++\z", "")
    sanitized = F.regexp_replace(stripped, "[^A-Za-z0-9._-]+", "_")
    return F.substring(sanitized, 1, _READABLE_NAME_LENGTH)


def space_slug(name: Column) -> Column:
    """``[Ops] North Yard`` as ``[Ops]_North_Yard``."""
    return F.translate(name, " ", "_")


SLUG_STYLES = {"dash": dash_slug, "underscore": underscore_slug, "space": space_slug}


def file_key(name: Column) -> Column:
    """Build a short, unique, non-hidden file name from a readable slug and a hash of the name.

    Slugs alone collide for all-Korean names and for names that differ only in spacing.
    """
    slug = F.btrim(F.substring(dash_slug(name), 1, _READABLE_NAME_LENGTH), F.lit("._-"))
    return F.concat_ws("-", empty_to_null(slug), F.substring(F.md5(name), 1, 24))
