"""Validation and normalization helpers for string columns. "Spaces" always means U+0020 only."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that sources send for missing values, after trimming and lowercasing.
PLACEHOLDERS = ("n/a", "null", "none", "unknown", "-")
PLACEHOLDER_EMAILS = ("none@example.com",)

MIN_PHONE_DIGITS = 7


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def normalize_ascii_text(text: Column) -> Column:
    """Normalize like ``normalize_text``, but preserve the case of non-ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def is_missing(text: Column) -> Column:
    """Return true if the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_placeholder(text: Column) -> Column:
    max_length = max(map(len, PLACEHOLDERS))
    return (F.length(F.trim(text)) <= max_length) & normalize_text(text).isin(
        *PLACEHOLDERS
    )


def normalize_or_null(text: Column) -> Column:
    """Return the normalized text, or null if it is blank or a placeholder."""
    return F.when(~is_missing(text) & ~is_placeholder(text), normalize_text(text))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire text. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def shape(text: Column) -> Column:
    """Mask ASCII uppercase letters as ``A``, lowercase letters as ``a`` and digits as ``9``."""
    alphabet = string.ascii_uppercase + string.ascii_lowercase + string.digits
    return F.translate(text, alphabet, "A" * 26 + "a" * 26 + "9" * 10)


def normalize_email(email: Column) -> Column:
    """Return the normalized address, or null if it cannot identify a person (no ``@``, or a placeholder)."""
    address = normalize_text(email)
    return F.when(address.contains("@") & ~address.isin(*PLACEHOLDER_EMAILS), address)


def normalize_phone(phone: Column) -> Column:
    """Return the phone number's digits, or null if there are too few to identify a person."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def try_parse_int(text: Column, pattern: str = "[+-]?[0-9]+") -> Column:
    """Parse the text as an INT. Return null if it does not fully match ``pattern`` or overflows 32 bits."""
    return F.when(is_full_match(text, pattern), text.try_cast("int"))
