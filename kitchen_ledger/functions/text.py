"""Normalised keys of free text: product names, phones and e-mails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_spaces(text: Column) -> Column:
    """Runs of white space become one space; surrounding white space goes."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def name_key(text: Column) -> Column:
    """Case- and spacing-insensitive key: collapsed and lower-cased.

    ``lower`` follows Unicode case rules, so Cyrillic letters fold too.
    """
    return F.lower(collapse_spaces(text))


def strip_outer_space(text: Column) -> Column:
    """Text without surrounding white space; inner spacing kept."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def phone_key(phone: Column) -> Column:
    """Last ten digits of a phone number, or null when fewer remain."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def email_key(email: Column) -> Column:
    """Trimmed, lower-cased e-mail, or null when it has no ``@``."""
    cleaned = F.lower(strip_outer_space(email))
    return F.when(cleaned.contains("@"), cleaned)
