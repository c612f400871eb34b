"""Deterministic tokenization of personal data (PII)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def token(value: Column, salt: str) -> Column:
    """Return the salted SHA-256 hash of the trimmed value, or null if it is blank."""
    if not salt:
        raise ValueError(
            "Tokens without a salt can be reversed with a list of likely values"
        )
    return F.sha2(F.concat(F.lit(salt), F.nullif(F.trim(value), F.lit(""))), 256)


def email_token(value: Column, salt: str) -> Column:
    """Lowercase ASCII letters, then apply ``token``. Other letters are unchanged, as their casing depends on locale."""
    return token(F.translate(value, ascii_uppercase, ascii_lowercase), salt)
