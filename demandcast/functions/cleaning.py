"""Cleaning rules that normalize raw request fields to stable codes.

The rules for codes take and return SQL strings so they can also be used in persistent views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import substring, trim, when

from demandcast.functions.columns import literal

# LIKE pattern for the enforcement office's name, whose apostrophe is encoded inconsistently.
ENFORCEMENT_OFFICE = "M%S OFFICE OF SPECIAL ENFORCEMENT"

# Maps LIKE patterns for raw agency names to canonical codes.
AGENCY_CODES = {ENFORCEMENT_OFFICE: "MOSE", "3-1-1": "CITY311"}

# Low-volume agencies that reports show as one group, together with the enforcement office.
MINOR_AGENCIES = (
    "3-1-1",
    "DCAS",
    "ACS",
    "TAX",
    "DVS",
    "DCP",
    "DORIS",
    "FDNY",
    "TAT",
    "COIB",
    "CEO",
    "MOC",
    "OMB",
)
MINOR_GROUP_CODE = "OTHER"

# Matches a string of exactly five ASCII digits.
ZIP5_PATTERN = r"\A\d{5}\z"


def agency_code(agency: str, codes: Mapping[str, str] = AGENCY_CODES) -> str:
    """Build SQL that maps a raw agency name to the code of the first matching LIKE pattern.

    Unmatched names pass through unchanged. Matching is case-sensitive and does not trim.
    """
    code_sql = agency
    for pattern, replacement in reversed(codes.items()):
        code_sql = (
            f"if({agency} LIKE {literal(pattern)}, {literal(replacement)}, {code_sql})"
        )
    return code_sql


def agency_group_code(
    agency: str,
    names: Sequence[str] = MINOR_AGENCIES,
    patterns: Sequence[str] = (ENFORCEMENT_OFFICE,),
) -> str:
    """Build SQL that maps minor agencies to one reporting group, leaving other names unchanged."""
    pattern_sql = agency_code(agency, dict.fromkeys(patterns, MINOR_GROUP_CODE))
    is_minor = f"{agency} IN ({', '.join(map(literal, names)) or 'NULL'})"
    return f"if({is_minor}, {literal(MINOR_GROUP_CODE)}, {pattern_sql})"


def complaint_slug(code: str, complaint_type: str) -> str:
    """Build SQL for the normalized key of an agency's complaint type; null if either is null.

    For example, ``TAX`` and ``Café - Late`` produce ``tax-caf--late``.
    """
    return build_slug(code, normalize_text(complaint_type))


def normalize_text(text: str) -> str:
    """Build SQL that lowercases text and keeps only ASCII letters, digits and spaces."""
    # Java matches this POSIX character class several times faster than explicit ranges.
    return rf"regexp_replace(lower({text}), r'[^\p{{Alnum}} ]', '')"


def build_slug(code: str, normalized_text: str) -> str:
    """Build SQL for a slug from an agency code and the output of ``normalize_text``.

    Distinct normalized texts produce distinct slugs.
    """
    return f"concat(lower({code}), '-', replace({normalized_text}, ' ', '-'))"


def normalize_zip(raw_zip: Column) -> Column:
    """Extract the five-digit ZIP from a possibly space-padded ZIP or ZIP+4; null if invalid."""
    trimmed = trim(raw_zip)
    return when(trimmed.rlike(r"\A\d{5}(?:-\d{4})?\z"), substring(trimmed, 1, 5))
