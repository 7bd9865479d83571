"""The positional layout of the developer-survey export and its fixed texts.

Every survey answer arrives as text in a fixed position of a 154-field record.
Jobs address the answers they need by position and give them names here, so
that the operators themselves stay generic and work on any table.
"""

from __future__ import annotations

# Number of fields in a complete survey record (positions 0 to 153).
RECORD_WIDTH = 154

# Highest position a full analysis reads; a record shorter than this lacks a salary.
MIN_ANALYSIS_FIELDS = 153

# Named survey positions, zero-based, in position order.
POSITIONS = {
    "respondent": 0,
    "professional": 1,
    "country": 3,
    "education": 6,
    "major": 7,
    "languages": 88,
    "ides": 96,
    "parent_education": 146,
    "salary": 152,
}

# The survey's own "no answer" marker.
NA = "NA"

# Header texts that identify a header line when it appears as a data row.
RESPONDENT_HEADER = "Respondent"
HEADER_TEXTS = {"salary": "Salary", "parent_education": "HighestEducationParents"}

# The cohort of working developers, matched exactly.
PROFESSIONAL_DEVELOPER = "Professional developer"

# The four computing majors counted as a computer-science background.
COMPUTING_MAJORS = (
    "Computer science or software engineering",
    "Computer programming or Web development",
    "Computer engineering or electrical/electronics engineering",
    "Information technology, networking, or system administration",
)

CSBG_LABEL = "CSBG ratio"

UNITED_STATES = "United States"

# Separator of the items of a multi-select answer.
ITEM_SEPARATOR = ";"

# Characters removed from both ends when an answer is trimmed: U+0000 to U+0020.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

# A decimal number: optional sign, digits with an optional fraction or a
# fraction alone, and an optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def position_column(position: int) -> str:
    """Name of the column that holds a survey position in the parsed layout."""
    for name, pos in POSITIONS.items():
        if pos == position:
            return name
    return f"q{position:03d}"


def record_columns(width: int = RECORD_WIDTH) -> list[str]:
    """Column names of a parsed survey record, in position order."""
    return [position_column(p) for p in range(width)]
