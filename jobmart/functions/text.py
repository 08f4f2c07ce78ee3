"""Column expressions for job names, step commands and error messages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    transform,
    translate,
    trim,
)

# Matches `sp_start_job` with a literal job name. Possessive quantifiers keep matching linear and
# avoid stack overflow on long commands. The second alternative ends an unterminated name at its
# last doubled quote.
_WHITESPACE = r"[ \t\r\n]"
_LAUNCH_PATTERN = (
    rf"(?i)sp_start_job\]?{_WHITESPACE}++(?:@job_name{_WHITESPACE}*+={_WHITESPACE}*+)?N?"
    r"'((?:[^']++|'')*+(?=')|(?s:.*)(?=''))'"
)


def normalise_job_name(name: Column | str) -> Column:
    """Lowercase a job name and trim trailing spaces, matching how the scheduler compares names."""
    # Capital sigma has two lowercase forms, depending on its position in the word.
    return translate(lower(rtrim(name)), "ς", "σ")


def extract_launched_job_names(command: Column | str) -> Column:
    """Extract the names of the jobs a command starts, in order, unescaping doubled quotes."""
    escaped_names = regexp_extract_all(command, lit(_LAUNCH_PATTERN), 1)
    return transform(escaped_names, lambda name: replace(name, lit("''"), lit("'")))


def error_signature(message: Column | str) -> Column:
    """Return a message's first line with numbers masked and whitespace and ASCII case normalised."""
    first_line = substring_index(substring_index(message, "\n", 1), "\r", 1)
    masked = regexp_replace(first_line, "[0-9]+", "#")
    collapsed = trim(regexp_replace(masked, "[ \t]+", " "))
    return translate(collapsed, ascii_uppercase, ascii_lowercase)
