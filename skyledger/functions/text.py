"""String formatting and normalisation for display and grouping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    transform,
    trim,
    when,
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters, in any script: "sand/dust" becomes "Sand/Dust".

    `initcap` treats only spaces as word boundaries. That is enough for ASCII letters and spaces;
    for any other text it is applied to each run separately.
    """
    runs = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    capitalised = array_join(transform(runs, initcap), "")
    return when(text.rlike(r"\A[A-Za-z ]*+\z"), initcap(text)).otherwise(capitalised)


def format_description(description: Column) -> Column:
    """Title-case a weather description for display, converting empty strings to null."""
    return when(description != "", title_case(description))


def html_escape(text: Column) -> Column:
    """Escape text for use in an HTML element or attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def normalise_condition_group(weather_main: Column) -> Column:
    """Trim and lowercase a condition group, converting empty strings to null."""
    return nullif(lower(trim(weather_main)), lit(""))
