"""Parse raw page strings into typed values: names, IDs, prices and labelled attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobpanel.functions.text import (
    LIST_SEPARATOR,
    WHITESPACE_PATTERN,
    empty_to_null,
    extract_group,
    extract_number,
    number,
    parse_digits,
    trimmed,
    remove_substring,
)
from jobpanel.sites import ADVERT_URL_PREFIX, MENU_URL_PREFIX

# Example: On site since Mar 2015
_MEMBER_SINCE_PATTERN = rf"On{WHITESPACE_PATTERN}+site{WHITESPACE_PATTERN}+since{WHITESPACE_PATTERN}+(\p{{L}}+){WHITESPACE_PATTERN}+([0-9]+)"


def extract_name_before_count(text: Column | str) -> Column:
    """Extract the name from ``Name (123)``."""
    return empty_to_null(trimmed(F.substring_index(text, "(", 1)))


def name_count(text: Column | str) -> Column:
    """Extract the count from ``Name (123)``."""
    return number(F.regexp_extract(text, r"\A[^(]*+\(([^)]*+)\)", 1))


def region_slug(region: Column | str) -> Column:
    """Convert a region name to its URL slug on the classifieds site."""
    return F.regexp_replace(F.lower(region), rf"{WHITESPACE_PATTERN}+(?:\+ )?", "-")


def subregion_slug(subregion: Column | str) -> Column:
    """Convert a subregion name to its classifieds URL slug. Up to three consecutive separators become one hyphen."""
    return F.regexp_replace(
        F.lower(subregion), rf"[{WHITESPACE_PATTERN}()+?|'.-]{{1,3}}", "-"
    )


def advert_url(short_link: Column | str, prefix: str = ADVERT_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), short_link)


def menu_url(slug: Column | str, prefix: str = MENU_URL_PREFIX) -> Column:
    """Build the URL of a subregion's sector menu."""
    return F.concat(F.lit(prefix), slug, F.lit("/"))


def extract_short_link(link: Column) -> Column:
    """Extract the part of an advert link after the first ``/ad/``."""
    return F.get(F.split(link, "/ad/", 2), 1)


def extract_classified_id(classes: Column | str) -> Column:
    """Extract the advert ID from a listing card's ``{id:N}`` CSS class."""
    return extract_number(classes, r"\{id:([0-9]+)\}")


def board_id(url: Column | str) -> Column:
    """Extract the advert ID from a job or internship URL on the job board."""
    return extract_number(url, r"/(?:jobs/p|internship)/([0-9]+)-")


def page_count(classes: Column | str) -> Column:
    """Extract the page count from the pagination button's second CSS class, with a default and minimum of 1."""
    parsed_count = extract_number(
        classes, r"\A\s*+\S++\s++[^\s0-9]*+([0-9]+)", data_type="int"
    )
    return F.greatest(parsed_count, F.lit(1))


def extract_view_count(footnotes: Column) -> Column:
    """Extract the number after ``Views:`` from the first footnote that contains one."""
    counts = F.transform(
        footnotes,
        lambda note: number(
            F.regexp_extract(note, rf"Views:{WHITESPACE_PATTERN}*([0-9,]+)", 1)
        ),
    )
    return F.get(F.array_compact(counts), 0)


def extract_member_since_month(text: Column | str) -> Column:
    return extract_group(text, _MEMBER_SINCE_PATTERN, 1)


def extract_member_since_year(text: Column | str) -> Column:
    return extract_number(text, _MEMBER_SINCE_PATTERN, 2)


def replace_line_breaks(body: Column | str) -> Column:
    """Replace carriage returns in an advert body with spaces, and line feeds with the list separator."""
    return F.translate(body, "\r\n", " " + LIST_SEPARATOR)


def get_value_by_label(attributes: Column | str, label: str) -> Column:
    """Return the value of the last (label, value) pair matching ``label``. Duplicate labels rule out using a map."""
    matches = F.filter(attributes, lambda attribute: attribute["label"] == label)
    return F.try_element_at(matches, F.lit(-1))["value"]


def label_and_value(text: Column) -> Column:
    """Parse text like ``Career  Level: Manager`` into (``career_level``, ``Manager``), or null if it has no colon."""
    parts = F.split(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "), ":")
    label = F.translate(F.lower(parts[0]), " ", "_")
    return F.when(
        text.contains(":"),
        F.struct(label.alias("label"), F.trim(F.get(parts, 1)).alias("value")),
    )


def offered_pay(price: Column, pay_attribute: Column, currency: str = "EGP") -> Column:
    """Parse pay from the price label, falling back to the pay attribute if absent. ``Negotiable`` returns null."""
    return parse_digits(
        F.coalesce(
            trimmed(remove_substring(remove_substring(price, ","), currency)),
            pay_attribute,
        )
    )


def salary_text(salary: Column) -> Column:
    """Normalize commas in a job board salary: list separators if it lists ``Negotiable``, else thousands separators."""
    is_negotiable = F.array_contains(F.split(salary, ","), "Negotiable")
    return F.replace(
        salary, F.lit(","), F.when(is_negotiable, LIST_SEPARATOR).otherwise("")
    )


def requirement_item(text: Column) -> Column:
    """Normalize a requirement for storage: lowercase it, strip leading and trailing dots, and remove semicolons."""
    return remove_substring(trimmed(F.lower(text), "."), ";")
