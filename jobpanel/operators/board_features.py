"""Row-level features for job board observations. Content features are null for tombstones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.functions.text import (
    LIST_SEPARATOR,
    to_indicator,
    extract_number,
    trimmed,
)
from jobpanel.sites import COUNTRY

# Maps each flag to its source column and the substring to match. Matching must be case-sensitive, otherwise
# "Males" would also match "Females".
TEXT_FLAGS = {
    "no_company_identity": ("company", "Confidential Company"),
    "fulltime": ("job_type", "Full Time"),
    "parttime": ("job_type", "Part Time"),
    "contract": ("job_type", "Contract"),
    "gender_female": ("gender", "Females"),
    "gender_male": ("gender", "Males"),
}

# The site's labels for management and entry-level roles, and its only education level below a degree.
MANAGER_LEVELS = ("Manager", "Senior Management (e.g. VP, CEO)")
ENTRY_LEVELS = ("Entry Level", "Student")
BELOW_DEGREE = "Some Schooling at least"

# Governorates used by the board. If an address matches several, the last one in this list takes precedence.
LOCATIONS = (
    "Alexandria",
    "Assuit",
    "Cairo",
    "Gharbia",
    "Giza",
    "Ismailia",
    "Kafr Alsheikh",
    "Matruh",
    "Monufya",
    "Port Said",
    "Sharqia",
    "Qalubia",
)
MAIN_LOCATIONS = ("Cairo", "Giza", "Alexandria")

# Sentinel for an experience range with no upper bound.
MAX_EXPERIENCE_YEARS = 30

FLAG_COLUMNS = (
    *TEXT_FLAGS,
    "language_english",
    "language_arabic",
    "min_bachelors",
    "some_travel",
    "career_manager",
    "career_entry",
    "requirements_num",
    "requirement_bachelor",
)
EXPERIENCE_COLUMNS = (
    "experience_min",
    "experience_max",
    "open_positions",
    "days_posted",
)
LOCATION_COLUMNS = (
    "address",
    "newlocation",
    "cairo",
    "giza",
    "alexandria",
    "other_region",
)


def with_content_columns(adverts: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are null for tombstones (rows without a title), so averages exclude those rows."""
    has_content = F.isnotnull("jobtitle")
    return adverts.withColumns(
        {name: F.when(has_content, value) for name, value in columns.items()}
    )


def _has_value(column: str) -> Column:
    """Check whether an attribute is populated. Missing values are ``NA`` in older rows and null in newer ones."""
    return F.col(column) != "NA"


def _any_item_contains(array_column: str, substring: str) -> Column:
    return F.concat_ws("\n", array_column).contains(substring)


def with_flags(adverts: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``FLAG_COLUMNS``: employer identity, job type, gender, language, education, travel and career level.

    ``legacy`` counts requirements by splitting their joined text, as older feature tables did: an empty list counts as 1.
    """
    items = (
        F.split(F.concat_ws(LIST_SEPARATOR, "requirements"), LIST_SEPARATOR)
        if legacy
        else "requirements"
    )
    return with_content_columns(
        adverts,
        **{
            name: to_indicator(F.col(column).contains(text))
            for name, (column, text) in TEXT_FLAGS.items()
        },
        language_english=to_indicator(_any_item_contains("languages", "English")),
        language_arabic=to_indicator(_any_item_contains("languages", "Arabic")),
        min_bachelors=to_indicator(
            _has_value("education_level")
            & ~F.col("education_level").contains(BELOW_DEGREE)
        ),
        some_travel=to_indicator(_has_value("travel_frequency")),
        career_manager=to_indicator(F.col("career_level").isin(*MANAGER_LEVELS)),
        career_entry=to_indicator(F.col("career_level").isin(*ENTRY_LEVELS)),
        requirements_num=F.zeroifnull(F.array_size(items)),
        requirement_bachelor=to_indicator(
            _any_item_contains("requirements", "bachelor")
        ),
    )


def with_experience(adverts: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``EXPERIENCE_COLUMNS``: required experience range, number of open positions and advert age.

    Supported formats are ``2 to 4 years``, ``More than 7 years``, ``Less than 2 years`` and ``3 years``. Any other
    text is treated as unbounded. Age is also computed for tombstones. ``legacy`` parses only single digits, as older
    feature tables did.
    """
    digits = "[0-9]" if legacy else "[0-9]{1,9}"

    def extract_int(column: str, prefix_pattern: str, default: int) -> Column:
        return F.coalesce(
            extract_number(column, rf"\A{prefix_pattern}", data_type="int"),
            F.lit(default),
        )

    return with_content_columns(
        adverts,
        experience_min=extract_int(
            "experience_needed",
            f"(?:More than (?={digits} years))?({digits})(?: to {digits})? years",
            0,
        ),
        experience_max=extract_int(
            "experience_needed",
            f"(?:Less than |{digits} to )?({digits}) years",
            MAX_EXPERIENCE_YEARS,
        ),
        open_positions=extract_int("vacancies", f"({digits}) open position", 1),
    ).withColumn("days_posted", F.datediff("downloaddate", "postdate"))


def with_location(
    adverts: DataFrame, governorates: Sequence[str] = LOCATIONS, country: str = COUNTRY
) -> DataFrame:
    """Add ``LOCATION_COLUMNS``: the address including country, its governorate, and one flag per main location."""
    location = trimmed("location", "'")
    suffix = F.when(location.contains(country), "").otherwise(f", {country}")
    adverts = with_content_columns(adverts, address=F.concat(location, suffix))
    address = F.col("address")
    governorate = F.col("newlocation")
    matches = (F.when(address.contains(name), name) for name in reversed(governorates))
    adverts = with_content_columns(
        adverts, newlocation=F.coalesce(*matches, F.lit("Other"))
    )
    return with_content_columns(
        adverts,
        **{name.lower(): to_indicator(governorate == name) for name in MAIN_LOCATIONS},
        other_region=to_indicator(~governorate.isin(*MAIN_LOCATIONS)),
    )
