"""Parse job board listing and advert pages into typed rows. All parsers take the output of ``read_pages``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.functions import page_values as values
from jobpanel.functions.dates import board_stamp_clock, parse_board_date
from jobpanel.functions.markup import Field, TagSelector
from jobpanel.functions.text import number
from jobpanel.operators.captures import FAILED, OK, PageKind, select_pages_of_kind
from jobpanel.schemas import BOARD_INDEX, BOARD_SNAPSHOTS

# The labelled attributes and the lists that an advert page shows below its main card.
ATTRIBUTE_COLUMNS = (
    "experience_needed",
    "career_level",
    "job_type",
    "salary",
    "education_level",
    "gender",
    "travel_frequency",
    "languages",
    "vacancies",
)
LIST_COLUMNS = ("roles", "keywords", "requirements", "industries")

# The tags and CSS classes below must match the site's HTML.

_RESULTS = TagSelector("div", "content-card card-has-jobs")
_REQUIREMENTS = TagSelector("div", "job-requirements content-card")

BOARD_LISTING = PageKind(
    "board_listing",
    Field(
        cards=Field(
            _RESULTS,
            TagSelector("div", "new-time", each=True),
            link=Field(TagSelector("a"), attribute="href"),
            stamp=Field(TagSelector("time"), attribute="title"),
        ),
        next_url=Field(
            _RESULTS, TagSelector("li", "pag-next"), TagSelector("a"), attribute="href"
        ),
    ),
    has_content=lambda page: F.size(page["cards"]) > 0,
)

BOARD_AD = PageKind(
    "board_ad",
    Field(
        banner=Field(TagSelector("div", "alert alert-danger alert-job col-sm-12")),
        main=Field(
            TagSelector("div", "job-main-card content-card"),
            title=Field(TagSelector("h1 a span", "job-title", leading=True)),
            company=Field(TagSelector("h1 a span", "job-company-name", leading=True)),
            location=Field(
                TagSelector("h1 a span", "job-company-location", leading=True)
            ),
            stamp=Field(TagSelector("p", "job-post-date"), attribute="title"),
            applicants=Field(TagSelector("div", "applicants-num")),
            vacancies=Field(TagSelector("span", "vacancies-num")),
            statistics=Field(TagSelector("div", "applicants-stat-num", each=True)),
        ),
        summary=Field(
            TagSelector("div", "row job-summary"), TagSelector("dl", each=True)
        ),
        roles=Field(
            TagSelector("div", "about-job content-card"),
            TagSelector("div", "labels-wrapper", each=True),
            TagSelector("a", each=True),
        ),
        keyword_text=Field(_REQUIREMENTS, TagSelector("meta"), attribute="content"),
        requirement_texts=Field(_REQUIREMENTS, TagSelector("li", each=True)),
        industries=Field(
            TagSelector("div", "industries labels-wrapper"), TagSelector("a", each=True)
        ),
    ),
    has_content=lambda page: F.isnotnull(page["main"]),
    request_key=("uniqueid",),
)

BOARD_KINDS = (BOARD_LISTING, BOARD_AD)


def _card_url(card: Column) -> Column:
    return F.substring_index(card["link"], "?", 1)


def listed_adverts(pages: DataFrame) -> DataFrame:
    """Return one index row per listing card whose link contains an id, along with the next-page URL."""
    cards = select_pages_of_kind(pages, BOARD_LISTING).select(
        "*", F.posexplode("cards").alias("pos", "card")
    )
    url = _card_url(F.col("card"))
    adverts = cards.withColumns(
        {
            "uniqueid": values.board_id(url),
            "urls": url,
            "urlpostdatetime": F.col("card.stamp"),
            "postdate": parse_board_date("card.stamp"),
        }
    )
    return adverts.dropna(subset="uniqueid").select(
        "capture_id", "pos", *BOARD_INDEX.columns, "next_url"
    )


def listing_page_ends(pages: DataFrame) -> DataFrame:
    """Return one row per fetched listing page, with its last advert's post date and the next-page URL."""
    adverts = F.filter(
        "cards", lambda card: F.isnotnull(values.board_id(_card_url(card)))
    )
    last_date = parse_board_date(F.try_element_at(adverts, F.lit(-1))["stamp"])
    fetched = select_pages_of_kind(pages, BOARD_LISTING).filter(
        F.col("outcome") != FAILED
    )
    return fetched.select(
        "capture_id",
        "url",
        "downloaddate",
        "page_no",
        "next_url",
        last_date.alias("last_date"),
    )


def _parse_counter(text: Column | str) -> Column:
    """Parse a counter. Missing values become 0, since the board omits zero counts; non-numeric values become null."""
    return number(F.coalesce(text, F.lit("0")))


def observations(pages: DataFrame) -> DataFrame:
    """Return one observation per captured advert page that was requested with an advert id.

    Failed fetches are marked ``NOT FOUND`` and pages with the expiry banner ``CLOSED``. Pages without a main card
    produce tombstones. Otherwise, the date of the page's posting timestamp overrides the listing's post date.
    """
    attributes = {
        name: values.get_value_by_label("attributes", name)
        for name in ATTRIBUTE_COLUMNS
    }
    content_columns = {
        "posttime": board_stamp_clock("main.stamp"),
        "jobtitle": F.col("main.title"),
        "company": F.col("main.company"),
        "location": F.col("main.location"),
        "num_applicants": _parse_counter("main.applicants"),
        "num_vacancies": _parse_counter("main.vacancies"),
        "num_seen": _parse_counter(F.get("main.statistics", 0)),
        "num_shortlisted": _parse_counter(F.get("main.statistics", 1)),
        "num_rejected": _parse_counter(F.get("main.statistics", 2)),
        **attributes,
        "salary": values.salary_text(attributes["salary"]),
        "languages": F.split(attributes["languages"], ","),
        "roles": F.col("roles"),
        "keywords": F.coalesce(F.split("keyword_text", ", "), F.array()),
        "requirements": F.transform("requirement_texts", values.requirement_item),
        "industries": F.col("industries"),
    }
    has_content = F.col("outcome") == OK
    status = (
        F.when(F.col("outcome") == FAILED, "NOT FOUND")
        .when(F.isnull("banner"), "OPEN")
        .otherwise("CLOSED")
    )
    adverts = select_pages_of_kind(pages, BOARD_AD).dropna(subset="uniqueid")
    return (
        adverts.withColumn("attributes", F.transform("summary", values.label_and_value))
        .withColumns(
            {
                "postdate": F.coalesce(parse_board_date("main.stamp"), "postdate"),
                "stat": status,
                **{
                    name: F.when(has_content, value)
                    for name, value in content_columns.items()
                },
            }
        )
        .select("capture_id", *BOARD_SNAPSHOTS.columns)
    )
