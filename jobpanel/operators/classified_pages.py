"""Extract typed rows from the classifieds site's four page kinds. All extractors take the output of ``read_pages``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import get_shuffle_partitions
from jobpanel.functions import page_values as values
from jobpanel.functions.dates import (
    card_date,
    parse_classified_time,
    parse_classified_date,
)
from jobpanel.functions.markup import Field, TagSelector
from jobpanel.functions.text import to_indicator, number
from jobpanel.operators.captures import FAILED, OK, PageKind, select_pages_of_kind
from jobpanel.operators.ranking import last_per_key
from jobpanel.schemas import (
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
    REGION_COUNTS,
    SECTOR_COUNTS,
)

PLACEHOLDER_IMAGE = "jobs-services-thumb.png"

# Maps each attribute label on an advert page to its output column.
ATTRIBUTE_COLUMNS = {
    "Experience Level": "experiencelevel",
    "Education Level": "educationlevel",
    "Type": "type",
    "Employment Type": "employtype",
}

# The tags and CSS classes below match the site's markup.

REGION_MAP = PageKind(
    "region_map",
    Field(
        sitemap=Field(
            TagSelector("div", "content text"),
            headings=Field(
                TagSelector(
                    "div", "bgef pding5_10 marginbott10 margintop20 clr", each=True
                )
            ),
            lists=Field(
                TagSelector("div", "clr marginbott10", each=True),
                entries=Field(TagSelector("li", each=True)),
            ),
        )
    ),
    has_content=lambda page: F.size(F.flatten(page["sitemap"]["lists"]["entries"])) > 0,
)

SECTOR_MENU = PageKind(
    "sector_menu",
    Field(
        links=Field(
            TagSelector("div", "wrapper", each=True),
            TagSelector("a", "topLink tdnone", each=True),
            href=Field(attribute="href"),
            name=Field(TagSelector("span", "link")),
            counter=Field(TagSelector("span", "counter nowrap")),
        )
    ),
    has_content=lambda page: F.size(page["links"]) > 0,
    request_key=("region", "subregion"),
)

CLASSIFIED_LISTING = PageKind(
    "classified_listing",
    Field(
        photos=Field(
            TagSelector("div", "ads__item__photos-holder", each=True),
            image=Field(TagSelector("img"), attribute="src"),
            paid_icon=Field(TagSelector("span", "ads__item__paidicon icon paid")),
            id_classes=Field(
                TagSelector("a", having=("data-statkey", "ad.observed.list")),
                attribute="class",
            ),
        ),
        captions=Field(
            TagSelector("div", "ads__item__info", each=True),
            link=Field(TagSelector("a", "ads__item__title"), attribute="href"),
            date=Field(TagSelector("p", "ads__item__date")),
        ),
        pager_classes=Field(
            TagSelector("div", "pager rel clr"),
            TagSelector("input", having=("type", "submit")),
            attribute="class",
        ),
    ),
    has_content=lambda page: F.least(F.size(page["photos"]), F.size(page["captions"]))
    > 0,
)

CLASSIFIED_AD = PageKind(
    "classified_ad",
    Field(
        stamp=Field(TagSelector("span", "pdingleft10 brlefte5")),
        heading=Field(
            TagSelector("div", "clr offerheadinner pding15 pdingright20"),
            TagSelector("h1"),
        ),
        body=Field(TagSelector("div", having=("id", "textContent"))),
        price=Field(TagSelector("div", "pricelabel tcenter")),
        footnotes=Field(TagSelector("div", "pdingtop10", each=True)),
        attributes=Field(
            TagSelector("div", "clr descriptioncontent marginbott20"),
            TagSelector("td", "col", each=True),
            label=Field(TagSelector("th")),
            value=Field(TagSelector("td")),
        ),
        poster=Field(
            TagSelector("div", "user-box"),
            href=Field(TagSelector("a"), attribute="href"),
            name=Field(TagSelector("p", "user-box__info__name")),
            since=Field(TagSelector("p", "user-box__info__age")),
        ),
        mail_box=Field(TagSelector("div", "contactbox innerbox br3 bgfff rel")),
        phone_box=Field(TagSelector("div", "contactbox-indent rel brkword")),
    ),
    has_content=lambda page: F.isnotnull(page["stamp"]),
    request_key=("uniqueadid",),
)

CLASSIFIED_KINDS = (REGION_MAP, SECTOR_MENU, CLASSIFIED_LISTING, CLASSIFIED_AD)


def _zip_arrays(left: str, right: str) -> Column:
    """Zip two arrays into (left, right) structs, truncating to the shorter array."""
    pairs = F.arrays_zip(F.col(left).alias("left"), F.col(right).alias("right"))
    return F.slice(pairs, 1, F.least(F.size(left), F.size(right)))


def region_counts(pages: DataFrame) -> DataFrame:
    """Return one row per subregion on a region map, with the subregion and region advert counts."""
    regions = _zip_arrays("sitemap.headings", "sitemap.lists")
    entries = F.transform(
        regions,
        lambda region: F.transform(
            region["right"]["entries"],
            lambda entry: F.struct(
                region["left"].alias("heading"), entry.alias("text")
            ),
        ),
    )
    exploded = select_pages_of_kind(pages, REGION_MAP).select(
        "*", F.posexplode(F.flatten(entries)).alias("pos", "entry")
    )
    region = values.extract_name_before_count("entry.heading")
    subregion = values.extract_name_before_count("entry.text")
    return exploded.withColumns(
        {
            "region": region,
            "freg": values.region_slug(region),
            "subregion": subregion,
            "fsubreg": values.subregion_slug(subregion),
            "totalregposts": values.name_count("entry.heading"),
            "subposts": values.name_count("entry.text"),
        }
    ).select("capture_id", "pos", *REGION_COUNTS.columns)


def sector_counts(pages: DataFrame) -> DataFrame:
    """Return the advert count and URL of each sector on a subregion's menu, keeping the last link per sector."""
    links = select_pages_of_kind(pages, SECTOR_MENU).select(
        "*", F.posexplode("links").alias("pos", "link")
    )
    sectors = links.withColumns(
        {
            "sector": F.col("link.name"),
            "urlregsector": F.col("link.href"),
            "totalposts": number("link.counter"),
        }
    ).filter("sector != ''")
    return last_per_key(sectors, ["capture_id", "sector"], ["pos"]).select(
        "capture_id", *SECTOR_COUNTS.columns
    )


def listing_page_urls(pages: DataFrame, block: int = 10_000) -> DataFrame:
    """Generate all page URLs for each listing whose first page was fetched.

    Page numbers are repartitioned in ranges of size ``block`` to spread very large listings across tasks.
    """
    first_pages = (
        select_pages_of_kind(pages, CLASSIFIED_LISTING)
        .filter("page_no = 1")
        .filter(F.col("outcome") != FAILED)
    )
    block_end = F.expr(f"start + least(total_pages - start, {block - 1})")
    return (
        first_pages.withColumn("total_pages", values.page_count("pager_classes"))
        .withColumn("start", F.explode(F.expr(f"sequence(1, total_pages, {block})")))
        .repartition(get_shuffle_partitions(pages.sparkSession), "capture_id", "start")
        .withColumn("page_no", F.explode(F.sequence("start", block_end)))
        .withColumn(
            "page_url", F.expr("IF(page_no = 1, url, concat(url, '?page=', page_no))")
        )
        .select(
            "capture_id",
            "page_no",
            "total_pages",
            "page_url",
            "region",
            "subregion",
            "sector",
        )
    )


def _cards() -> Column:
    return _zip_arrays("photos", "captions")


def listed_adverts(pages: DataFrame) -> DataFrame:
    """Return one index row per listing card with an id. ``pos`` is its position among all cards on the page."""
    cards = select_pages_of_kind(pages, CLASSIFIED_LISTING).select(
        "*", F.posexplode(_cards()).alias("pos", "card")
    )
    adverts = cards.withColumns(
        {
            "jobsector": F.col("sector"),
            "postdate": card_date(F.col("card.right.date"), "downloaddate"),
            "uniqueadid": values.extract_classified_id("card.left.id_classes"),
            "i_photo": to_indicator(
                ~F.col("card.left.image").contains(PLACEHOLDER_IMAGE)
            ),
            "i_featured": to_indicator(F.isnotnull("card.left.paid_icon")),
            "urllinkshort": values.extract_short_link(F.col("card.right.link")),
        }
    )
    return adverts.dropna(subset="uniqueadid").select(
        "capture_id", "pos", *CLASSIFIED_INDEX.columns
    )


def listing_page_ends(pages: DataFrame) -> DataFrame:
    """Return one row per fetched listing page, with its advert count and the post date of its last advert."""
    adverts = F.filter(
        _cards(),
        lambda card: F.isnotnull(
            values.extract_classified_id(card["left"]["id_classes"])
        ),
    )
    last_advert = F.try_element_at("adverts", F.lit(-1))
    fetched_pages = select_pages_of_kind(pages, CLASSIFIED_LISTING).filter(
        F.col("outcome") != FAILED
    )
    return fetched_pages.withColumn("adverts", adverts).select(
        *("region", "subregion", "sector", "downloaddate", "page_no", "capture_id"),
        F.size("adverts").cast("bigint").alias("n_cards"),
        card_date(last_advert["right"]["date"], "downloaddate").alias("last_date"),
    )


def observations(pages: DataFrame) -> DataFrame:
    """Return one observation per captured advert page with a non-null ``uniqueadid``.

    A failed fetch produces a ``NOT FOUND`` tombstone, and a page without a posting timestamp (``stamp``) a
    ``CLOSED`` one. For open adverts, the timestamp's date overrides the post date from the listing.
    """
    is_open = F.col("outcome") == OK
    content_columns = {
        "posttime": parse_classified_time("stamp"),
        "pageviews": values.extract_view_count(F.col("footnotes")),
        "title": F.col("heading"),
        **{
            name: values.get_value_by_label("attributes", label)
            for label, name in ATTRIBUTE_COLUMNS.items()
        },
        "compensation": values.offered_pay(
            F.col("price"), values.get_value_by_label("attributes", "Compensation")
        ),
        "description": values.replace_line_breaks("body"),
        "textlanguage": F.lit("AR"),
        "userhref": F.col("poster.href"),
        "username": F.col("poster.name"),
        "userjoinyear": values.extract_member_since_year("poster.since"),
        "userjoinmt": values.extract_member_since_month("poster.since"),
        "emailavail": to_indicator(F.col("mail_box").contains("Email Seller")),
        "phoneavail": to_indicator(F.col("phone_box").contains("Show phone")),
    }
    adverts = select_pages_of_kind(pages, CLASSIFIED_AD).dropna(subset="uniqueadid")
    return adverts.withColumns(
        {
            "postdate": F.coalesce(parse_classified_date("stamp"), "postdate"),
            "adstatus": F.when(is_open, "OPEN")
            .when(F.col("outcome") == FAILED, "NOT FOUND")
            .otherwise("CLOSED"),
            **{name: F.when(is_open, value) for name, value in content_columns.items()},
        }
    ).select("capture_id", *CLASSIFIED_SNAPSHOTS.columns)
