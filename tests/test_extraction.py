"""Tests for parsing captured pages into typed rows. All pages are synthetic, and some are deliberately malformed."""

import time
import tracemalloc
from datetime import date
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobpanel.functions.markup import Field, HtmlPage, TagSelector
from jobpanel.operators import board_pages, classified_pages
from jobpanel.operators.captures import read_pages
from jobpanel.plans.administration import triage_captures
from jobpanel.schemas import CAPTURES
from jobpanel.sources.outputs import VersionedOutput
from tests.support import brute_force, pages
from tests.support.tables import to_arrow_table, create_df, write_parquet_file


def test_advert_fields_round_trip_through_html(spark):
    html = pages.classified_ad(
        "Added at 9:05, 3 December 2017, Ad ID: 7",
        title=" Cook & baker ",
        body="one\r\ntwo",
        price="3,500 EGP",
        views="1,024",
        attributes=[
            ("Type", "Part-time"),
            ("Type", "Full-time"),
            ("Compensation", "2000"),
        ],
        since="On site since Mar 2015",
        mail="Email Seller",
    )
    captures = create_df(
        spark, CAPTURES, [pages.capture(1, "classified_ad", html, uniqueadid=7)] * 2
    )
    (row,) = classified_pages.observations(
        read_pages(captures, classified_pages.CLASSIFIED_AD)
    ).collect()
    assert (row.postdate, row.posttime, row.downloadtime) == (
        date(2017, 12, 3),
        "09:05",
        "12:00",
    )
    assert (row.title, row.description, row.type) == (
        "Cook & baker",
        "one >two",
        "Full-time",
    )
    assert (row.compensation, row.pageviews, row.userjoinmt, row.userjoinyear) == (
        3500,
        1024,
        "Mar",
        2015,
    )
    assert (row.emailavail, row.phoneavail, row.adstatus) == (1, 0, "OPEN")


def test_parses_page_with_invalid_utf8(spark):
    capture = pages.capture(
        1, "classified_ad", pages.classified_ad("", "Cook"), uniqueadid=7
    )
    malformed_df = create_df(spark, CAPTURES, [capture]).withColumn(
        "html", F.expr("concat(html, string(X'FFC3'))")
    )
    assert (
        classified_pages.observations(
            read_pages(malformed_df, classified_pages.CLASSIFIED_AD)
        )
        .first()
        .title
        == "Cook"
    )


def test_large_batch_is_fully_parsed_with_bounded_memory(spark):
    empty_df = create_df(spark, CAPTURES, [])
    with mock.patch.object(type(empty_df), "mapInArrow") as map_in_arrow:
        read_pages(empty_df, board_pages.BOARD_AD)
    parse, _ = map_in_arrow.call_args.args
    titles = [str(i).ljust(1_500_000 if i == 7 else 100_000, "x") for i in range(301)]
    captures = [
        pages.capture(i, "board_ad", pages.board_ad(title))
        for i, title in enumerate(titles)
    ]
    batches = to_arrow_table(CAPTURES, captures).to_batches()
    tracemalloc.start()
    try:
        parsed, (_, peak_bytes) = list(parse(batches)), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    actual = [
        (row["capture_id"], row["board_ad"]["main"]["title"])
        for batch in parsed
        for row in batch.to_pylist()
    ]
    assert actual == list(enumerate(titles))
    assert peak_bytes < 10_000_000


def test_pagination_expands_in_blocks_without_gaps(spark):
    html = pages.classified_listing([], pager="go {totalPages:25}")
    captures = create_df(
        spark, CAPTURES, [pages.capture(1, "classified_listing", html, page_no=1)]
    )
    urls = classified_pages.listing_page_urls(
        read_pages(captures, classified_pages.CLASSIFIED_LISTING), block=4
    )
    assert sorted(row.page_no for row in urls.collect()) == list(range(1, 26))


def test_captures_with_invalid_metadata_are_quarantined_once_with_html(spark, tmp_path):
    captures = [pages.capture(1, "help", "<p>a")] * 2
    captures += [
        pages.capture(2, "board_ad", "<p>b"),
        pages.capture(3, "board_ad", None, uniqueid=5),
    ]
    write_parquet_file(tmp_path / "captures/0.parquet", CAPTURES, captures)
    triage_captures(spark, f"{tmp_path}/captures", f"{tmp_path}/out")
    quarantined_df = (
        VersionedOutput(spark, f"{tmp_path}/out/quarantined_captures")
        .read_table()
        .select("capture_id", "html", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        (1, "<p>a", "unknown_kind"),
        (2, "<p>b", "missing_key"),
    ]


FRAGMENTS = [
    *(
        '<div class="a">',
        "<DIV id=x CLASS='b a'>",
        '<div title="a>b" class=" a ">',
        '<div class="ab">',
        "<div>",
    ),
    *(
        "</div>",
        "</DIV >",
        "<p>",
        "</p>",
        "<span class=a>",
        "</span>",
        "<br>",
        "<br/>",
        "<img src='<div>'>",
        "</br>",
    ),
    *(
        '<!-- <div class="a">x</div> -->',
        "<script>'<div class=\"a\">' < 1</script>",
        "<!DOCTYPE html>",
    ),
    *("text", " \r\n ", "&amp;lt;", "&nbsp;", "&#x27;", "1 < 2 ", "نص", '"', "'", ">"),
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_elements_and_text_match_standard_parser(html):
    layout = Field(
        TagSelector("div", "a", each=True),
        text=Field(),
        inner=Field(TagSelector("p span")),
        title=Field(attribute="title"),
    )
    assert layout.read(HtmlPage(html)) == [
        {
            "text": node.text,
            "inner": node.first("p span").text,
            "title": node.attributes.get("title"),
        }
        for node in brute_force.parse_html(html).each("div", "a")
    ]


@given(st.text(alphabet="<>/!-=\"' adivscrpt&#;x0", max_size=60))
def test_parsing_arbitrary_markup_does_not_raise(html):
    assert isinstance(
        Field(
            TagSelector("a div", each=True), text=Field(), id=Field(attribute="id")
        ).read(HtmlPage(html)),
        list,
    )


@pytest.mark.parametrize("entity", ["&#" + "9" * 5000 + ";", "&#xD800;", "&#0;"])
def test_invalid_entity_decodes_to_replacement_character(entity):
    page = HtmlPage(f'<p title="{entity}">{entity}</p>')
    assert (
        Field(TagSelector("p")).read(page)
        == Field(TagSelector("p"), attribute="title").read(page)
        == "\N{REPLACEMENT CHARACTER}"
    )


def test_query_parameters_are_not_decoded_as_entities():
    page = HtmlPage('<a href="?a=1&region=2&amp;copy=3">')
    assert (
        Field(TagSelector("a"), attribute="href").read(page) == "?a=1&region=2&copy=3"
    )


@pytest.mark.parametrize(
    "fragment", ["<div>", "</div>", "<a ", '<a b="', "<!--", "<script>", "<", "<a = "]
)
def test_repeated_malformed_markup_parses_in_linear_time(fragment):
    start_time = time.process_time()
    Field(TagSelector("div", "a")).read(HtmlPage("<p>" * 1000 + fragment * 100_000))
    assert time.process_time() - start_time < 2


def test_selector_matches_entity_encoded_class():
    assert (
        Field(TagSelector("p", "a-b")).read(HtmlPage('<p class="a&#45;b">found</p>'))
        == "found"
    )
