"""Check column expressions against manually computed results, with ANSI mode on and off."""

import random
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from jobpanel.functions import dates, page_values, terms, text
from jobpanel.functions.requirements import normalized_requirements

CASES = {
    "number": (
        text.number,
        {
            "1,024": 1024,
            "007": 7,
            " 1": None,
            "-1": None,
            "1\n": None,
            "٣": None,
            "9" * 19: None,
        },
    ),
    "trimmed": (
        text.trimmed,
        {"\xa0\r\n a \t b\N{EM SPACE}": "a \t b", "\x1f": "\x1f"},
    ),
    "region_slug": (
        page_values.region_slug,
        {"Upper  Delta": "upper-delta", "West + Oases": "west-oases"},
    ),
    "subregion_slug": (
        page_values.subregion_slug,
        {
            "Port + Port Annex": "port-port-annex",
            "St. Mina's": "st-mina-s",
            "A Jct. - West": "a-jct--west",
        },
    ),
    "name_count": (
        page_values.name_count,
        {"A\n(1,120)": 1120, "A (East) (4)": None, "A": None},
    ),
    "page_count": (
        page_values.page_count,
        {"go2 {totalPages:17}": 17, "go2": 1, "go2 {0}": 1, "a 9999999999": 1},
    ),
    "board_id": (
        page_values.board_id,
        {"/jobs/p/12-cook": 12, "/internship/3-x": 3, "/about/4-x": None},
    ),
    "salary_text": (
        page_values.salary_text,
        {
            "Negotiable, Bonus": "Negotiable> Bonus",
            "4,000 EGP": "4000 EGP",
            "Meals, Negotiable": "Meals Negotiable",
        },
    ),
    "offered_pay": (
        lambda price: page_values.offered_pay(price, F.lit("2000")),
        {"3,500 EGP": 3500, "Negotiable": None, None: 2000},
    ),
    "card_date": (
        lambda date_text: dates.card_date(date_text, F.lit(date(2018, 1, 1))),
        {
            "Today 09:00": date(2018, 1, 1),
            "Yesterday": date(2017, 12, 31),
            "5  Sep": date(2017, 9, 5),
            "20 Jan": date(2018, 1, 20),
            "29 Feb": None,
        },
    ),
    "compact_date": (
        dates.compact_date,
        {"08312017": date(2017, 8, 31), "8312017": None, "02302017": None},
    ),
    "iso_date": (
        dates.iso_date,
        {"2017-09-05": date(2017, 9, 5), "2017-9-5": None, "0000-01-01": None},
    ),
    "slashed_date": (
        dates.slashed_date,
        {"8/3/2017 9:00": date(2017, 8, 3), "8/3/17": None, "13/1/2017": None},
    ),
    "board_stamp_clock": (
        lambda time_text: dates.board_stamp_clock(
            F.concat(F.lit("Monday, December 18, 2017 at"), time_text)
        ),
        {
            "3:15PM": "15:15",
            " 15:15PM": "15:15",
            " 12:05AM": "00:05",
            " 12:05PM": "12:05",
            " 3:60PM": None,
        },
    ),
    "normalized_requirements": (
        lambda items: normalized_requirements(F.split(items, "[|]")),
        {
            "systems and ms office": "systems and microsoft office",
            "team leaders and masters.": "team leadership and bachelor",
            " b'3 years\\xe2 of\n\nhard working' ": " years of hard-working",
            "hard|working||ms": "hard working  microsoft",
            None: "",
        },
    ),
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


@pytest.mark.parametrize("name", CASES)
def test_column_expression_returns_expected_values(session, name):
    function, expected = CASES[name]
    inputs = session.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert dict(inputs.select("value", function(F.col("value"))).collect()) == expected


@pytest.mark.parametrize(
    ("instant", "day", "clock"),
    [
        (datetime(2017, 12, 19, 22, 30, tzinfo=UTC), date(2017, 12, 20), "00:30"),
        (datetime(2017, 3, 12, 0, 30, tzinfo=UTC), date(2017, 3, 12), "02:30"),
        (datetime(2014, 8, 15, 21, 0, tzinfo=UTC), date(2014, 8, 16), "00:00"),
    ],
    ids=["after midnight", "an hour that the session's zone skips", "summer time"],
)
def test_fetch_timestamps_convert_to_local_date_and_time(spark, instant, day, clock):
    local_df = spark.range(1).select(
        dates.local_date(F.lit(instant)), dates.format_local_time(F.lit(instant))
    )
    assert local_df.first() == (day, clock)


def test_sql_literal_preserves_special_characters(spark):
    values = [
        "",
        "plain words",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "نص 😀",
        "--",
        "/* x",
        "`",
    ]
    assert (
        spark.sql(f"SELECT array({', '.join(map(text.sql_literal, values))})").first()[
            0
        ]
        == values
    )


def test_most_frequent_terms_match_counter_on_small_and_large_arrays(spark):
    rng = random.Random(4)
    word_lists = [rng.choices("abcdefgh", k=size) for size in range(30)]
    word_lists.append([str(rng.randrange(50_000)) for _ in range(100_000)])
    df = spark.createDataFrame(enumerate(word_lists), "id INT, words ARRAY<STRING>")
    actual = sorted(
        df.select(
            "id", terms.most_frequent_terms("words", 5), terms.build_bigrams("words")
        ).collect()
    )
    for words, (_, top_terms, bigrams) in zip(word_lists, actual, strict=True):
        assert top_terms == [word for word, _ in Counter(words).most_common(5)]
        assert bigrams == [f"{left} {right}" for left, right in zip(words, words[1:])]
