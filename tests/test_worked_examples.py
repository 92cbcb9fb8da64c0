"""Tests for metric queries on small inputs with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from jobpanel.queries import board, classifieds, collection, legacy, requirements
from tests.support.compare import assert_same_rows
from tests.support.tables import entries, write_tables

RUN_DATE = date(2018, 1, 1)
MONDAY = date(2017, 12, 4)
SKILLS = entries(
    *(("pos", noun, "NN") for noun in ("excel", "team")),
    *[
        ("skill", "excel", "hard"),
        ("skill", "excel", "hard"),
        ("skill", "team work", "soft"),
    ],
)


def day(offset):
    return MONDAY + timedelta(days=offset)


def make_index_row(advert_id, sector="Sales", posted=MONDAY, **values):
    return {
        "uniqueadid": advert_id,
        "postdate": posted,
        "jobsector": sector,
        "region": "R",
        "subregion": "S",
        **values,
    }


def make_classified_snapshot(advert_id, offset, status="OPEN", posted=MONDAY, **values):
    return {
        "uniqueadid": advert_id,
        "postdate": posted,
        "downloaddate": day(offset),
        "adstatus": status,
        **values,
    }


def make_board_snapshot(advert_id, offset=0, posted=MONDAY, **values):
    return {
        "uniqueid": advert_id,
        "postdate": posted,
        "downloaddate": day(offset),
        "jobtitle": "Job",
        **values,
    }


def make_sector_count(sector, download_date, total_posts):
    return {
        "region": "R",
        "subregion": "S",
        "sector": sector,
        "downloaddate": download_date,
        "totalposts": total_posts,
    }


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and compare the selected columns (all by default) with the expected tuples."""

    def assert_query_result(query, expected, columns="*", **tables):
        result_df = query(spark, write_tables(tmp_path, **tables)).select(
            *columns.split()
        )
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def test_sector_summary_counts_observations_and_tombstones_but_excludes_job_seekers(
    check,
):
    check(
        classifieds.classifieds_sector_summary,
        [("Sales", 4, 0.75, 2000.0, 0.25, 0.25, 0.25, None)],
        columns="jobsector n_obs i_photo comp bachelor_degree fulltime exp_entrylevel pageviews",
        classified_index=[
            make_index_row(1, i_photo=1),
            make_index_row(2, i_photo=0),
            make_index_row(3, "Jobs Wanted"),
            make_index_row(4, None),
        ],
        classified_snapshots=[
            make_classified_snapshot(
                1, 0, compensation=1000, educationlevel="PhD", type="Full-time"
            ),
            make_classified_snapshot(
                1, 7, compensation=3000, educationlevel="phd", type="full-time"
            ),
            make_classified_snapshot(1, 14, "CLOSED"),
            make_classified_snapshot(1, 15, posted=day(15), compensation=9),
            make_classified_snapshot(2, 0, experiencelevel="Entry level"),
            make_classified_snapshot(2, 7, employtype="Job Seeker", compensation=9),
            *(
                make_classified_snapshot(advert_id, 0, compensation=9)
                for advert_id in (3, 4)
            ),
        ],
    )


def test_survival_curve_treats_reopened_advert_as_closed(check):
    check(
        classifieds.advert_survival,
        [
            ("Sales", 7, 4, 1, 1, 0.75),
            ("Sales", 14, 2, 1, 0, 0.375),
            ("Sales", 21, 1, 1, 0, 0.0),
        ],
        classified_index=[
            *(make_index_row(advert_id) for advert_id in range(1, 6)),
            make_index_row(4, "Renewed", posted=day(10)),
        ],
        classified_snapshots=[
            *(
                make_classified_snapshot(1, 7, "CLOSED"),
                make_classified_snapshot(1, 14),
                make_classified_snapshot(2, 7),
                make_classified_snapshot(3, 14, "CLOSED"),
            ),
            *(
                make_classified_snapshot(4, 21, "CLOSED", posted=day(10)),
                make_classified_snapshot(5, -1),
            ),
        ],
    )


def test_market_tightness_uses_latest_status_and_location(check):
    check(
        classifieds.market_tightness,
        [("R", "S", 1, 2, 0.5), ("R", "Moved", 1, 0, None)],
        classified_index=[
            *(make_index_row(advert_id) for advert_id in (1, 2, 3, 5)),
            *(
                make_index_row(4, "Jobs Wanted"),
                make_index_row(5, None, posted=day(1), subregion="Moved"),
            ),
        ],
        classified_snapshots=[
            *(
                make_classified_snapshot(1, 0, "CLOSED"),
                make_classified_snapshot(1, 7),
                make_classified_snapshot(2, 0),
                make_classified_snapshot(2, 7, "NOT FOUND"),
            ),
            *(
                make_classified_snapshot(3, 0, employtype="Job Seeker"),
                make_classified_snapshot(4, 0),
                make_classified_snapshot(5, 0),
            ),
        ],
    )


def test_pageview_growth_skips_null_counts_and_can_be_negative(check):
    check(
        classifieds.pageview_growth,
        [(1, day(0), 12, None, None, None), (1, day(14), 5, day(0), -7, -0.5)],
        classified_snapshots=[
            *(
                make_classified_snapshot(1, 0, pageviews=10),
                make_classified_snapshot(1, 0, posted=day(-1), pageviews=12),
            ),
            *(
                make_classified_snapshot(1, 7),
                make_classified_snapshot(1, 14, pageviews=5),
            ),
        ],
    )


def test_tied_posters_share_a_rank(check):
    posts = [("a", 1, 0, "x"), ("a", 1, 7, "y"), ("a", 2, 0, "x")]
    posts += [("b", 2, 7, None), ("b", 3, 0, None), ("c", 4, 0, "x")]
    check(
        classifieds.poster_activity,
        [
            ("a", 3, 2, 2, 2, 0.4, 1),
            ("b", 2, 2, 0, 1, 0.4, 1),
            ("c", 1, 1, 1, 0, 0.2, 3),
        ],
        columns="userhref n_obs n_adverts n_descriptions n_sectors share rank",
        classified_index=[make_index_row(1), make_index_row(2, "Cooks")],
        classified_snapshots=[
            make_classified_snapshot(
                advert_id, offset, userhref=poster, description=description
            )
            for poster, advert_id, offset, description in posts
        ],
    )


def test_revisit_coverage_excludes_post_closure_and_late_visits(check):
    check(
        collection.revisit_coverage,
        [
            (day(0), 2, 2, 1.0),
            (day(7), 2, 1, 0.5),
            (day(14), 1, 0, 0.0),
            (day(21), 1, 0, 0.0),
        ],
        classified_index=[
            make_index_row(1),
            make_index_row(2),
            make_index_row(2, posted=day(7)),
        ],
        classified_snapshots=[
            make_classified_snapshot(1, 0),
            make_classified_snapshot(1, 7, "CLOSED"),
            make_classified_snapshot(1, 14),
            make_classified_snapshot(2, 0),
            make_classified_snapshot(2, 8),
        ],
    )


def test_revisits_at_93_and_98_day_boundaries(check):
    def days_ago(days):
        return RUN_DATE - timedelta(days=days)

    ages = {1: 98, 2: 98, 3: 105, 4: 7, 5: 7, 6: 0, 7: 0, 8: -7, 9: 6}
    check(
        collection.classified_revisits,
        [(1, 98), (5, 7), (7, 0)],
        columns="uniqueadid age_days",
        classified_index=[
            make_index_row(advert_id, posted=days_ago(age))
            for advert_id, age in ages.items()
        ],
        classified_snapshots=[
            *(
                make_classified_snapshot(2, 0, posted=days_ago(98)),
                make_classified_snapshot(4, 0, posted=days_ago(93)),
                make_classified_snapshot(5, 0, posted=days_ago(92)),
            ),
            *(
                make_classified_snapshot(6, 0, "CLOSED"),
                make_classified_snapshot(6, 7),
                make_classified_snapshot(7, 0, "NOT FOUND"),
            ),
        ],
    )


def test_segment_trends_require_three_days_and_allow_negative_forecasts(check):
    series = {
        "falling": {-4: 9, -2: 5, -1: 3},
        "flat": {-3: 4, -2: 4, -1: 4},
        "short": {-3: 1, -2: None, -1: 2},
    }
    check(
        classifieds.segment_trends,
        [("falling", 3, 1.0, -2.0, -13.0), ("flat", 3, 4.0, 0.0, 4.0)],
        columns="sector n_days level slope forecast",
        sector_counts=[
            make_sector_count(sector, RUN_DATE + timedelta(days=offset), posts)
            for sector, points in series.items()
            for offset, posts in points.items()
        ],
    )


def test_index_coverage_uses_latest_non_null_count(check):
    check(
        collection.index_coverage,
        [("Sales", day(1), 4, 2, 0.5), ("Cooks", day(0), 0, 0, None)],
        columns="sector counted_on site_posts indexed_posts coverage",
        sector_counts=[
            *(
                make_sector_count("Sales", day(offset), posts)
                for offset, posts in enumerate([9, 4, None])
            ),
            make_sector_count("Cooks", day(0), 0),
        ],
        classified_index=[
            make_index_row(advert_id, posted=day(offset))
            for advert_id, offset in enumerate([-90, -89, 1, 2])
        ],
    )


def test_sector_skill_demand_uses_latest_translated_description(check):
    translation_pairs = [
        ("old", "excel"),
        ("new", "Team-work!"),
        ("new", "excel"),
        ("other", "excellent team"),
    ]
    descriptions = [
        (1, 0, "old"),
        (1, 7, "new"),
        (1, 14, None),
        (2, 0, "other"),
        (3, 0, "untranslated"),
    ]
    check(
        classifieds.description_skill_demand,
        [("Sales", "team work", 1, 2, 0.5)],
        classified_index=[make_index_row(advert_id) for advert_id in (1, 2, 3)],
        classified_snapshots=[
            make_classified_snapshot(advert_id, offset, description=description)
            for advert_id, offset, description in descriptions
        ],
        translations=[
            {"text": text, "text_en": text_en} for text, text_en in translation_pairs
        ],
        word_lists=SKILLS,
    )


def test_applicant_curve_interpolates_median_and_measures_gains_over_exactly_one_week(
    check,
):
    visits = [
        (1, 0, 99),
        (1, 7, 10),
        (2, 0, 2),
        (2, 8, 30),
        (3, 6, 4),
        (4, 1, 9),
        (4, -1, 5),
        (5, 0, None),
    ]
    check(
        board.applicant_curve,
        [("NA", 0, 4, 4.0, 3.0, 0, None), ("NA", 1, 2, 20.0, 20.0, 1, 9.0)],
        board_snapshots=[
            make_board_snapshot(advert_id, offset, num_applicants=n)
            for advert_id, offset, n in visits
        ],
        board_archive=[make_board_snapshot(1, 0, num_applicants=1)],
    )


def test_application_funnel_sums_only_latest_snapshots_with_content(check):
    def make_funnel_fields(*counts):
        count_columns = (
            "num_vacancies",
            "num_applicants",
            "num_seen",
            "num_shortlisted",
            "num_rejected",
        )
        return {"company": "Acme", **dict(zip(count_columns, counts))}

    check(
        board.application_funnel,
        [("Acme", 2, 4, 20, 0, 0, 3, 5.0, 0.0, None)],
        board_snapshots=[
            *(
                make_board_snapshot(1, 0, **make_funnel_fields(9, 9, 9, 9, 9)),
                make_board_snapshot(1, 7, **make_funnel_fields(9, 9, 9, 9, 9)),
            ),
            *(
                make_board_snapshot(1, 14, jobtitle=None),
                make_board_snapshot(2, **make_funnel_fields(3, 8, 0, 0, 1)),
                make_board_snapshot(3, **make_funnel_fields(9, 9)),
            ),
        ],
        board_archive=[make_board_snapshot(1, 7, **make_funnel_fields(1, 12, 0, 0, 2))],
    )


def test_occupation_trends_include_empty_weeks(check):
    check(
        board.occupation_trends,
        [
            *[
                ("A", day(0), 2, 3, 1.0, None),
                ("A", day(7), 0, 0, None, -2),
                ("A", day(14), 0, 0, 0.0, 0),
            ],
            *[
                ("B", day(0), 0, 0, 0.0, None),
                ("B", day(7), 0, 0, None, 0),
                ("B", day(14), 1, 0, 1.0, 1),
            ],
        ],
        board_snapshots=[
            *(
                make_board_snapshot(1, roles=["A"], num_vacancies=3),
                make_board_snapshot(2, posted=day(6), roles=["A", "B"]),
            ),
            *(
                make_board_snapshot(3, posted=day(14), roles=["B"]),
                make_board_snapshot(4, posted=day(70)),
            ),
        ],
    )


def test_skill_demand_counts_advert_once_per_distinct_role(check):
    check(
        requirements.skill_demand_by_role,
        [
            ("A", "excel", 1, 2, 0.5),
            ("A", "team work", 1, 2, 0.5),
            ("B", "excel", 1, 1, 1.0),
        ],
        board_snapshots=[
            make_board_snapshot(
                1, roles=["A", "A", "B", "C"], requirements=["excel", "excel"]
            ),
            make_board_snapshot(2, 0, roles=["A"], requirements=["excel"]),
            make_board_snapshot(2, 7, roles=["A"], requirements=["team work"]),
        ],
        word_lists=SKILLS,
    )


def test_occupation_guide_has_per_location_and_rollup_rows(check):
    cairo = {"roles": ["A"], "location": "Cairo"}
    check(
        board.occupation_guide,
        [
            ("Cairo", 3, 1 / 3, 5.0, 2, 1750.25, ["team work", "excel"]),
            ("Other", 1, 0.0, None, 0, None, []),
            ("All", 4, 0.25, 8.5, 2, 1750.25, ["team work", "excel"]),
        ],
        columns="place n_adverts entry_share applicants_per_vacancy n_with_pay median_pay top_skills",
        board_snapshots=[
            make_board_snapshot(
                1,
                **cairo,
                salary="1000 EGP a month",
                num_applicants=10,
                num_vacancies=2,
                career_level="Student",
            ),
            make_board_snapshot(
                2,
                **cairo,
                salary="2000 to 3001 EGP",
                num_applicants=99,
                requirements=["team work", "excel"],
            ),
            make_board_snapshot(
                3, **cairo, salary="about 500 EGP", requirements=["team work"]
            ),
            make_board_snapshot(
                4,
                roles=["A"],
                salary="1234567890 EGP",
                num_applicants=7,
                num_vacancies=0,
            ),
        ],
        word_lists=SKILLS,
    )


def test_role_keywords_count_role_once_per_position_and_preserve_rank_gaps(check):
    check(
        legacy.role_keywords,
        [
            *[("A", "word", "excel", 3, 1), ("A", "word", "team", 2, 3)],
            *[("A", "pair", "good team", 2, 1), ("A", "pair", "team excel", 2, 2)],
        ],
        legacy_jobs=[
            {
                "row_id": 1,
                "job_roles": "['A', 'A', 'B']",
                "requirements": "['good team', 'excel']",
            },
            {"row_id": 2, "job_roles": "['A']", "requirements": "['excel']"},
        ],
        word_lists=SKILLS,
    )


def test_value_counts_break_ties_by_value_and_skip_nulls(check):
    check(
        legacy.legacy_value_counts,
        [
            ("newlocation", "Other", 3, 1),
            ("jobrole0", "A", 1, 1),
            ("jobrole0", "B", 1, 2),
            ("jobrole1", "A", 1, 1),
        ],
        legacy_jobs=[
            {"row_id": n, "job_roles": roles}
            for n, roles in enumerate(["['B', 'A']", "['A']", "NA"])
        ],
    )


def test_pay_quantiles_return_exact_input_values_beyond_double_precision(check):
    large_pay = 2**53 + 1
    check(
        classifieds.approx_pay_quantiles,
        [("Sales", 4, 5, large_pay, large_pay + 2)],
        classified_index=[make_index_row(1)],
        classified_snapshots=[
            make_classified_snapshot(1, offset, compensation=pay)
            for offset, pay in enumerate([large_pay, 5, large_pay + 2, large_pay, None])
        ],
    )
