"""Feature tables as published, fixed vocabularies, and word lists that are too long to copy."""

import csv
from datetime import date

import pytest

from jobpanel.functions.requirements import LEGACY_SYNONYMS
from jobpanel.operators.board_features import with_experience, with_flags
from jobpanel.operators.categories import Vocabulary
from jobpanel.operators.feature_table import with_attribute_features
from jobpanel.operators.keywords import with_clean_requirements, with_skill_scores
from jobpanel.operators.word_lists import WordLists
from jobpanel.plans import analyses
from jobpanel.plans.retirement import run_rollover
from jobpanel.schemas import BOARD_SNAPSHOTS, WORD_LISTS
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, write_tables

DAY = date(2018, 1, 1)


@pytest.fixture
def three_adverts(tmp_path):
    """Write two adverts with role names that differ only in case, plus a tombstone."""
    adverts = [
        {"jobtitle": "a", "roles": ["Sales", "Other"]},
        {"jobtitle": "b", "roles": ["sales", "Sales"]},
        {},
    ]
    rows = [
        {"uniqueid": advert_id, "postdate": DAY, "downloaddate": DAY, **row}
        for advert_id, row in enumerate(adverts)
    ]
    return write_tables(tmp_path / "data", board_snapshots=rows)


def read_csv_rows(folder):
    return [
        row
        for path in folder.rglob("csv/part-*")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_feature_table_has_date_suffix_and_one_column_per_top_category(
    spark, three_adverts, tmp_path
):
    analyses.publish_board_features(spark, DAY, three_adverts, str(tmp_path))
    rows = read_csv_rows(tmp_path / "board_features_01012018")
    assert list(rows[0])[-3:] == ["hard_skills", "role0_sales", "role1_sales"]
    flags = sorted(
        (row["uniqueid"], row["role0_sales"], row["role1_sales"]) for row in rows
    )
    assert flags == [("0", "1", "0"), ("1", "1", "1"), ("2", "", "")]


def test_daily_summary_publishes_counts_and_means(spark, three_adverts, tmp_path):
    analyses.publish_board_summary(spark, three_adverts, str(tmp_path))
    group_key = {"downloaddate": "2018-01-01", "variable": "role:Sales"}
    assert group_key | {"non_null": "2"} in read_csv_rows(tmp_path / "board_counts")
    assert group_key | {"mean": "1.0", "std": "0.0"} in read_csv_rows(
        tmp_path / "board_means"
    )


def test_fixed_vocabulary_determines_columns_and_order(spark, three_adverts, tmp_path):
    flags = analyses.publish_category_dummies(
        spark, three_adverts, str(tmp_path), Vocabulary(role=["Unseen", "Other"])
    )
    actual = sorted(flags.select("uniqueid", "role_flags", "industry_flags").collect())
    assert actual == [(0, [0, 1], []), (1, [0, 0], []), (2, None, None)]
    vocabulary = VersionedOutput(spark, f"{tmp_path}/category_vocabulary").read_table()
    assert sorted(vocabulary.collect()) == [
        ("role", "Other", "role1_other"),
        ("role", "Unseen", "role0_unseen"),
    ]
    wide_rows = read_csv_rows(tmp_path / "category_dummies")
    assert list(wide_rows[0])[4:] == ["role0_unseen", "role1_other"]
    assert sorted(list(row.values())[4:] for row in wide_rows) == [
        ["", ""],
        ["0", "0"],
        ["0", "1"],
    ]


@pytest.mark.parametrize(
    "copy_limit", [3, 10_000], ids=["too long to copy", "many mappings"]
)
def test_large_word_lists_produce_same_features(spark, awkward_dir, copy_limit):
    store = Store(spark, awkward_dir)

    def build_features(word_lists):
        return with_skill_scores(
            with_attribute_features(analyses.read_board_rows(store), word_lists),
            word_lists,
        )

    entries = store.read(WORD_LISTS)
    unused = spark.range(1000, 2000).selectExpr(
        "id", "'role'", "concat('unused ', id)", "'None'"
    )
    assert_same_rows(
        build_features(WordLists(entries.union(unused), copy_limit)),
        build_features(WordLists(entries)),
    )


def test_archive_rollover_preserves_feature_history(spark, sample_dir, tmp_path):
    store_dir = Store(spark, sample_dir).clone(f"{tmp_path}/store").root
    output_dir = f"{tmp_path}/out"
    before = analyses.publish_board_features(
        spark, DAY, store_dir, output_dir, archives_dir=output_dir
    )
    run_rollover(spark, DAY, store_dir, output_dir)
    after = analyses.publish_board_features(
        spark, DAY, store_dir, output_dir, archives_dir=output_dir
    )
    columns = [
        "uniqueid",
        "postdate",
        "downloaddate",
        "num_applicants",
        "fulltime",
        "experience_min",
        "newlocation",
    ]
    assert_same_rows(after.select(*columns), before.select(*columns))
    assert {row.source for row in after.collect()} == {"live", "file"}


def test_legacy_feature_rules_can_be_enabled(spark):
    fields = {
        "experience_needed": "5 to 10 years",
        "vacancies": "12 open positions",
        "requirements": [],
    }
    rows = [
        {"jobtitle": "a", **fields},
        {"jobtitle": "b", "requirements": ["systems and ms office", "a > b"]},
    ]
    adverts = with_flags(
        with_experience(create_df(spark, BOARD_SNAPSHOTS, rows), legacy=True),
        legacy=True,
    )
    first, second = (
        with_clean_requirements(adverts, LEGACY_SYNONYMS).orderBy("jobtitle").collect()
    )
    assert (
        first.experience_min,
        first.experience_max,
        first.open_positions,
        first.requirements_num,
    ) == (0, 30, 1, 1)
    assert (second.requirements_num, second.clean_requirements) == (
        3,
        "systmicrosoftand ms office a > b",
    )
