"""Views of job board history across the live table, the archive and the exported files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.operators.ranking import first_per_key, last_per_key
from jobpanel.schemas import BOARD_INDEX, BOARD_SNAPSHOTS

HISTORY_KEY = ("source", *BOARD_SNAPSHOTS.key)


def combine_history(**sources: DataFrame) -> DataFrame:
    """Union ``sources``, tagging each row with its source name. Duplicates are kept; missing columns are null."""
    tagged_dfs = (
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def deduplicate_observations(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Deduplicate observations by key, preferring the archived row when a key is in both tables.

    The result is partitioned by advert, so downstream per-advert operations need no shuffle.
    """
    by_advert = combine_history(live=live, archive=archive).repartition(
        *BOARD_INDEX.key
    )
    return first_per_key(by_advert, BOARD_SNAPSHOTS.key, [F.col("source") == "live"])


def latest_adverts(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the latest observation with content for each advert. Adverts with only tombstones are excluded."""
    with_content = deduplicate_observations(live, archive).filter(
        "jobtitle IS NOT NULL"
    )
    return last_per_key(with_content, BOARD_INDEX.key, ["downloaddate"])
