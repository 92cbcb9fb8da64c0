"""Poster activity and repost detection, used to assess how representative the classified adverts are."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.execution import materialize, get_shuffle_partitions
from jobpanel.functions.text import digest
from jobpanel.operators.classifieds import sector_vacancies, with_listing_columns
from jobpanel.operators.graphs import connected_components
from jobpanel.operators.skew import salted_lookup_join


def poster_activity(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Count each poster's observations and distinct adverts, descriptions and sectors, with advert share and rank."""
    observations = snapshots.filter("userhref IS NOT NULL").select(
        "uniqueadid", "postdate", "userhref", digest("description").alias("body")
    )
    # Pre-aggregate each advert's weekly observations on the join's partitioning before the distinct counts.
    versions = (
        with_listing_columns(observations, index, ["jobsector"])
        .groupBy("uniqueadid", "postdate", "userhref", "body", "jobsector")
        .count()
    )
    posters = materialize(
        versions.groupBy("userhref").agg(
            F.sum("count").alias("n_obs"),
            F.count_distinct("uniqueadid").alias("n_adverts"),
            F.count_distinct("body").alias("n_descriptions"),
            F.count_distinct("jobsector").alias("n_sectors"),
            F.min("postdate").alias("first_post"),
            F.max("postdate").alias("last_post"),
        )
    )
    # Share and rank depend only on the advert count. k distinct counts sum to at least k * k / 2 adverts,
    # so even a trillion adverts yield under 1.5 million rows to sort in a single task and broadcast.
    rank_window = Window.orderBy(F.desc("n_adverts"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_lookup = (
        posters.groupBy("n_adverts")
        .count()
        .select(
            "n_adverts",
            (
                F.col("n_adverts")
                / F.sum(F.expr("n_adverts * count")).over(total_window)
            ).alias("share"),
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias("rank"),
        )
    )
    return posters.join(F.broadcast(rank_lookup), "n_adverts").select(
        *posters.columns, "share", "rank"
    )


def description_counts(snapshots: DataFrame) -> DataFrame:
    """Count observations, adverts and posters per description to identify boilerplate and mass postings."""
    counts = (
        snapshots.filter("description IS NOT NULL")
        .groupBy("description", "uniqueadid", "userhref")
        .count()
    )
    return counts.groupBy("description").agg(
        F.sum("count").alias("n_obs"),
        F.count_distinct("uniqueadid").alias("n_adverts"),
        F.count_distinct("userhref").alias("n_posters"),
    )


def repost_edges(snapshots: DataFrame) -> DataFrame:
    """Build (left, right) edges connecting adverts with the same poster and the same title or description.

    There is at most one edge per advert and text, rather than one per pair. Adverts sharing a text are salted into
    buckets and linked to their bucket's leader (its minimum id), and the few leaders to the overall minimum. This
    avoids skew: even a text used by a third of all adverts is spread across all tasks.
    """
    texts = snapshots.filter("userhref IS NOT NULL").selectExpr(
        "uniqueadid",
        "userhref",
        "posexplode(array(title, description)) AS (field, text)",
    )
    match_key = digest(
        F.concat_ws(":", F.length("userhref"), "userhref", "field", "text")
    )
    advert_keys = (
        texts.filter("text != ''")
        .select(match_key.alias("link"), "uniqueadid")
        .distinct()
    )
    salt = F.pmod(
        F.hash("uniqueadid"), F.lit(get_shuffle_partitions(snapshots.sparkSession))
    )
    members = advert_keys.withColumn(
        "leader", F.min("uniqueadid").over(Window.partitionBy("link", salt))
    )
    leaders = members.filter("uniqueadid = leader").withColumn(
        "leader", F.min("leader").over(Window.partitionBy("link"))
    )
    return (
        members.union(leaders)
        .filter("uniqueadid != leader")
        .selectExpr("uniqueadid AS left", "leader AS right")
    )


def repost_groups(snapshots: DataFrame) -> DataFrame:
    """Return each advert with the minimum id and size of its connected component in the repost graph."""
    members = connected_components(repost_edges(snapshots)).withColumnRenamed(
        "node", "uniqueadid"
    )
    group_stats = members.groupBy("component").agg(
        F.min("uniqueadid").alias("least"), F.count("*").alias("size")
    )
    members_with_stats = salted_lookup_join(
        members, group_stats, ["component"], spread_by=["uniqueadid"]
    )
    adverts = (
        snapshots.select("uniqueadid")
        .distinct()
        .join(members_with_stats, "uniqueadid", "left")
    )
    return adverts.selectExpr(
        "uniqueadid",
        "coalesce(least, uniqueadid) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def distinct_vacancies(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Count vacancy adverts per sector before and after deduplicating reposts, and compute the repost share."""
    adverts = (
        sector_vacancies(snapshots.filter("adstatus = 'OPEN'"), index)
        .select("jobsector", "uniqueadid")
        .distinct()
    )
    return (
        adverts.join(repost_groups(snapshots), "uniqueadid")
        .groupBy("jobsector")
        .agg(
            F.count("*").alias("n_adverts"),
            F.count_distinct("group_id").alias("n_vacancies"),
        )
        .withColumn("repost_share", F.expr("1 - n_vacancies / n_adverts"))
    )
