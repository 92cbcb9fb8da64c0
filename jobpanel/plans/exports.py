"""CSV exports of the classifieds, split by subregion so that a failure affects only part of the output."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import estimate_size_bytes, get_shuffle_partitions
from jobpanel.functions.page_values import advert_url
from jobpanel.operators.classifieds import with_listing_columns
from jobpanel.operators.profiles import union_reports
from jobpanel.operators.skew import SaltCounts, salts_for_hot_keys, with_salt
from jobpanel.schemas import (
    BIGINT,
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
    DATE,
    TEXT,
    build_schema,
)
from jobpanel.sites import SEEKER_SECTOR
from jobpanel.sources.csv_files import read_csv, write_csv, write_csv_task_by_task
from jobpanel.sources.folders import Folder
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store

URL_SCHEMA = build_schema(
    fsubreg=TEXT, sector=TEXT, region=TEXT, subregion=TEXT, jobpageurl=TEXT
)

DETAIL_SCHEMA = build_schema(
    downloaddate=DATE,
    id=BIGINT,
    url=TEXT,
    postdate=DATE,
    sector=TEXT,
    region=TEXT,
    subregion=TEXT,
    jobcontent=TEXT,
    num_views=BIGINT,
    explevel=TEXT,
    emptype=TEXT,
    educlevel=TEXT,
    employertype=TEXT,
    compensation=BIGINT,
)

# Subregion directories are hashed into this many parent directories, which Spark lists in parallel.
_NUM_BUCKETS = 40

# Any share of the observations may have no subregion, so they are hashed into this many parts to avoid skew.
_NULL_SUBREGION_PARTS = 4096
_CUTS, _ATTEMPT = "_cuts.json", "attempt-"

# Target bytes of stored input per output file. The data grows about tenfold as CSV, and a file with multiline
# values is not splittable, so it is always read by a single task.
_STORED_BYTES_PER_FILE = 8 << 20

# Maps stored column names to the export's column names.
_DETAIL_COLUMN_ALIASES = {
    "uniqueadid": "id",
    "jobsector": "sector",
    "description": "jobcontent",
    "pageviews": "num_views",
    "experiencelevel": "explevel",
    "employtype": "emptype",
    "educationlevel": "educlevel",
    "type": "employertype",
}


def _folder_name(slug: Column) -> Column:
    """Return a filesystem-safe directory name: the slug itself if safe, otherwise sanitized with a hash suffix."""
    slug = F.coalesce(slug, F.lit(""))
    sanitized = F.left(F.regexp_replace(slug, "[^a-z0-9-]", ""), F.lit(60))
    return F.when(slug.rlike(r"\A[a-z][a-z0-9-]{0,99}\z"), slug).otherwise(
        F.concat_ws("~", sanitized, F.md5(slug))
    )


def _in_folders(slugs: Sequence[str | None]) -> Column:
    return F.col("folder").isin([_folder_name(F.lit(slug)) for slug in slugs])


def export_urls(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    subregions: list[str] | None = None,
) -> None:
    """Export all vacancy URLs as CSV, partitioned by subregion slug.

    If ``subregions`` is given, only those partitions are replaced; an empty string selects rows without a slug. Rows
    are range-partitioned by (subregion, advert), so a large subregion is spread across many tasks.
    """
    vacancies = (
        Store(spark, store_dir)
        .read(CLASSIFIED_INDEX)
        .filter(~F.col("jobsector").eqNullSafe(SEEKER_SECTOR))
    )
    urls = vacancies.withColumns(
        {
            "sector": F.col("jobsector"),
            "jobpageurl": advert_url("urllinkshort"),
            "folder": _folder_name(F.col("fsubreg")),
        }
    )
    if subregions is not None:
        urls = urls.filter(_in_folders(subregions))
    bucketed = urls.withColumn("shelf", F.pmod(F.hash("folder"), F.lit(_NUM_BUCKETS)))
    partitioned = bucketed.repartitionByRange(
        get_shuffle_partitions(spark), "shelf", "folder", "uniqueadid"
    )
    with VersionedOutput(spark, f"{output_dir}/vacancy_urls").new_edition(
        {"subregions": subregions}
    ) as version_dir:
        write_csv(
            partitioned.select(*URL_SCHEMA.names, "shelf", "folder"),
            f"{version_dir}/csv",
            ["shelf", "folder"],
        )


def read_exported_urls(
    spark: SparkSession, output_dir: str, subregions: list[str] | None = None
) -> DataFrame:
    """Read the latest exported URLs of each subregion. If ``subregions`` is given, other partitions are pruned."""
    output = VersionedOutput(spark, f"{output_dir}/vacancy_urls")
    schema = build_schema(**dict.fromkeys([*URL_SCHEMA.names, "folder"], TEXT))
    version_dfs, replaced_slugs = [], []
    for version_dir in output.editions():
        version_dfs.append(
            read_csv(spark, f"{version_dir}/csv", schema).filter(
                ~_in_folders(replaced_slugs)
            )
        )
        version_slugs = output.note(version_dir)["subregions"]
        if version_slugs is None:
            break
        replaced_slugs += version_slugs
    if not version_dfs:
        raise FileNotFoundError(f"No URLs were exported to {output_dir}.")
    urls = union_reports(version_dfs)
    return (
        urls if subregions is None else urls.filter(_in_folders(subregions))
    ).select(*URL_SCHEMA.names)


def advert_details(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per observation in the export schema."""
    enriched = with_listing_columns(
        snapshots, index, ["region", "subregion", "jobsector", "urllinkshort"]
    )
    renamed = enriched.withColumn("url", advert_url("urllinkshort")).withColumnsRenamed(
        _DETAIL_COLUMN_ALIASES
    )
    return renamed.select(*DETAIL_SCHEMA.names)


def _with_subregion_key(df: DataFrame, advert_id: str) -> DataFrame:
    """Add a non-null subregion key that is stable across a CSV round trip."""
    subregion_key = F.concat_ws(
        "/", *(F.coalesce(name, F.lit("")) for name in ("region", "subregion"))
    )
    fallback_key = F.pmod(F.hash(advert_id), F.lit(_NULL_SUBREGION_PARTS)).cast(
        "string"
    )
    return df.withColumn(
        "place", F.when(subregion_key == "/", fallback_key).otherwise(subregion_key)
    )


def _get_subregion_salts(
    export_dir: Folder, index: DataFrame, n_files: int
) -> SaltCounts:
    """Return the salt counts of skewed subregions, persisting them because a resumed run must use the same salts."""
    if _CUTS not in export_dir:
        keyed_index = _with_subregion_key(index, "uniqueadid")
        export_dir.create_record(
            _CUTS, *salts_for_hot_keys(keyed_index, ["place"], min_partitions=n_files)
        )
    return {
        int(key_hash): n_salts
        for key_hash, n_salts in export_dir.read_record(_CUTS).items()
    }


def _with_output_part(details: DataFrame, salt_counts: SaltCounts) -> DataFrame:
    """Add ``part``, the unit that is written atomically: a subregion, or one salt bucket of a skewed subregion."""
    salted = with_salt(
        _with_subregion_key(details, "id"), ["place"], ["id"], salt_counts
    )
    return salted.select(*details.columns, F.xxhash64("place", "_salt").alias("part"))


def _attempt_dirs(export_dir: Folder) -> list[str]:
    """List the output directories of an export's initial run and any resumed runs."""
    return [
        f"{export_dir.path}/{name}"
        for name in export_dir.names()
        if name.startswith(_ATTEMPT)
    ]


def export_advert_details(
    spark: SparkSession, store_dir: str, output_dir: str, resume: bool = False
) -> None:
    """Export all observations as 14-column CSV files, keeping each subregion's rows together.

    Observations are read once and written once. Each file is committed when its task finishes, so an interruption
    loses only in-flight tasks. A subregion too large for one task is salted into parts that are committed the same
    way. The number of tasks and files scales with the input, while their size stays the same.

    A fresh run replaces the previous export on completion. With ``resume``, the missing subregions are added to the
    most recently started export.
    """
    with VersionedOutput(spark, f"{output_dir}/advert_details").resumable_edition(
        resume
    ) as version_dir:
        store = Store(spark, store_dir)
        export_dir = Folder(spark, version_dir)
        snapshots, index, attempt_dirs = (
            store.read(CLASSIFIED_SNAPSHOTS),
            store.read(CLASSIFIED_INDEX),
            _attempt_dirs(export_dir),
        )
        n_files = ceil(
            (estimate_size_bytes(snapshots) + estimate_size_bytes(index))
            / _STORED_BYTES_PER_FILE
        )
        # Without an explicit partition count, Spark may coalesce shuffle partitions down to one per core.
        is_large = n_files > min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        salt_counts = _get_subregion_salts(export_dir, index, n_files)
        if is_large:
            snapshots, index = (
                df.repartition(n_files, *CLASSIFIED_INDEX.key)
                for df in (snapshots, index)
            )
        pending = _with_output_part(advert_details(snapshots, index), salt_counts)
        if attempt_dirs:
            written_parts = (
                _with_output_part(
                    read_csv(spark, attempt_dirs, DETAIL_SCHEMA), salt_counts
                )
                .select("part")
                .distinct()
            )
            pending = pending.join(F.broadcast(written_parts), "part", "left_anti")
        partitioned = (
            pending.repartition(n_files, "part")
            if is_large
            else pending.repartition("part")
        )
        write_csv_task_by_task(
            partitioned.select(*DETAIL_SCHEMA.names),
            f"{version_dir}/{_ATTEMPT}{len(attempt_dirs) + 1}",
        )


def read_advert_details(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest completed export of advert details."""
    export_dir = Folder(
        spark, VersionedOutput(spark, f"{output_dir}/advert_details").latest()
    )
    return read_csv(spark, _attempt_dirs(export_dir), DETAIL_SCHEMA)
