"""Table definitions: schemas, primary keys and date columns.

A *tombstone* is a snapshot of a page with no content. Only its key, download time and status are populated;
all other columns are null.
"""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TEXT_LIST = ArrayType(TEXT)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name, schema, primary key and partitioning.

    ``key`` columns are non-null and uniquely identify a row. ``date_column`` is the reporting date; if
    ``day_folders`` is set, it is also the partition column on disk. Tables with row deletions are partitioned
    by ``cohort_column`` instead, and each of those partitions can be replaced independently.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    date_column: str | None = None
    day_folders: bool = False
    cohort_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


_LOCATION_COLUMNS = dict(region=TEXT, freg=TEXT, subregion=TEXT, fsubreg=TEXT)

# Daily advert counts per subregion, across all categories. freg and fsubreg are the URL slugs.
REGION_COUNTS = Table(
    "region_counts",
    build_schema(
        downloaddate=DATE,
        downloadtime=TEXT,
        **_LOCATION_COLUMNS,
        totalregposts=BIGINT,
        subposts=BIGINT,
    ),
    key=("downloaddate", "region", "subregion"),
    date_column="downloaddate",
    day_folders=True,
)

# Daily job advert counts per segment.
SECTOR_COUNTS = Table(
    "sector_counts",
    build_schema(
        downloaddate=DATE,
        downloadtime=TEXT,
        **_LOCATION_COLUMNS,
        sector=TEXT,
        urlregsector=TEXT,
        totalposts=BIGINT,
    ),
    key=("downloaddate", "region", "subregion", "sector"),
    date_column="downloaddate",
    day_folders=True,
)

# Classified adverts found in listings. A renewed advert has a second row with a later post date.
CLASSIFIED_INDEX = Table(
    "classified_index",
    build_schema(
        **_LOCATION_COLUMNS,
        jobsector=TEXT,
        postdate=DATE,
        uniqueadid=BIGINT,
        i_photo=INT,
        i_featured=INT,
        urllinkshort=TEXT,
    ),
    key=("uniqueadid", "postdate"),
    date_column="postdate",
    day_folders=True,
)

# One row per snapshot of a classified advert's page.
CLASSIFIED_SNAPSHOTS = Table(
    "classified_snapshots",
    build_schema(
        downloaddate=DATE,
        downloadtime=TEXT,
        uniqueadid=BIGINT,
        postdate=DATE,
        posttime=TEXT,
        pageviews=BIGINT,
        title=TEXT,
        experiencelevel=TEXT,
        educationlevel=TEXT,
        type=TEXT,
        employtype=TEXT,
        compensation=BIGINT,
        description=TEXT,
        textlanguage=TEXT,
        userhref=TEXT,
        username=TEXT,
        userjoinyear=BIGINT,
        userjoinmt=TEXT,
        emailavail=INT,
        phoneavail=INT,
        adstatus=TEXT,
    ),
    key=("downloaddate", "uniqueadid", "postdate"),
    date_column="downloaddate",
    day_folders=True,
)

# Board adverts that are still being tracked.
BOARD_INDEX = Table(
    "board_index",
    build_schema(uniqueid=BIGINT, urls=TEXT, urlpostdatetime=TEXT, postdate=DATE),
    key=("uniqueid", "postdate"),
    date_column="postdate",
    cohort_column="postdate",
)

BOARD_COUNTERS = (
    "num_applicants",
    "num_vacancies",
    "num_seen",
    "num_shortlisted",
    "num_rejected",
)

# One row per snapshot of a tracked board advert's page.
BOARD_SNAPSHOTS = Table(
    "board_snapshots",
    build_schema(
        uniqueid=BIGINT,
        postdate=DATE,
        posttime=TEXT,
        downloaddate=DATE,
        downloadtime=TEXT,
        stat=TEXT,
        jobtitle=TEXT,
        company=TEXT,
        location=TEXT,
        **dict.fromkeys(BOARD_COUNTERS, BIGINT),
        experience_needed=TEXT,
        career_level=TEXT,
        job_type=TEXT,
        salary=TEXT,
        education_level=TEXT,
        gender=TEXT,
        travel_frequency=TEXT,
        languages=TEXT_LIST,
        vacancies=TEXT,
        roles=TEXT_LIST,
        keywords=TEXT_LIST,
        requirements=TEXT_LIST,
        industries=TEXT_LIST,
    ),
    key=("uniqueid", "postdate", "downloaddate"),
    date_column="downloaddate",
    cohort_column="postdate",
)

# Snapshots of retired board adverts, retained until the monthly export.
BOARD_ARCHIVE = replace(BOARD_SNAPSHOTS, name="board_archive", cohort_column=None)

CLASSIFIED_TABLES = (
    REGION_COUNTS,
    SECTOR_COUNTS,
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
)
LIVE_BOARD_TABLES = (BOARD_INDEX, BOARD_SNAPSHOTS)
BOARD_TABLES = (*LIVE_BOARD_TABLES, BOARD_ARCHIVE)
STORED_TABLES = CLASSIFIED_TABLES + BOARD_TABLES

# Segment key columns, as named in the classified index.
INDEX_SEGMENT_COLUMNS = dict(region=TEXT, subregion=TEXT, jobsector=TEXT)

# Summary per classified advert ID: snapshot count, first post date, last-seen date, whether it was ever
# seen closed, and the segments that listed it. An ID may also have stale rows.
ADVERT_DIGEST = Table(
    "advert_digest",
    build_schema(
        uniqueadid=BIGINT,
        n_observations=BIGINT,
        first_posted=DATE,
        last_seen=DATE,
        closed=BooleanType(),
        segments=ArrayType(build_schema(**INDEX_SEGMENT_COLUMNS)),
    ),
)

# Summary per classified index segment: index row count and the latest snapshot date across its adverts.
SEGMENT_DIGEST = Table(
    "segment_digest",
    build_schema(**INDEX_SEGMENT_COLUMNS, n_adverts=BIGINT, last_seen=DATE),
)

# Segments seen in sector menus, with their slugs and URLs.
COUNTED_SEGMENTS = Table(
    "counted_segments",
    build_schema(**_LOCATION_COLUMNS, sector=TEXT, urlregsector=TEXT),
)

# Daily row counts for the classified index and the count tables.
DAY_COUNTS = Table("day_counts", build_schema(table_name=TEXT, day=DATE, n_rows=BIGINT))

DIGEST_TABLES = (ADVERT_DIGEST, SEGMENT_DIGEST, COUNTED_SEGMENTS, DAY_COUNTS)

# Number of index rows added per daily run and segment.
SEGMENT_ADDITIONS = Table(
    "segment_additions",
    build_schema(run_date=DATE, **INDEX_SEGMENT_COLUMNS, n_added=BIGINT),
    date_column="run_date",
    day_folders=True,
)

# Fetched pages and their request metadata. Rows with the same capture_id are duplicates.
CAPTURES = Table(
    "captures",
    build_schema(
        capture_id=BIGINT,
        kind=TEXT,
        url=TEXT,
        fetched_at=TimestampType(),
        http_status=INT,
        html=TEXT,
        **_LOCATION_COLUMNS,
        sector=TEXT,
        page_no=INT,
        uniqueadid=BIGINT,
        uniqueid=BIGINT,
        postdate=DATE,
    ),
)

# Advert captures rejected during streaming ingestion, with the parsed row, if any, as JSON.
REJECTED_CAPTURES = Table(
    "rejected_captures",
    build_schema(capture_id=BIGINT, kind=TEXT, reason=TEXT, row=TEXT),
    key=("capture_id",),
)

# One row per raw CSV record, including headers.
CSV_RECORDS = Table(
    "csv_records",
    build_schema(record_id=BIGINT, kind=TEXT, file_name=TEXT, record=TEXT),
    key=("record_id",),
)

# Board adverts in the legacy all-string schema. row_id is the row's position in the source file.
LEGACY_JOBS = Table(
    "legacy_jobs",
    build_schema(
        row_id=BIGINT,
        job_company_name=TEXT,
        job_company_location=TEXT,
        postdate=TEXT,
        num_applicants=TEXT,
        num_vacancies=TEXT,
        num_reviewed=TEXT,
        num_shortlist=TEXT,
        num_rejected=TEXT,
        experience_needed=TEXT,
        career_level=TEXT,
        job_type=TEXT,
        education_level=TEXT,
        gender=TEXT,
        travel_frequency=TEXT,
        languages=TEXT,
        vacancies=TEXT,
        job_roles=TEXT,
        industries=TEXT,
        requirements=TEXT,
    ),
    key=("row_id",),
)

# English translations of classified titles and descriptions.
TRANSLATIONS = Table("translations", build_schema(text=TEXT, text_en=TEXT))

# The subset of translations generated by the glossary, which must be excluded from its training data.
GLOSSARY_TRANSLATIONS = replace(TRANSLATIONS, name="glossary_translations")

# Manually curated lists: role and industry categories, part-of-speech (POS) tags, stop words and skills.
WORD_LISTS = Table(
    "word_lists",
    build_schema(entry_id=BIGINT, kind=TEXT, term=TEXT, label=TEXT),
    key=("entry_id",),
)

# POS-tagged dictionary used to train the tagger on word suffixes.
TAGGED_WORDS = Table(
    "tagged_words",
    build_schema(entry_id=BIGINT, term=TEXT, label=TEXT),
    key=("entry_id",),
)

# The POS tags in the word lists that were predicted by the tagger, which must be excluded from its training data.
PREDICTED_CLASSES = Table("predicted_classes", build_schema(term=TEXT, label=TEXT))

INPUT_SIDE_TABLES = (CSV_RECORDS, LEGACY_JOBS, TRANSLATIONS, WORD_LISTS, TAGGED_WORDS)
SIDE_TABLES = (*INPUT_SIDE_TABLES, GLOSSARY_TRANSLATIONS, PREDICTED_CLASSES)
