"""Generate small random tables of edge-case rows. All values, corrupt records and malformed pages are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from jobpanel import schemas
from tests.support import pages
from tests.support.tables import entries

RUN_DATE = date(2018, 1, 1)
LOCAL_MIDNIGHT = datetime(2017, 12, 31, 22, tzinfo=UTC)

TEXTS = [
    *(None, "", " ", "NA", "a,b", ' say "hi" ', '""', "back\\slash\\"),
    *("two\r\nlines\n", "\r", "نص", "😀", "#1", "a/b=c%"),
]
COUNTS = [None, 0, 0, 1, 2, 3, 7, 40, 41, 9_999_999_999]
NUMBER_TEXTS = [
    None,
    "",
    "NA",
    "0",
    "12",
    "1,024",
    "007",
    "-3",
    "+4",
    "1.5",
    "many",
    "٣",
    "9" * 20,
    "5",
    "31",
    "2",
]
POST_AGES = [-7, 0, 1, 7, 14, 30, 49, 56, 57, 58, 91, 92, 93, 98, 105]

REQUIREMENTS = [
    None,
    "",
    " b'ms office and systems, ms ms' ",
    'b"team leaders; leadership (msé, éms, 𐐨ms)"',
    "bs/ba or masters from a university.\n",
    "good\xa0 looking, hard",
    "working with attention to detail \\xe2\\x80 \\xzz m\\s",
    "٣ to 10 years of problem solving\x1f",
    "team team communication time management microsoft office",
    "Team player's excel-sheets [😀😀😀] 😀😀😀😀 ${home} it's",
    " ".join(
        f"word{letter} word{letter}" for letter in "abcdefghijklmnopqrstuvwxyzABCDEF"
    )
    + " excel",
]
LABELS = [
    *(None, "", " [''] ", "Coding", " 'Coding']", "coding"),
    *("Hotels", "Loop", "Software", "Engineering", "It's `x`.y"),
]

POOLS = {
    "region": [None, "", "North", "North", "North", "South + Oases"],
    "subregion": [None, "", "Old Town", "Old Town", "Été, East", "ｚ", "😀"],
    "fsubreg": [
        None,
        "",
        "old-town",
        "Old-Town",
        "007",
        "été,-east",
        "__HIVE_DEFAULT_PARTITION__",
        "ق" * 200,
    ],
    "sector": [None, "", "Jobs Wanted", "Couriers", "Couriers", "jobs wanted"],
    "adstatus": [
        None,
        "OPEN",
        "OPEN",
        "OPEN",
        "OPEN",
        "OPEN",
        "OPEN",
        "OPEN",
        "CLOSED",
        "closed",
        "NOT FOUND",
    ],
    "title": [*TEXTS, *(f"title {number}" for number in range(200))],
    "description": [
        *TEXTS,
        "فريق عمل",
        "فريق عمل",
        "عمل>فريق, جديد",
        *(f"title {number}" for number in range(40)),
    ],
    "userhref": [
        None,
        "",
        "/u/1",
        "/u/1",
        "/u/1",
        *(f"/u/{number}" for number in range(2, 9)),
    ],
    "experiencelevel": [
        None,
        "Management",
        "Entry level",
        "entry level",
        "Executive/Director",
    ],
    "educationlevel": [None, "PhD", "Bachelors Degree", "phd", ""],
    "type": [None, "Full-time", "Part-time", "Full-time "],
    "employtype": [None, "Employer", "Employer", "Job Seeker"],
    "jobtitle": [None, "", "Clerk", "Cook", "Clerk"],
    "company": [
        None,
        "",
        "NA",
        "Confidential Company",
        "b'A Confidential Company'",
        'b"Bob\'s"',
        "b'",
        "b'x\"",
    ],
    "location": [
        None,
        "",
        "NA",
        "'Giza, Cairo'",
        "Port Said, Egypt",
        "cairo",
        "b'Alexandria'",
        "Cairo",
        "''",
    ],
    "experience_needed": [
        *(
            None,
            "NA",
            "1 year",
            "3 years or so",
            " 3 years",
            "5 to 10 years",
            "More than 12 years",
            "٣ years",
        ),
        *(
            "Less than 2 years",
            "More than 1 to 2 years",
            "Less than 1 to 2 years",
            "1234567890 years",
            "02 years",
        ),
    ],
    "career_level": [None, "NA", "Manager", "Student", "Experienced (Non-Manager)", ""],
    "job_type": [None, "Full Time, Contract", "Part Time", "full time"],
    "education_level": [None, "", "NA", "Some Schooling at least", "Degree"],
    "gender": [None, "NA", "Females Only", "Males Only"],
    "travel_frequency": [None, "", "NA", "Often"],
    "vacancies": [
        None,
        "1 open position",
        "12 open positions",
        "Several",
        "0 open positions",
    ],
}
POOLS |= {
    "jobsector": POOLS["sector"],
    "stat": POOLS["adstatus"],
    "job_company_name": POOLS["company"],
    "job_company_location": POOLS["location"],
}
LISTS = {
    "requirements": REQUIREMENTS,
    "languages": [None, "", "NA", " English", "Arabic>French", "Eng", "lish"],
}

BOARD_STAMPS = [
    *(
        None,
        "just now",
        "Monday, February 30, 2017 at 3:15PM",
        "Monday, December 18, 2017 at15:15PM",
    ),
    *(
        "Sunday, November 5, 2017 at 12:05AM",
        "Monday, January 8, 2018 at 12:30PM",
        "Tuesday, January 9, 2018 at9:00AM",
    ),
]
CLASSIFIED_STAMPS = [
    *(
        None,
        "",
        "Added at 9:05, 31 November 2017, Ad ID: 1",
        "Added at 25:00, 3 December 2017, Ad ID: 1",
    ),
    *(
        "Added at 9:05, 2 December 2017, Ad ID: 1",
        "at 23:59, 25 December 2017, Ad ID: 2",
    ),
]
CARD_DATES = [
    None,
    "",
    "Today 09:00",
    "Yesterday",
    "5 Sep",
    "25\xa0\n Dec",
    "20 Jan",
    "29 Feb",
    "3 Foo",
    "Recently",
]


class _RowGenerator(random.Random):
    def some(self, pool, max_size):
        return self.choices(pool, k=self.randint(0, max_size))

    def value(self, field):
        if field.name in ("uniqueadid", "uniqueid"):
            return self.randint(1, 60)
        if field.name == "postdate":
            return RUN_DATE - timedelta(days=self.choice(POST_AGES))
        if field.name == "downloaddate":
            return RUN_DATE - timedelta(
                days=self.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, 14, 21, 40])
            )
        if field.dataType == schemas.TEXT_LIST:
            return (
                self.some(LISTS.get(field.name, LABELS), 5)
                if self.random() < 0.9
                else None
            )
        if field.dataType == schemas.TEXT:
            return self.choice(POOLS.get(field.name, TEXTS))
        return self.choice(COUNTS if field.dataType == schemas.BIGINT else [None, 0, 1])

    def row(self, table):
        row = {field.name: self.value(field) for field in table.schema}
        advert_id = row.get("uniqueadid") or row.get("uniqueid")
        if advert_id and self.random() < 0.85:
            row["postdate"] = RUN_DATE - timedelta(
                days=POST_AGES[advert_id % len(POST_AGES)]
            )
        return row

    def stored(self, table, max_rows):
        rows_by_key = {
            tuple(row[name] for name in table.key): row
            for row in (self.row(table) for _ in range(max_rows))
        }
        return [row for key, row in rows_by_key.items() if None not in key]

    def page(self, kind):
        choice, random_list = self.choice, self.some
        if kind == "region_map":
            names = [
                "North (1,200)",
                "South + Oases\n(7)",
                "(3)",
                "St. A|B? (East) (4)",
            ]
            names += ["A -- B's (n/a)", "Plain", "C (5"]
            return pages.region_map(
                random_list(names, 3), [random_list(names, 4) for _ in range(3)]
            )
        if kind == "sector_menu":
            return pages.sector_menu(
                random_list(
                    [
                        (name, choice(NUMBER_TEXTS), choice(TEXTS))
                        for name in POOLS["sector"]
                    ],
                    6,
                )
            )
        if kind == "classified_listing":
            links, images = [None, "/en/ad/x/ad/y", "/ad/", "/other"], [
                None,
                "a.jpg",
                "i/jobs-services-thumb.png",
            ]
            cards = [
                pages.classified_card(
                    advert_id,
                    choice(CARD_DATES),
                    choice(links),
                    choice(images),
                    choice([True, False]),
                )
                for advert_id in random_list([None, 10**20, *range(50, 70)], 5)
            ]
            return pages.classified_listing(
                cards, choice([None, "go2", "go2 {totalPages:3}", "go2 {totalPages:0}"])
            )
        if kind == "classified_ad":
            labels = [
                None,
                "Type",
                "Type",
                "Employment Type",
                "Education Level",
                "Compensation",
            ]
            return pages.classified_ad(
                *(choice(CLASSIFIED_STAMPS), choice(TEXTS), choice(TEXTS)),
                price=choice([None, None, "", "3,500 EGP", "Negotiable"]),
                views=choice([None, "12", "1,024", "many"]),
                attributes=[
                    (label, choice(NUMBER_TEXTS)) for label in random_list(labels, 6)
                ],
                since=choice([None, "New member", "On site since \n Mar\xa02015"]),
                mail=choice([None, "Email Seller", "Show phone"]),
            )
        if kind == "board_listing":
            links = [
                None,
                "/jobs/p/7-cook?x=/jobs/p/8-",
                "/internship/70-clerk",
                "/about?/jobs/p/9-x",
                "/jobs/p/71-a",
            ]
            cards = [(link, choice(BOARD_STAMPS)) for link in random_list(links, 3)]
            return pages.board_listing(
                cards,
                choice([None, *(f"/list?a=1&region={number}" for number in range(9))]),
            )
        attributes = [
            *(
                "Salary: Negotiable, Bonus",
                "Salary: 4,000, Negotiable",
                "Career\n Level: Manager: Senior",
                "Gender",
            ),
            *(
                "Languages: English, Arabic",
                "Languages:",
                "Job Type : Other",
                "JOB TYPE:Full Time",
                "Perks: Car",
            ),
        ]
        return pages.board_ad(
            *(
                choice(TEXTS),
                choice(BOARD_STAMPS),
                self.random() < 0.2,
                random_list(NUMBER_TEXTS, 6),
                random_list(attributes, 6),
            ),
            *(
                random_list(LABELS, 3),
                choice([None, "", "a, b,c"]),
                random_list([" ..A; b.;. ", "ÉTÉ.", ""], 3),
            ),
        )

    def capture(self, capture_id):
        kinds = [
            "region_map",
            "sector_menu",
            "classified_listing",
            "classified_ad",
            "board_listing",
            "board_ad",
        ]
        kind = self.choice(kinds * 4 + ["Board_ad"])
        html = f"<!DOCTYPE html><script>if (1<2) '<div class=\"wrapper\">'</script><p>Hi<br>{self.page(kind)}"
        if self.random() < 0.15:
            html = html[: html.index(">", self.randrange(len(html))) + 1]
        null_fields = dict.fromkeys(
            name
            for name in ("uniqueadid", "uniqueid", "postdate")
            if self.random() < 0.1
        )
        request = self.row(schemas.CAPTURES) | null_fields
        return request | pages.capture(
            capture_id,
            kind,
            self.choice([html] * 15 + [None, "Busy"]),
            url=f"/list?a=1&region={self.randrange(8)}",
            fetched_at=LOCAL_MIDNIGHT
            + timedelta(hours=self.choice([0, 0, 0, 5, -0.01, -30, -99, 30])),
            http_status=self.choice([200] * 15 + [404, None]),
            page_no=self.choice([None, 1, 1, 2, 3, 5]),
        )

    def record(self, fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            self.choice([fields] * 12 + [fields[:-1], [*fields, "extra"]])
        )
        return buffer.getvalue().removesuffix("\r\n") + self.choice(
            ["", "\r"] * 8 + ['"']
        )

    def region_record(self):
        date_string = self.choice(
            ["06302017", "08152017", "11202017"] * 4
            + ["6302017", "02302017", "download_date", ""]
        )
        region = self.choice(POOLS["region"])
        subregion = self.choice(POOLS["subregion"])
        slugs = self.choices(TEXTS, k=2)
        counts = self.choices(NUMBER_TEXTS, k=2)
        return self.record(
            [date_string, region, slugs[0], counts[0], subregion, slugs[1], counts[1]]
        )

    def archive_record(self):
        row = self.row(schemas.BOARD_ARCHIVE) | {"num_seen": self.choice(NUMBER_TEXTS)}
        row |= self.choice(
            [{}] * 9
            + [{"uniqueid": "uniqueid"}, {"uniqueid": "x"}, {"postdate": "2017-9-5"}]
        )
        return self.record(
            [
                ">".join(map(str, value)) if isinstance(value, list) else value
                for value in row.values()
            ]
        )

    def legacy_job(self, row_id):
        def generate_list_repr(pool):
            items = [
                self.choice([item, item.encode()])
                for item in self.some(pool, 4)
                if item is not None
            ]
            return self.choice(
                [repr(items)] * 12 + [None, "NA", "", "no list", "['cut"]
            )

        row = {
            name: self.choice(POOLS.get(name, NUMBER_TEXTS))
            for name in schemas.LEGACY_JOBS.columns
        }
        date_strings = [
            None,
            "2/30/2017",
            "soon",
            "8/1/17",
            *(f"8/{day}/2017 9:00" for day in range(1, 32, 3)),
            "07/04/2017",
        ]
        list_fields = {
            name: generate_list_repr(LISTS.get(name, LABELS))
            for name in (*LISTS, "job_roles", "industries")
        }
        return (
            row
            | list_fields
            | {"row_id": row_id, "postdate": self.choice(date_strings)}
        )


WORD_LISTS = entries(
    *[
        ("role", "Coding", "Wrong"),
        ("role", "Coding", "IT/Software"),
        ("role", "Coding", None),
    ],
    *[
        ("role", "Hotels", "Hospitality/Catering"),
        ("role", "Loop", "Coding"),
        ("industry", "Coding", "Software"),
    ],
    *[
        ("industry", "Hotels", ""),
        ("stop", "with", "english"),
        ("stop", "time", None),
        ("stop", "${home}", "domain"),
    ],
    *[
        ("stop", "it's\\", "domain"),
        ("pos", "team", "VB"),
        ("pos", "solving", "VBG"),
        ("pos", "from", None),
    ],
    *(
        ("pos", noun, "NN")
        for noun in "team office problem communication management excel wordc wordF 😀😀😀😀".split()
    ),
    *(
        ("skill", skill, "soft")
        for skill in [
            "team",
            "team",
            "communication",
            "problem solving",
            "time management",
        ]
    ),
    *[
        ("skill", "excel", "hard"),
        ("skill", "microsoft office", "hard"),
        ("skill", "team", "hard"),
    ],
    ("skill", "office", None),
)


def generate_edge_case_tables(seed):
    """Return random edge-case rows for all input tables, keyed by table name."""
    generator = _RowGenerator(seed)
    tables = {
        table.name: generator.stored(table, 80 if "index" in table.name else 300)
        for table in schemas.STORED_TABLES
    }
    tables["board_archive"] = [
        row for row in tables["board_archive"] if row["uniqueid"] % 3 == 0
    ]
    captures = [generator.capture(capture_id) for capture_id in range(500)]
    records = [("region_snapshot", generator.region_record()) for _ in range(80)]
    records += [("board_archive", generator.archive_record()) for _ in range(80)] + [
        ("board_archive", ""),
        ("other", "x"),
    ]
    english_texts = [
        None,
        "",
        "Team work",
        "Problem-solving, EXCEL",
        "microsoft 365 office",
        "ｚ",
        "😀",
    ]
    return tables | {
        "captures": generator.sample(
            captures + generator.choices(captures, k=40) + captures[:1] * 60, k=600
        ),
        "csv_records": [
            {
                "record_id": record_id,
                "kind": kind,
                "file_name": f"{kind}.csv",
                "record": record,
            }
            for record_id, (kind, record) in enumerate(records)
        ],
        "legacy_jobs": [
            generator.legacy_job(row_id) for row_id in range(2**62, 2**62 - 300, -1)
        ],
        "translations": [
            {
                "text": generator.choice(POOLS["description"]),
                "text_en": generator.choice(english_texts),
            }
            for _ in range(80)
        ],
        "word_lists": WORD_LISTS,
    }
