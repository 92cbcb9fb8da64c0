"""Row-by-row reference implementation of page extraction, built on the standard library's HTML parser."""

import re
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from zoneinfo import ZoneInfo

from jobpanel import schemas
from tests.support.tables import read_rows

LOCATION_COLUMNS = ("region", "freg", "subregion", "fsubreg")


class Node:
    """An HTML element. When nothing matches, ``first`` returns a falsy node whose tag and text are None."""

    def __init__(self, tag=None, attributes=()):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.children = []

    def __bool__(self):
        return self.tag is not None

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    @property
    def text(self):
        return (
            "".join(item for item in self.walk() if isinstance(item, str)).strip()
            if self
            else None
        )

    @property
    def classes(self):
        return (self.attributes.get("class") or "").split()

    def each(self, tag, classes=None, where=lambda node: True):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node) and node.tag in tag.split() and where(node)
            if classes is None
            or classes in node.classes
            or classes == " ".join(node.classes)
        ]

    def first(self, *args, **kwargs):
        return next(iter(self.each(*args, **kwargs)), Node())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Node("page")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag not in ("br", "img", "input", "meta"):
            self.stack.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.stack):
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.stack[-1].tag != "script":
            self.stack[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.stack[0]


@cache
def distinct_captures(data_dir):
    """Return deduplicated captures in arrival order, each with its parsed ``page``, local time and copy count."""
    captures_by_id = {}
    for row in read_rows(data_dir, "captures"):
        local_time = row["fetched_at"].astimezone(ZoneInfo("Africa/Cairo"))
        page = (
            parse_html(row["html"])
            if row["http_status"] == 200 and row["html"] is not None
            else Node()
        )
        derived = {
            "page": page,
            "downloaddate": local_time.date(),
            "downloadtime": f"{local_time:%H:%M}",
            "n_copies": 0,
        }
        captures_by_id.setdefault(row["capture_id"], row | derived)["n_copies"] += 1
    return [captures_by_id[capture_id] for capture_id in sorted(captures_by_id)]


def of_kind(captures, kind):
    return [
        (capture, capture["page"]) for capture in captures if capture["kind"] == kind
    ]


def select_columns(row, *names):
    return {name: row.get(name) for name in names}


def parse_number(text):
    digits = (text or "").replace(",", "")
    return (
        int(digits) if re.fullmatch("[0-9]+", digits) and int(digits) < 2**63 else None
    )


def regex_extract(pattern, text, group=1):
    match = re.search(pattern, text or "", re.DOTALL)
    return match and match[group]


def parse_datetime(text, *formats):
    for fmt in formats:
        try:
            return datetime.strptime(text or "", fmt)
        except ValueError:
            continue
    return None


def _parse_name_and_count(text):
    return text.split("(")[0].strip() or None, parse_number(
        regex_extract(r"\((.*?)\)", text)
    )


def region_counts(captures):
    for capture, page in of_kind(captures, "region_map"):
        content = page.first("div", "content text")
        headings = content.each("div", "bgef pding5_10 marginbott10 margintop20 clr")
        regions = zip(headings, content.each("div", "clr marginbott10"))
        for pos, (heading, entry) in enumerate(
            (heading, li) for heading, items in regions for li in items.each("li")
        ):
            (region, total), (subregion, posts) = _parse_name_and_count(
                heading.text
            ), _parse_name_and_count(entry.text)
            yield select_columns(
                capture, "capture_id", "downloaddate", "downloadtime"
            ) | {
                "pos": pos,
                "region": region,
                "freg": region and re.sub(r"\s+(\+ )?", "-", region.lower()),
                "subregion": subregion,
                "fsubreg": subregion
                and re.sub(
                    "-{1,3}", "-", re.sub(r"[\s()+?|'.]", "-", subregion.lower())
                ),
                "totalregposts": total,
                "subposts": posts,
            }


def _find_menu_links(page):
    return [
        link
        for wrapper in page.each("div", "wrapper")
        for link in wrapper.each("a", "topLink tdnone")
    ]


def sector_counts(captures):
    for capture, page in of_kind(captures, "sector_menu"):
        for name, link in {
            link.first("span", "link").text: link for link in _find_menu_links(page)
        }.items():
            if name:
                yield select_columns(
                    capture,
                    "capture_id",
                    "downloaddate",
                    "downloadtime",
                    *LOCATION_COLUMNS,
                ) | {
                    "sector": name,
                    "urlregsector": link.attributes.get("href"),
                    "totalposts": parse_number(
                        link.first("span", "counter nowrap").text
                    ),
                }


def listing_page_urls(captures):
    for capture, page in of_kind(captures, "classified_listing"):
        if page and capture["page_no"] == 1:
            pager = page.first("div", "pager rel clr")
            button = pager.first(
                "input", where=lambda node: node.attributes.get("type") == "submit"
            )
            total_pages = (
                parse_number(regex_extract("([0-9]+)", "".join(button.classes[1:2])))
                or 1
            )
            for page_no in range(1, total_pages + 1):
                url = capture["url"] + (f"?page={page_no}" if page_no > 1 else "")
                listing = select_columns(
                    capture, "capture_id", "region", "subregion", "sector"
                )
                yield listing | {
                    "page_no": page_no,
                    "total_pages": total_pages,
                    "page_url": url,
                }


def _parse_card_date(text, today):
    if "Today" in text or "Yesterday" in text:
        return today - timedelta(days="Today" not in text)
    parsed = parse_datetime(f"{text} 2000", "%d %b %Y")
    parsed = parsed and parse_datetime(
        f"{text} {today.year - (parsed.month > today.month)}", "%d %b %Y"
    )
    return parsed and parsed.date()


def _find_classified_cards(page):
    return list(
        zip(
            page.each("div", "ads__item__photos-holder"),
            page.each("div", "ads__item__info"),
        )
    )


def classified_index(captures):
    for capture, page in of_kind(captures, "classified_listing"):
        for pos, (photo, info) in enumerate(_find_classified_cards(page)):
            watch_link = photo.first(
                "a",
                where=lambda node: node.attributes.get("data-statkey")
                == "ad.observed.list",
            )
            advert_id = parse_number(
                regex_extract(r"\{id:(\d+)\}", " ".join(watch_link.classes))
            )
            image_url = photo.first("img").attributes.get("src")
            if advert_id is not None:
                yield select_columns(capture, "capture_id", *LOCATION_COLUMNS) | {
                    "pos": pos,
                    "jobsector": capture["sector"],
                    "postdate": _parse_card_date(
                        info.first("p", "ads__item__date").text or "",
                        capture["downloaddate"],
                    ),
                    "uniqueadid": advert_id,
                    "i_photo": int(
                        image_url is not None
                        and "jobs-services-thumb.png" not in image_url
                    ),
                    "i_featured": int(
                        bool(photo.first("span", "ads__item__paidicon icon paid"))
                    ),
                    "urllinkshort": regex_extract(
                        "/ad/(.*)",
                        info.first("a", "ads__item__title").attributes.get("href"),
                    ),
                }


def _parse_classified_content(page):
    details = page.first("div", "clr descriptioncontent marginbott20")
    fields = {
        cell.first("th").text: cell.first("td").text
        for cell in details.each("td", "col")
    }
    price = page.first("div", "pricelabel tcenter")
    user_box = page.first("div", "user-box")
    compensation = (
        price.text.replace(",", "").replace("EGP", "").strip()
        if price
        else fields.get("Compensation")
    )
    body = page.first(
        "div", where=lambda node: node.attributes.get("id") == "textContent"
    ).text
    member_since = " ".join(
        (user_box.first("p", "user-box__info__age").text or "").split()
    )
    metadata = "|".join(node.text for node in page.each("div", "pdingtop10"))
    return {
        "adstatus": "OPEN",
        "pageviews": parse_number(regex_extract(r"Views:\s*([0-9,]+)", metadata)),
        "title": page.first("div", "clr offerheadinner pding15 pdingright20")
        .first("h1")
        .text,
        "experiencelevel": fields.get("Experience Level"),
        "educationlevel": fields.get("Education Level"),
        "type": fields.get("Type"),
        "employtype": fields.get("Employment Type"),
        "compensation": parse_number(regex_extract(r"^([0-9]+)$", compensation)),
        "description": body and body.replace("\r", " ").replace("\n", ">"),
        "textlanguage": "AR",
        "userhref": user_box.first("a").attributes.get("href"),
        "username": user_box.first("p", "user-box__info__name").text,
        "userjoinyear": parse_number(
            regex_extract(r"On site since \w+ (\d+)", member_since)
        ),
        "userjoinmt": regex_extract(r"On site since (\w+) \d", member_since),
        "emailavail": int(
            "Email Seller"
            in (page.first("div", "contactbox innerbox br3 bgfff rel").text or "")
        ),
        "phoneavail": int(
            "Show phone"
            in (page.first("div", "contactbox-indent rel brkword").text or "")
        ),
    }


def _to_post_date_fields(posted_at):
    return (
        {"postdate": posted_at.date(), "posttime": f"{posted_at:%H:%M}"}
        if posted_at
        else {}
    )


def classified_snapshots(captures):
    for capture, page in of_kind(captures, "classified_ad"):
        if capture["uniqueadid"] is not None:
            row = select_columns(
                capture, "capture_id", *schemas.CLASSIFIED_SNAPSHOTS.columns
            )
            row["adstatus"] = "CLOSED" if page else "NOT FOUND"
            if timestamp_node := page.first("span", "pdingleft10 brlefte5"):
                row |= _parse_classified_content(page) | _to_post_date_fields(
                    parse_datetime(
                        regex_extract("at (.*), Ad", timestamp_node.text),
                        "%H:%M, %d %B %Y",
                    )
                )
            yield row


def _parse_board_timestamp(text):
    return parse_datetime(
        (text or "").replace(" at ", " at"),
        "%A, %B %d, %Y at%I:%M%p",
        "%A, %B %d, %Y at%H:%M%p",
    )


def _find_board_cards(page):
    return page.first("div", "content-card card-has-jobs").each("div", "new-time")


def next_url(page):
    return (
        page.first("div", "content-card card-has-jobs")
        .first("li", "pag-next")
        .first("a")
        .attributes.get("href")
    )


def board_index(captures):
    for capture, page in of_kind(captures, "board_listing"):
        for pos, card in enumerate(_find_board_cards(page)):
            url = card.first("a").attributes.get("href", "").split("?")[0]
            timestamp = card.first("time").attributes.get("title")
            if (
                advert_id := parse_number(
                    regex_extract(r"(/jobs/p/|/internship/)(\d+)-", url, 2)
                )
            ) is not None:
                yield {
                    "capture_id": capture["capture_id"],
                    "pos": pos,
                    "uniqueid": advert_id,
                    "urls": url,
                    "urlpostdatetime": timestamp,
                    "postdate": _to_post_date_fields(
                        _parse_board_timestamp(timestamp)
                    ).get("postdate"),
                    "next_url": next_url(page),
                }


def _parse_main_card(card):
    def get_text_by_class(first_class):
        return card.first(
            "h1 a span", where=lambda node: node.classes[:1] == [first_class]
        ).text

    counters = [
        card.first("div", "applicants-num"),
        card.first("span", "vacancies-num"),
    ]
    counters += card.each("div", "applicants-stat-num") + [Node()] * 3
    return (
        {
            "jobtitle": get_text_by_class("job-title"),
            "company": get_text_by_class("job-company-name"),
        }
        | {"location": get_text_by_class("job-company-location")}
        | {
            name: parse_number(node.text) if node else 0
            for name, node in zip(schemas.BOARD_COUNTERS, counters)
        }
        | _to_post_date_fields(
            _parse_board_timestamp(
                card.first("p", "job-post-date").attributes.get("title")
            )
        )
    )


def _parse_board_details(page):
    summary_parts = [
        " ".join(item.text.split()).split(":")
        for item in page.first("div", "row job-summary").each("dl")
    ]
    fields = {
        parts[0].lower().replace(" ", "_"): parts[1].strip()
        for parts in summary_parts
        if len(parts) > 1
    }
    salary = fields.get("salary")
    requirements = page.first("div", "job-requirements content-card")
    keywords = requirements.first("meta").attributes.get("content")
    role_boxes = page.first("div", "about-job content-card").each(
        "div", "labels-wrapper"
    )
    text_columns = (
        "experience_needed",
        "career_level",
        "job_type",
        "education_level",
        "gender",
        "travel_frequency",
    )
    return select_columns(fields, *text_columns, "vacancies") | {
        "salary": salary
        and salary.replace(",", ">" if "Negotiable" in salary.split(",") else ""),
        "languages": fields["languages"].split(",") if "languages" in fields else None,
        "roles": [link.text for roles in role_boxes for link in roles.each("a")],
        "keywords": [] if keywords is None else keywords.split(", "),
        "requirements": [
            item.text.lower().strip(".").replace(";", "")
            for item in requirements.each("li")
        ],
        "industries": [
            link.text
            for link in page.first("div", "industries labels-wrapper").each("a")
        ],
    }


def board_snapshots(captures):
    for capture, page in of_kind(captures, "board_ad"):
        if capture["uniqueid"] is not None:
            row = select_columns(
                capture, "capture_id", *schemas.BOARD_SNAPSHOTS.columns
            )
            banner = page.first("div", "alert alert-danger alert-job col-sm-12")
            row["stat"] = "CLOSED" if banner else "OPEN" if page else "NOT FOUND"
            card = page.first("div", "job-main-card content-card")
            yield (
                row | _parse_main_card(card) | _parse_board_details(page)
                if card
                else row
            )


def validate_captures(captures):
    for capture in captures:
        page = capture["page"]
        region_lists = page.first("div", "content text").each("div", "clr marginbott10")
        required_keys, content = {
            "region_map": ([], any(items.each("li") for items in region_lists)),
            "sector_menu": (["region", "subregion"], _find_menu_links(page)),
            "classified_listing": ([], _find_classified_cards(page)),
            "classified_ad": (
                ["uniqueadid"],
                page.first("span", "pdingleft10 brlefte5"),
            ),
            "board_listing": ([], _find_board_cards(page)),
            "board_ad": (["uniqueid"], page.first("div", "job-main-card content-card")),
        }.get(capture["kind"], (None, None))
        if required_keys is None:
            outcome = "unknown_kind"
        elif any(capture[name] is None for name in required_keys):
            outcome = "missing_key"
        else:
            outcome = "ok" if content else "no_content" if page else "failed"
        yield select_columns(capture, "capture_id", "kind", "n_copies") | {
            "outcome": outcome
        }


EXTRACTORS = {
    "region_counts": region_counts,
    "sector_counts": sector_counts,
    "classified_index": classified_index,
    "classified_snapshots": classified_snapshots,
    "board_index": board_index,
    "board_snapshots": board_snapshots,
}


def insert_or_ignore(table, existing_rows, batch):
    """Return the existing rows followed by the batch's first row per new key, dropping keys that contain nulls."""
    rows_by_key = {}
    for row in [*existing_rows, *batch]:
        rows_by_key.setdefault(
            tuple(row[name] for name in table.key), select_columns(row, *table.columns)
        )
    return [row for key, row in rows_by_key.items() if None not in key]


def simulate_load(table, existing_rows, captures):
    return insert_or_ignore(table, existing_rows, EXTRACTORS[table.name](captures))


def simulate_board_daily_run(tables, captures, run_date):
    """Simulate a daily run and return the three board tables, keyed by name, and the run report."""
    index = simulate_load(schemas.BOARD_INDEX, tables["board_index"], captures)
    snapshots = simulate_load(
        schemas.BOARD_SNAPSHOTS, tables["board_snapshots"], captures
    )
    ids_to_archive = {
        row["uniqueid"]
        for row in snapshots
        if row["stat"] == "CLOSED" or (run_date - row["postdate"]).days == 57
    }
    rows_to_archive = [row for row in snapshots if row["uniqueid"] in ids_to_archive]
    archive = insert_or_ignore(
        schemas.BOARD_ARCHIVE, tables["board_archive"], rows_to_archive
    )
    archived_ids = {row["uniqueid"] for row in archive}
    after_inserts = {
        "board_index": index,
        "board_snapshots": snapshots,
        "board_archive": archive,
    }
    final_tables = {
        name: [row for row in rows if row["uniqueid"] not in archived_ids]
        for name, rows in after_inserts.items()
    }
    final_tables["board_archive"] = [] if run_date.day == 1 else archive
    report = [
        {
            "table_name": name,
            "rows_before": len(tables[name]),
            "rows_added": len(after_inserts[name]) - len(tables[name]),
            "rows_removed": len(after_inserts[name]) - len(final_tables[name]),
            "rows_after": len(final_tables[name]),
        }
        for name in final_tables
    ]
    return final_tables, report
