"""Builders for synthetic HTML pages in the markup of both sites. Parts set to None are omitted."""

from datetime import UTC, datetime
from html import escape

DEFAULT_FETCHED_AT = datetime(2018, 1, 1, 10, 0, tzinfo=UTC)


def capture(capture_id, kind, html, **overrides):
    defaults = {
        "url": f"https://site.example/{capture_id}",
        "fetched_at": DEFAULT_FETCHED_AT,
        "http_status": 200,
    }
    return {
        "capture_id": capture_id,
        "kind": kind,
        "html": html,
        **defaults,
        **overrides,
    }


def start_tag(name, classes=None, **attributes):
    html_attrs = {
        key.replace("_", "-"): value
        for key, value in {**attributes, "class": classes}.items()
    }
    return f"<{name}{''.join(f' {key}="{escape(value)}"' for key, value in html_attrs.items() if value is not None)}>"


def container_element(name, classes, *inner, **attributes):
    return f"{start_tag(name, classes, **attributes)}{''.join(inner)}</{name}>"


def text_element(name, classes, text, **attributes):
    return (
        ""
        if text is None
        else container_element(name, classes, escape(text), **attributes)
    )


def region_map(headings, subregion_lists):
    parts = [
        text_element("div", "bgef pding5_10 marginbott10 margintop20 clr", heading)
        for heading in headings
    ]
    parts += [
        container_element(
            "div",
            "clr marginbott10",
            *(text_element("li", None, entry) for entry in entries),
        )
        for entries in subregion_lists
    ]
    return container_element("div", "content text", *parts)


def sector_menu(links):
    """Build a sector menu page from (name, counter, href) tuples."""
    anchors = (
        container_element(
            "a",
            "topLink tdnone ",
            text_element("span", "link", name),
            text_element("span", "counter nowrap", counter),
            href=href,
        )
        for name, counter, href in links
    )
    non_menu_link = container_element(
        "a", "topLink tdnone", text_element("span", "link", "Outside")
    )
    return non_menu_link + container_element(
        "div", "wrapper wide", container_element("div", "wrapper", *anchors)
    )


def classified_card(advert_id, date_text, link=None, image=None, paid=False):
    watch_link = container_element(
        "a", f"watch star {{id:{advert_id}}}", data_statkey="ad.observed.list"
    )
    photo = (
        start_tag("img", src=image),
        container_element("span", "ads__item__paidicon icon paid") if paid else "",
        "" if advert_id is None else watch_link,
    )
    info = (
        container_element("a", "ads__item__title", href=link),
        text_element("p", "ads__item__date", date_text),
    )
    return container_element(
        "div", "ads__item__photos-holder", *photo
    ) + container_element("div", "ads__item__info", *info)


def classified_listing(cards, pager=None):
    inputs = (
        start_tag("input", "box w40", type="text"),
        start_tag("input", pager, type="submit"),
    )
    return "".join(cards) + container_element("div", "pager rel clr", *inputs)


def classified_ad(
    timestamp,
    title=None,
    body=None,
    price=None,
    views=None,
    attributes=(),
    since=None,
    mail=None,
):
    cells = (
        container_element(
            "td",
            "col",
            container_element(
                "table",
                None,
                text_element("th", None, label),
                text_element("td", "value", value),
            ),
        )
        for label, value in attributes
    )
    user_info = (
        container_element("a", None, href="/user/1"),
        text_element("p", "user-box__info__name", "Poster"),
    )
    return "".join(
        [
            '<!-- <div class="pricelabel tcenter">1 EGP</div> -->',
            container_element(
                "div",
                "clr offerheadinner pding15 pdingright20",
                text_element("h1", None, title),
            ),
            text_element("span", "pdingleft10 brlefte5", timestamp),
            container_element(
                "div",
                "clr descriptioncontent marginbott20",
                *cells,
                text_element("div", "clr", body, id="textContent"),
            ),
            text_element("div", "pdingtop10", "Report"),
            container_element(
                "div", "pdingtop10", "Views:", text_element("strong", None, views)
            ),
            text_element("div", "pricelabel tcenter", price),
            (
                container_element(
                    "div",
                    "user-box",
                    *user_info,
                    text_element("p", "user-box__info__age", since),
                )
                if since
                else ""
            ),
            text_element("div", "contactbox innerbox br3 bgfff rel", mail),
            text_element("div", "contactbox-indent rel brkword", mail),
        ]
    )


def board_listing(cards, next_url=None):
    """Build a job board listing page from (link, timestamp) tuples."""
    parts = (
        container_element(
            "div",
            "new-time",
            container_element("a", None, href=link),
            container_element("time", None, title=timestamp),
        )
        for link, timestamp in cards
    )
    return container_element(
        "div",
        "content-card card-has-jobs",
        *parts,
        container_element(
            "li", "pag-next", container_element("a", None, href=next_url)
        ),
    )


def board_ad(
    title,
    timestamp=None,
    closed=False,
    counters=(),
    attributes=(),
    labels=(),
    keywords=None,
    requirements=(),
):
    """Build a job board advert page. ``counters`` lists applicants, vacancies, then applicant statistics."""
    counter_tags = [
        ("div", "applicants-num"),
        ("span", "vacancies-num"),
        *[("div", "applicants-stat-num")] * 4,
    ]
    card = (
        text_element("a", "hint job-title", "Similar jobs"),
        text_element("h1", "job-title big", title),
        text_element("span", "job-company-name", "Firm & Sons"),
        container_element("p", "job-post-date", title=timestamp),
        *(text_element(*tag, counter) for tag, counter in zip(counter_tags, counters)),
    )
    anchors = [text_element("a", None, label) for label in labels]
    requirement_elements = (
        start_tag("meta", content=keywords),
        *(text_element("li", None, item) for item in requirements),
    )
    return "".join(
        [
            (
                text_element("div", "alert alert-danger alert-job col-sm-12", "Expired")
                if closed
                else ""
            ),
            container_element("div", "job-main-card content-card", *card),
            container_element(
                "div",
                "row job-summary",
                *(text_element("dl", None, attribute) for attribute in attributes),
            ),
            container_element(
                "div",
                "about-job content-card",
                text_element("a", None, "Share"),
                container_element("div", "labels-wrapper", *anchors),
            ),
            container_element(
                "div", "job-requirements content-card", *requirement_elements
            ),
            container_element("div", "industries labels-wrapper", *reversed(anchors)),
        ]
    )
