"""Test pagination and repost groups against brute-force references, and graph operators on edge cases."""

import random
from collections import defaultdict
from datetime import date

import pytest

from jobpanel.operators.graphs import connected_components, follow_links
from jobpanel.queries.classifieds import distinct_vacancies, repost_groups
from jobpanel.queries.collection import board_listing_walk, listing_cutoff
from jobpanel.queries.sql import duckdb_statements
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, run_duckdb


def dates_by_capture(cards):
    post_dates = defaultdict(list)
    for card in cards:
        post_dates[card["capture_id"]].append(card["postdate"])
    return post_dates


def get_first_captures(captures, kind, *key_columns):
    first_captures = {}
    for capture, page in brute_force.of_kind(captures, kind):
        if page:
            first_captures.setdefault(
                tuple(capture[column] for column in key_columns), capture
            )
    return {key: capture for key, capture in first_captures.items() if None not in key}


def test_listing_cutoff_matches_sequential_pagination(spark, data_dir):
    captures = brute_force.distinct_captures(data_dir)
    post_dates = dates_by_capture(brute_force.classified_index(captures))
    download_dates = defaultdict(list)
    for row in read_rows(data_dir, "classified_snapshots"):
        download_dates[row["uniqueadid"]].append(row["downloaddate"])
    for row in read_rows(data_dir, "classified_index"):
        download_dates[
            row["region"], row["subregion"], row["jobsector"]
        ] += download_dates[row["uniqueadid"]]

    key_columns = ("region", "subregion", "sector", "downloaddate", "page_no")
    expected = []
    finished_listings = set()
    for key, capture in sorted(
        get_first_captures(captures, "classified_listing", *key_columns).items()
    ):
        card_dates = post_dates[capture["capture_id"]]
        watermark = max(download_dates[key[:3]], default=date(2017, 12, 2))
        last_date = card_dates[-1] if card_dates else None
        if key[:4] not in finished_listings:
            metrics = {
                "n_cards": len(card_dates),
                "last_date": last_date,
                "high_water": watermark,
            }
            expected.append(
                brute_force.select_columns(capture, *key_columns, "capture_id")
                | metrics
            )
        if last_date and last_date < watermark:
            finished_listings.add(key[:4])
    assert_same_rows(listing_cutoff(spark, data_dir), expected)


def test_listing_walk_matches_sequential_traversal(spark, data_dir):
    captures = brute_force.distinct_captures(data_dir)
    post_dates = dates_by_capture(brute_force.board_index(captures))
    watermark = max(
        (row["postdate"] for row in read_rows(data_dir, "board_index")),
        default=date(2017, 12, 3),
    )
    pages = get_first_captures(captures, "board_listing", "downloaddate", "url")
    expected = []
    for start_page in pages.values():
        page = start_page if start_page["page_no"] == 1 else None
        visited_ids = []
        while page and page["capture_id"] not in visited_ids:
            visited_ids.append(page["capture_id"])
            last_date = (post_dates[page["capture_id"]] or [None])[-1]
            step = {
                "start_id": visited_ids[0],
                "step": len(visited_ids),
                "last_date": last_date,
            }
            expected.append(
                step | brute_force.select_columns(page, "capture_id", "url")
            )
            is_before_watermark = last_date and last_date < watermark
            page = (
                None
                if is_before_watermark
                else pages.get(
                    (page["downloaddate"], brute_force.next_url(page["page"]))
                )
            )
    assert_same_rows(board_listing_walk(spark, data_dir), expected)


def test_follow_links_handles_long_chains_and_cycles(spark):
    links = {node: node + 1 for node in range(255)} | {
        1000: 1000,
        2000: 2001,
        2001: 2002,
        2002: 2001,
        3000: 250,
    }
    start_nodes = [0, 250, 1000, 2000, 3000, 4000]
    expected = []
    for start in start_nodes:
        path = [start]
        while links.get(path[-1], start) not in path:
            path.append(links[path[-1]])
        expected += [(start, step, node) for step, node in enumerate(path, 1)]
    start_nodes_df = spark.createDataFrame(
        [(start,) for start in start_nodes], "node BIGINT"
    )
    links_df = spark.createDataFrame(links.items(), "node BIGINT, next BIGINT")
    assert sorted(follow_links(start_nodes_df, links_df).collect()) == expected


def find_expected_components(edges):
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


_RANDOM = random.Random(2)
GRAPHS = {
    "chain": [(node, node + 1) for node in range(400)],
    "hub": [(node, 10**15) for node in range(-300, 300)] + [(7, 7), (5000, 5000)],
    "sparse": [(_RANDOM.randrange(600), _RANDOM.randrange(600)) for _ in range(400)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_with_small_chunk_size(spark, shape):
    edges_df = spark.createDataFrame(
        GRAPHS[shape], "left BIGINT, right BIGINT"
    ).repartition(4)
    nodes_by_component = defaultdict(list)
    for node, component in (
        connected_components(edges_df, chunk_size=30)
        .select("node", "component")
        .collect()
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_expected_components(GRAPHS[shape]))
    )


def test_repost_groups_and_distinct_vacancies_match_brute_force(spark, data_dir):
    first_id_by_key, edges = {}, set()
    for row in read_rows(data_dir, "classified_snapshots"):
        edges.add((row["uniqueadid"],) * 2)
        for field in ("title", "description"):
            if row["userhref"] is not None and row[field]:
                first_id = first_id_by_key.setdefault(
                    (row["userhref"], field, row[field]), row["uniqueadid"]
                )
                edges.add((row["uniqueadid"], first_id))
    expected = [
        {"uniqueadid": advert_id, "group_id": min(group), "group_size": len(group)}
        for group in find_expected_components(edges)
        for advert_id in group
    ]
    assert_same_rows(repost_groups(spark, data_dir), expected)

    group_by_advert = {row["uniqueadid"]: row["group_id"] for row in expected}
    adverts_by_sector = defaultdict(set)
    for row in run_duckdb(
        data_dir, duckdb_statements()["classified_vacancies"]
    ).to_pylist():
        if row["jobsector"] is not None and row["adstatus"] == "OPEN":
            adverts_by_sector[row["jobsector"]].add(row["uniqueadid"])
    sector_counts = distinct_vacancies(spark, data_dir).collect()
    assert {
        row.jobsector: (row.n_adverts, row.n_vacancies) for row in sector_counts
    } == {
        sector: (len(ids), len({group_by_advert[advert_id] for advert_id in ids}))
        for sector, ids in adverts_by_sector.items()
    }
