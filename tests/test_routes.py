"""Tests for route leg aggregation against a pure Python reference implementation."""

import itertools
from collections import Counter

from crashlake.analytics.routes import aggregate_by_route_leg
from crashlake.warehouse.curation import dated_crashes
from tests.support import make_input_df, report, collect_tuples


def route_legs(route):
    stops = filter(None, (token.strip(" ") for token in route.split(" - ")))
    return {
        (origin, destination)
        for origin, destination in itertools.pairwise(stops)
        if origin != destination
    }


def test_handles_stray_hyphens_and_very_long_routes(spark):
    # Synthetic routes: every 10-character string over "a", space and hyphen, plus one route with many stops.
    routes = ["".join(chars) for chars in itertools.product("a -", repeat=10)]
    routes.append(" - ".join(f"Stop {i % 20_000}" for i in range(30_000)))
    reports_df = make_input_df(
        spark,
        "crash_reports",
        [report(i, route=route) for i, route in enumerate(routes)],
    )
    legs_df = aggregate_by_route_leg(dated_crashes(reports_df)).select(
        "origin", "destination", "n_crashes"
    )
    expected = Counter(leg for route in routes for leg in route_legs(route))
    assert {
        (origin, destination): n_crashes
        for origin, destination, n_crashes in collect_tuples(legs_df)
    } == expected
