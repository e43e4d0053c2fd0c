"""Tests that compare graph queries with reference algorithms run on the same flights."""

import heapq
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from flightlens.operators import hubs, network, tours
from flightlens.schema import FLIGHT_COLUMNS
from flightlens.sources.tables import read_table
from tests import odd_tables
from tests.support import assert_same_rows, records

STOPOVER = timedelta(2)


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory) -> str:
    """Write a sparse graph: a long directed path of shuffled codes, a 2-cycle, a self-loop and a cancelled bridge."""
    chain = random.Random(3).sample(
        [f"N{number:02d}" for number in range(11)] + [""], 12
    )
    edges = [*zip(chain, chain[1:]), ("X", "Y"), ("Y", "X"), ("W", "X"), ("L", "L")]
    rows = [
        ("1", "AA", origin, dest, date(2008, 1, 1) + step * STOPOVER, time, 0.0, 1.0, 0)
        for step, (origin, dest) in enumerate(edges)
        for time in ("0800", "1800")
    ]
    rows.append(("2", "AA", chain[3], "W", date(2008, 1, 9), "1800", 0.0, 0.0, 1))
    return odd_tables.write(tmp_path_factory.mktemp("sparse"), {"flights": rows})


@pytest.fixture(params=["small_dir", "odd_dir", "sparse_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def flights(spark, data_dir):
    return read_table(spark, data_dir, "flights").select(*FLIGHT_COLUMNS)


@pytest.fixture
def flown(data_dir) -> list:
    return [flight for flight in records(data_dir, "flights") if flight.cancelled == 0]


def compute_hop_distances(adjacency: dict, start: str) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for airport in queue:
        for neighbour in adjacency.get(airport, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[airport] + 1
                queue.append(neighbour)
    return distances


def test_fewest_legs(flights, flown):
    networks = defaultdict(lambda: defaultdict(set))
    for flight in flown:
        networks[flight.carrier][flight.origin].add(flight.dest)
    expected = [
        (carrier, origin, dest, legs)
        for carrier, routes in networks.items()
        for origin in routes
        for dest, legs in compute_hop_distances(routes, origin).items()
        if legs
    ]
    assert_same_rows(network.fewest_legs(flights), expected)


def test_carrier_network_components(flights, flown):
    networks = defaultdict(lambda: defaultdict(set))
    for flight in flown:
        if flight.flight_date and flight.origin != flight.dest:
            graph = networks[flight.carrier, flight.flight_date.year]
            graph[flight.origin].add(flight.dest)
            graph[flight.dest].add(flight.origin)
    components = {
        (*key, airport): compute_hop_distances(graph, airport)
        for key, graph in networks.items()
        for airport in graph
    }
    expected = [
        (*node, min(component), len(component))
        for node, component in components.items()
    ]
    assert_same_rows(network.carrier_network_components(flights), expected)


def test_airport_pagerank(flights, flown):
    route_counts_by_year = defaultdict(Counter)
    for flight in flown:
        if flight.flight_date and flight.origin != flight.dest:
            route_counts_by_year[flight.flight_date.year][
                flight.origin, flight.dest
            ] += 1
    expected = []
    for year, route_counts in route_counts_by_year.items():
        airports = sorted({airport for route in route_counts for airport in route})
        num_airports = len(airports)
        weights = np.array(
            [[route_counts[origin, dest] for dest in airports] for origin in airports],
            float,
        )
        weights[weights.sum(axis=1) == 0] = 1
        transitions = (weights / weights.sum(axis=1, keepdims=True)).T
        scores = np.linalg.solve(
            np.eye(num_airports) - 0.85 * transitions,
            np.full(num_airports, 0.15 / num_airports),
        )
        expected += [
            (year, airport, float(score)) for airport, score in zip(airports, scores)
        ]
    assert_same_rows(hubs.airport_pagerank(flights), expected, tolerance=0.001)


def test_earliest_reach(flights, flown):
    departures = defaultdict(set)
    for flight in flown:
        if flight.flight_date and flight.flight_date.year == 2008:
            departures[flight.origin].add((flight.flight_date, flight.dest))
    expected = []
    for origin, first_flights in departures.items():
        visited, queue = {origin}, sorted(first_flights)
        while queue:
            day, airport = heapq.heappop(queue)
            if airport not in visited:
                visited.add(airport)
                expected.append((origin, airport, day))
                for next_flight in departures.get(airport, ()):
                    if next_flight[0] >= day + STOPOVER:
                        heapq.heappush(queue, next_flight)
    assert_same_rows(tours.earliest_reach(flights), expected)


def test_best_multi_leg_tours(flights, flown):
    am_legs = defaultdict(dict)
    pm_legs = defaultdict(dict)
    for flight in flown:
        has_valid_time = (
            re.fullmatch("[0-9]{1,4}", flight.crs_dep_time)
            and flight.crs_dep_time != "1200"
        )
        if (
            has_valid_time
            and flight.arr_delay is not None
            and flight.flight_date
            and flight.flight_date.year == 2008
        ):
            min_delays = (am_legs if int(flight.crs_dep_time) < 1200 else pm_legs)[
                flight.origin, flight.flight_date
            ]
            min_delays[flight.dest] = min(
                flight.arr_delay, min_delays.get(flight.dest, flight.arr_delay)
            )
    expected = []
    for (origin, start_date), min_delays in am_legs.items():
        candidate_tours = [(delay, [dest]) for dest, delay in min_delays.items()]
        for legs in range(2, 7):
            candidate_tours = [
                (total_delay + delay, [*stops, dest])
                for total_delay, stops in candidate_tours
                for dest, delay in pm_legs[
                    stops[-1], start_date + (legs - 1) * STOPOVER
                ].items()
            ]
            if candidate_tours:
                total_delay, stops = min(candidate_tours)
                expected.append(
                    (origin, start_date, legs, total_delay, ">".join(stops))
                )
    assert_same_rows(tours.best_multi_leg_tours(flights), expected)
