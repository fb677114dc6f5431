"""Tests for fleet utilization and rebalancing."""

from datetime import datetime, timedelta
from itertools import combinations_with_replacement, permutations, product

import numpy as np
import pytest

from tests.builders import (
    CELL_A,
    CELL_B,
    CELL_C,
    MONDAY,
    enriched,
    make_df,
    great_circle_m,
    make_trip,
    tuples,
)
from tripgap.operators import fleet, grid, rebalancing


def test_vehicles_are_counted_in_every_hour_their_trips_overlap(spark):
    # Daylight saving time starts on this night in the session time zone.
    start_hour = datetime(2023, 3, 12, 1)
    spans = [(30, 9_000), (40, 600), (50, 600), (50, 600), (55, 0.5)]
    trips_df = enriched(
        spark,
        [
            make_trip(at=start_hour + timedelta(minutes=start), seconds=seconds)
            for start, seconds in spans
        ],
    )
    assert tuples(fleet.count_vehicles_in_service(trips_df)) == [
        (start_hour, 4, 3, 1.0),
        (start_hour + timedelta(hours=1), 1, 1, 1.0),
        (start_hour + timedelta(hours=2), 1, 1, 1.0),
    ]


def test_local_pickup_coverage_matches_queue_simulation(spark):
    rng = np.random.default_rng(6)
    cell_by_zone = {1: CELL_A, 2: CELL_B, 3: CELL_C}
    trip_specs = zip(
        *rng.integers(1, 4, (2, 300)).tolist(),
        (rng.integers(0, 3 * 144, 300) * 10).tolist(),
    )
    trip_specs = [*trip_specs, (1, 2, 1_435)]
    # A vehicle can serve a pickup in the same minute it arrives, so arrivals sort first.
    events = [
        (start + 10, "arrival", cell_by_zone[destination])
        for _, destination, start in trip_specs
    ]
    events += [
        (start, "pickup", cell_by_zone[origin]) for origin, _, start in trip_specs
    ]
    idle_vehicles = {}
    empty_arrivals = dict.fromkeys(cell_by_zone.values(), 0)
    for minute, event_type, cell in sorted(events):
        cell_day = cell, minute // 1_440
        balance = idle_vehicles.get(cell_day, 0) + (
            1 if event_type == "arrival" else -1
        )
        empty_arrivals[cell] += balance < 0
        idle_vehicles[cell_day] = max(balance, 0)

    trips_df = enriched(
        spark,
        [
            make_trip(origin, destination, MONDAY + timedelta(minutes=start))
            for origin, destination, start in trip_specs
        ],
    )
    assert tuples(
        fleet.compute_local_pickup_coverage(trips_df),
        "h3_cell",
        "empty_arrivals",
        "empty_departures",
    ) == sorted(
        (
            cell,
            empty_arrivals[cell],
            sum(
                count
                for (idle_cell, _), count in idle_vehicles.items()
                if idle_cell == cell
            ),
        )
        for cell in empty_arrivals
    )


def test_congestion_baseline_is_fastest_hour_with_min_trips_per_route(spark):
    night, morning, noon = (MONDAY + timedelta(hours=hour) for hour in (3, 8, 12))
    trips = (
        [make_trip(1, 2, night, 360)] * 2
        + [make_trip(1, 2, morning, 1_260)] * 2
        + [make_trip(1, 2, noon, 60)]
    )
    delays_df = fleet.compute_congestion_delay(
        enriched(spark, [*trips, make_trip(1, 3, morning, 1_080)]), min_trips=2
    )
    assert [row[1:] for row in tuples(delays_df)] == [
        (3, 2, 20.0, 2, 0.0),
        (8, 3, 6.0, 2, 0.5),
        (12, 1, 120.0, 1, 0.0),
    ]


def brute_force_min_vehicles(party_sizes: tuple[int, ...]) -> int:
    assignments = product(
        *[range(position + 1) for position in range(len(party_sizes))]
    )
    return min(
        len(set(assignment))
        for assignment in assignments
        if np.bincount(assignment, np.minimum(party_sizes, 4)).max() <= 4
    )


def test_pooling_savings_match_brute_force_optimum(spark):
    groups = [
        group
        for size in range(1, 6)
        for group in combinations_with_replacement((1, 2, 3, 4, 6), size)
    ]
    rows = [
        (str(group), "there", MONDAY, party_size + 0.5)
        for group in groups
        for party_size in group
    ]
    rows += [("apart", "there", MONDAY, 1.0), ("apart", "elsewhere", MONDAY, 1.0)]
    rows += [("apart", "there", MONDAY + timedelta(minutes=10), 1.0)]
    schema = "h3_pickup_res8 string, h3_dropoff_res8 string, tpep_pickup_datetime timestamp_ntz, passenger_count double"
    vehicles_saved = dict(
        tuples(
            fleet.estimate_pooling_savings(make_df(spark, schema, rows)),
            "h3_cell",
            "vehicles_saved",
        )
    )
    assert vehicles_saved == {
        str(group): len(group) - brute_force_min_vehicles(group) for group in groups
    } | {"apart": 0}


@pytest.mark.parametrize(
    "spare",
    [
        [3, 2, 2, -1, -2, -2, -1],
        [1, 2, 1, 1, -3, -1, -3],
        [2, 2, 3, -1, -4, -2],
        [5, 1],
        [-2],
    ],
)
def test_rebalancing_is_within_optimality_gap_of_brute_force(spark, spare):
    lattice_points = np.random.default_rng(len(spare)).integers(
        -20, 20, (len(spare), 2)
    ) + [-2400, -2050]
    rows = [
        (*point, "UNDERSUPPLIED" if surplus < 0 else "OVERSUPPLIED", 10, 10 + surplus)
        for point, surplus in zip(lattice_points.tolist(), spare)
    ]
    schema = "i bigint, j bigint, zone_status string, total_demand_trips bigint, total_supply_trips bigint"
    cells_df = grid.add_cell_id(
        make_df(spark, schema, [*rows, (-2370, -2020, "BALANCED", 100, 109)])
    ).drop("i", "j")
    imbalanced_cells = {
        row.h3_cell: row
        for row in grid.add_centres(cells_df)
        .filter("zone_status != 'BALANCED'")
        .collect()
    }

    def compute_distance_m(from_cell, to_cell):
        return great_circle_m(
            imbalanced_cells[from_cell][-2:], imbalanced_cells[to_cell][-2:]
        )

    supply_units = [
        cell
        for cell, row in imbalanced_cells.items()
        for _ in range(row.total_supply_trips - 10)
    ]
    demand_units = [
        cell
        for cell, row in imbalanced_cells.items()
        for _ in range(10 - row.total_supply_trips)
    ]
    smaller_side, larger_side = sorted((supply_units, demand_units), key=len)
    moves = rebalancing.plan_rebalancing_moves(cells_df).collect()
    for move in moves:
        assert move.vehicles > 0 and move.distance_m == pytest.approx(
            compute_distance_m(move.from_cell, move.to_cell)
        )
    assert sum(move.vehicles for move in moves) == len(smaller_side)
    for cell in imbalanced_cells:
        assert sum(
            move.vehicles for move in moves if move.from_cell == cell
        ) <= supply_units.count(cell)
        assert sum(
            move.vehicles for move in moves if move.to_cell == cell
        ) <= demand_units.count(cell)
    min_cost = min(
        sum(map(compute_distance_m, smaller_side, assignment))
        for assignment in set(permutations(larger_side, len(smaller_side)))
    )
    assert (
        min_cost - 1e-3
        <= sum(move.vehicles * move.distance_m for move in moves)
        <= 1.05 * min_cost
    )


def reference_min_cost_flow(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> float:
    """Return the cost of a minimum-cost flow, using Bellman-Ford to find augmenting paths."""
    flow = np.zeros(costs.shape, np.int64)
    while (excess := supply - flow.sum(axis=1)).any() and (
        deficit := demand - flow.sum(axis=0)
    ).any():
        source_dist = np.where(excess > 0, 0.0, np.inf)
        sink_dist = np.full(len(demand), np.inf)
        source_pred = np.full(len(supply), -1)
        sink_pred = np.full(len(demand), -1)
        while (
            improved := (forward_dist := source_dist[:, None] + costs).min(axis=0)
            < sink_dist - 1e-6
        ).any():
            sink_dist[improved], sink_pred[improved] = (
                forward_dist.min(axis=0)[improved],
                forward_dist.argmin(axis=0)[improved],
            )
            reverse_dist = np.where(flow > 0, sink_dist - costs, np.inf)
            improved = reverse_dist.min(axis=1) < source_dist - 1e-6
            source_dist[improved], source_pred[improved] = (
                reverse_dist.min(axis=1)[improved],
                reverse_dist.argmin(axis=1)[improved],
            )
        path_sinks = [np.where(deficit > 0, sink_dist, np.inf).argmin()]
        while source_pred[sink_pred[path_sinks[-1]]] >= 0:
            path_sinks.append(source_pred[sink_pred[path_sinks[-1]]])
        path_sources = sink_pred[path_sinks]
        bottleneck = min(
            excess[path_sources[-1]],
            deficit[path_sinks[0]],
            *flow[path_sources[:-1], path_sinks[1:]],
        )
        flow[path_sources, path_sinks] += bottleneck
        flow[path_sources[:-1], path_sinks[1:]] -= bottleneck
    return float((flow * costs).sum())


@pytest.mark.parametrize("offer_scale", [1, 3])
def test_large_rebalancing_plan_is_within_optimality_gap(spark, offer_scale):
    rng = np.random.default_rng(offer_scale)
    lattice_points = [
        divmod(flat_index, 40)
        for flat_index in rng.choice(40 * 40, 320, replace=False).tolist()
    ]
    surpluses = [
        *(rng.integers(1, 500, 160) * offer_scale).tolist(),
        *rng.integers(-800, 0, 160).tolist(),
    ]
    rows = [
        (
            i - 2420,
            j - 2070,
            "UNDERSUPPLIED" if surplus < 0 else "OVERSUPPLIED",
            1_000,
            1_000 + surplus,
        )
        for (i, j), surplus in zip(lattice_points, surpluses)
    ]
    schema = "i bigint, j bigint, zone_status string, total_demand_trips bigint, total_supply_trips bigint"
    cells_df = grid.add_cell_id(make_df(spark, schema, rows)).drop("i", "j")
    cell_rows = grid.add_centres(cells_df).collect()
    surplus_by_cell = {row.h3_cell: row.total_supply_trips - 1_000 for row in cell_rows}
    plan = rebalancing.plan_rebalancing_moves(cells_df).toPandas()
    assert plan["vehicles"].sum() == min(sum(surpluses[:160]), -sum(surpluses[160:]))
    for cell_col, sign in (("from_cell", 1), ("to_cell", -1)):
        assert all(
            0 < total <= sign * surplus_by_cell[cell]
            for cell, total in plan.groupby(cell_col)["vehicles"].sum().items()
        )
    distances_m = np.array(
        [
            [great_circle_m(source[-2:], sink[-2:]) for sink in cell_rows[160:]]
            for source in cell_rows[:160]
        ]
    )
    min_cost = reference_min_cost_flow(
        distances_m, np.array(surpluses[:160]), -np.array(surpluses[160:])
    )
    assert 1 - 1e-6 <= plan["vehicles"] @ plan["distance_m"] / min_cost <= 1.05
