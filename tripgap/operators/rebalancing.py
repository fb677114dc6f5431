"""Vehicle rebalancing as a transportation problem: cover deficits from surpluses with minimal empty driving.

A plan is a table of moves, where unused supply and unmet demand are moves with one null endpoint. Any subset of its
rows is a transportation subproblem, and solving that exactly can only improve the overall plan. The rows are
therefore repartitioned into small blocks, with a different partitioning on every pass.

Meanwhile, the cells on the side with the larger total (the sellers) are assigned dual prices, which rise where the
other side (the buyers) requests more than their capacity. Any prices give a lower bound on the total distance of
every plan. The search stops as soon as the plan is within the allowed optimality gap, regardless of problem size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    last,
    lead,
    lit,
    struct,
    when,
)

from tripgap.functions.geometry import EARTH_RADIUS_M, unit_vector
from tripgap.operators import grid
from tripgap.operators.gap import unpartitioned_window
from tripgap.runtime import materialize_with_metrics, materialize
from tripgap.settings import BALANCED

# Number of moves that one task re-optimizes at a time. The work is cubic in this number.
MOVES_PER_BLOCK = 100

# Maximum fraction by which the total distance may exceed the optimum.
MAX_OPTIMALITY_GAP = 0.05

_MAX_PASSES = 1_000
_SINKHORN_ITERATIONS_PER_PASS = 3

_MOVE_SCHEMA = (
    "from_cell string, from_place array<double>, to_cell string, to_place array<double>, "
    "vehicles bigint, distance_m double"
)


def _distance_matrix_m(origins: pd.DataFrame, destinations: pd.DataFrame) -> np.ndarray:
    origin_xyz, dest_xyz = (
        np.reshape(cells["place"].tolist(), (-1, 3))
        for cells in (origins, destinations)
    )
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.linalg.norm(origin_xyz[:, None] - dest_xyz, axis=-1) / 2)
    )


def _solve_min_cost_flow(
    distances: np.ndarray, supplies: np.ndarray, capacity: np.ndarray
) -> list[dict]:
    """Assign all ``supplies`` within ``capacity`` at minimum total distance, returning each sink's flow by source.

    Uses successive shortest paths: each supply follows the cheapest augmenting path to a sink with spare capacity.
    Potentials on the saturated sinks keep the reduced costs non-negative, so Dijkstra's algorithm applies.
    """
    flows = [{} for _ in capacity]
    potential, capacity = np.zeros(len(capacity)), capacity.copy()
    for source, supply in enumerate(supplies):
        while supply:
            cost = distances[source] + potential
            prev_source, prev_sink = np.full(len(capacity), source), np.full(
                len(capacity), -1
            )
            unvisited = np.ones(len(capacity), bool)
            while not capacity[sink := int(np.where(unvisited, cost, np.inf).argmin())]:
                unvisited[sink] = False
                for other_source in flows[sink]:
                    new_cost = distances[other_source] + potential
                    new_cost += cost[sink] - new_cost[sink]
                    improved = unvisited & (new_cost < cost)
                    cost[improved], prev_source[improved], prev_sink[improved] = (
                        new_cost[improved],
                        other_source,
                        sink,
                    )
            potential += np.where(unvisited, 0.0, cost[sink] - cost)
            path = [sink]
            while prev_sink[path[-1]] >= 0:
                path.append(prev_sink[path[-1]])
            bottleneck = min(
                supply,
                capacity[sink],
                *(flows[prev_sink[node]][prev_source[node]] for node in path[:-1]),
            )
            for node in path:
                flows[node][prev_source[node]] = (
                    flows[node].get(prev_source[node], 0) + bottleneck
                )
            for node in path[:-1]:
                if (
                    remaining_flow := flows[prev_sink[node]].pop(prev_source[node])
                    - bottleneck
                ):
                    flows[prev_sink[node]][prev_source[node]] = remaining_flow
            supply, capacity[sink] = supply - bottleneck, capacity[sink] - bottleneck
    return flows


def _sum_vehicles_by_cell(moves: pd.DataFrame, side: str) -> pd.DataFrame:
    """Return the position and total vehicles of each cell on the ``from`` or ``to`` side of the moves."""
    return moves.groupby(f"{side}_cell").agg(
        place=(f"{side}_place", "first"), vehicles=("vehicles", "sum")
    )


def _match_supply_to_demand(
    distances: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return (supply index, demand index, vehicles) tuples. The side with the smaller total is fully matched."""
    if supply.sum() > demand.sum():
        return [
            (source, sink, vehicles)
            for sink, source, vehicles in _match_supply_to_demand(
                distances.T, demand, supply
            )
        ]
    flows = _solve_min_cost_flow(distances, supply, demand)
    return [
        (source, sink, vehicles)
        for sink, inflows in enumerate(flows)
        for source, vehicles in inflows.items()
    ]


def _optimize_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the optimal moves for the supply and demand covered by a block's current moves."""
    pdfs = list(batches)
    if not pdfs:
        return
    supply, demand = (
        _sum_vehicles_by_cell(pd.concat(pdfs), side) for side in ("from", "to")
    )
    origins = list(supply["place"].items())
    destinations = list(demand["place"].items())
    unused_supply = np.array(supply["vehicles"])
    unmet_demand = np.array(demand["vehicles"])
    distances = _distance_matrix_m(supply, demand)
    moves = []
    for source, sink, vehicles in _match_supply_to_demand(
        distances, unused_supply, unmet_demand
    ):
        moves.append(
            (*origins[source], *destinations[sink], vehicles, distances[source, sink])
        )
        unused_supply[source] -= vehicles
        unmet_demand[sink] -= vehicles
    moves += [
        (*origin, None, None, vehicles, 0.0)
        for origin, vehicles in zip(origins, unused_supply)
        if vehicles
    ]
    moves += [
        (None, None, *dest, vehicles, 0.0)
        for dest, vehicles in zip(destinations, unmet_demand)
        if vehicles
    ]
    yield pd.DataFrame(moves, columns=pdfs[0].columns)


def _build_initial_plan(cells: DataFrame) -> DataFrame:
    """Build a feasible plan by matching supply to demand in cell order (the northwest corner rule)."""
    has_surplus = col("spare") > 0
    running_total = F.sum(F.abs("spare")).over(
        Window.partitionBy(has_surplus).orderBy("cell")
    )
    breakpoints = (
        cells.withColumn("upto", running_total)
        .groupBy("upto")
        .agg(
            F.max(when(has_surplus, struct("cell", "place"))).alias("from"),
            F.max(when(~has_surplus, struct("cell", "place"))).alias("to"),
        )
    )
    desc_window = unpartitioned_window().orderBy(desc("upto"))
    return breakpoints.select(
        *[
            last(side, ignorenulls=True)
            .over(desc_window)[field]
            .alias(f"{side}_{field}")
            for side in ("from", "to")
            for field in ("cell", "place")
        ],
        (col("upto") - lead("upto", 1, 0).over(desc_window)).alias("vehicles"),
        lit(0.0).alias("distance_m"),
    )


def _iter_improved_plans(
    plan: DataFrame, row_count: int, moves_per_block: int
) -> Iterator[tuple[DataFrame, float]]:
    """Yield successively improved plans with their total distance.

    Passes cycle through range partitioning by origin position, by destination position, and salted hash partitioning.
    """
    rng = np.random.default_rng(0)
    for pass_no in count():
        num_blocks = max(2, math.ceil(row_count / moves_per_block))
        if pass_no % 3 == 2:
            repartitioned = plan.repartition(
                num_blocks, "from_cell", "to_cell", lit(pass_no)
            )
        else:
            position = coalesce(
                *(
                    ("to_place", "from_place")
                    if pass_no % 3
                    else ("from_place", "to_place")
                )
            )
            projection = sum(
                position[axis] * weight
                for axis, weight in enumerate(rng.normal(size=3).tolist())
            )
            repartitioned = plan.repartitionByRange(
                num_blocks, projection, "from_cell", "to_cell"
            )
        optimized = repartitioned.mapInPandas(_optimize_block, _MOVE_SCHEMA).groupBy(
            "from_cell", "from_place", "to_cell", "to_place"
        )
        merged = optimized.agg(
            F.sum("vehicles").alias("vehicles"), F.max("distance_m").alias("distance_m")
        )
        plan, row_count, total_m = materialize_with_metrics(
            merged, F.count("*"), expr("sum(vehicles * distance_m)")
        )
        yield plan, total_m


def _sinkhorn_step(
    sellers: pd.DataFrame, softness: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each buyer batch's minimum total cost and its softmin demand per seller, at temperature ``softness``."""
    for buyers in batches:
        cost = _distance_matrix_m(buyers, sellers) + sellers["price"].to_numpy()
        vehicles = buyers["vehicles"].to_numpy()
        weights = np.exp((cost.min(axis=1, keepdims=True) - cost) / softness)
        yield pd.DataFrame(
            {
                "paid": vehicles @ cost.min(axis=1),
                "asked": [vehicles / weights.sum(axis=1) @ weights],
            }
        )


def _iter_lower_bounds(
    buyers: DataFrame, sellers: pd.DataFrame, mean_distance_m: float
) -> Iterator[float]:
    """Yield lower bounds on the total distance of any plan serving all ``buyers``, using Sinkhorn dual prices.

    Each bound is the buyers' total cost (distance plus price) at their cheapest sellers, minus the price of the
    sellers' entire capacity.
    """
    capacity = sellers["vehicles"].to_numpy()
    prev_prices = 0.0
    prices = np.zeros(len(sellers))
    for step in count(1):
        softness = mean_distance_m / step**0.8
        trial_prices = np.maximum(
            prices + min(step / (step + 3), 0.9) * (prices - prev_prices), 0.0
        )
        step_fn = partial(_sinkhorn_step, sellers.assign(price=trial_prices), softness)
        partial_sums = buyers.mapInPandas(step_fn, "paid double, asked array<double>")
        min_cost, demand = (
            np.sum(column, axis=0) for column in zip(*partial_sums.collect())
        )
        yield min_cost - capacity @ trial_prices
        prev_prices = prices
        prices = np.maximum(
            trial_prices + softness * np.log(np.maximum(demand / capacity, 1e-3)), 0.0
        )


def plan_rebalancing_moves(
    classified_cells: DataFrame,
    max_gap: float = MAX_OPTIMALITY_GAP,
    moves_per_block: int = MOVES_PER_BLOCK,
) -> DataFrame:
    """Plan moves from oversupplied to undersupplied cells that cover as much of the deficit as possible.

    The total distance is guaranteed to be within ``max_gap`` of the optimum; ``RuntimeError`` is raised if that cannot
    be proven. Dual prices are held on the driver like model weights: one per cell, regardless of the number of trips.
    """
    position = array(*unit_vector(col("lng"), col("lat"))).alias("place")
    net_supply = expr("total_supply_trips - total_demand_trips AS spare")
    unbalanced = grid.add_centres(
        classified_cells.filter(col("zone_status") != BALANCED)
    )
    cells = unbalanced.select(
        col("h3_cell").alias("cell"), position, net_supply
    ).filter("spare != 0")
    metrics = (
        F.count("*"),
        expr("sum(greatest(spare, 0))"),
        expr("sum(greatest(-spare, 0))"),
    )
    cells, cell_count, surplus, deficit = materialize_with_metrics(
        cells.withColumn("vehicles", F.abs("spare")), *metrics
    )

    is_smaller_side = col("spare") > 0 if surplus <= deficit else col("spare") < 0
    buyers = materialize(
        cells.filter(is_smaller_side).repartition(
            max(2, math.ceil(cell_count / moves_per_block)), "cell"
        )
    )
    sellers = cells.filter(~is_smaller_side).toArrow().to_pandas()
    bounds = None
    lower_bound = 0.0
    for _, (plan, total_m) in zip(
        range(_MAX_PASSES),
        _iter_improved_plans(_build_initial_plan(cells), cell_count, moves_per_block),
    ):
        if total_m > lower_bound * (1 + max_gap):
            bounds = bounds or _iter_lower_bounds(
                buyers, sellers, total_m / min(surplus, deficit)
            )
            lower_bound = max(
                lower_bound, *islice(bounds, _SINKHORN_ITERATIONS_PER_PASS)
            )
        if total_m <= lower_bound * (1 + max_gap):
            return plan.dropna().select(
                "from_cell", "to_cell", "vehicles", "distance_m"
            )
    raise RuntimeError(
        f"The best plan drives {total_m:.0f} m, but only {lower_bound:.0f} m were proven to be needed."
    )
