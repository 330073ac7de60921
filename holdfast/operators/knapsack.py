"""Budget-constrained contact selection, solved as a multiple-choice knapsack problem.

Each client is contacted at most once, at one of the costs determined by its ratings.

1. Spark solves the LP relaxation. Each client's offers become incremental upgrades with
   decreasing marginal value per unit cost, and upgrades across all clients are selected greedily
   until one does not fit the budget. That upgrade's rate is the *shadow price*. The *optimality
   gap*, the shadow price times the remaining budget, bounds any improvement on the greedy
   solution. With a large budget the gap is within tolerance and step 2 is skipped.
2. Swapping a client's offer has a *loss* (its reduced cost): the extra cost valued at the shadow
   price, minus the value added. The swaps in any better solution have a total loss below the gap.
   Also, if the highest contact cost is ``C`` times the GCD of the costs, fewer than ``2 C`` swaps
   suffice, since any larger set has a subset with zero net cost. Spark filters the swaps by both
   bounds, and a small dynamic program finds the best combination.

The data collected in step 2 is bounded by the tier costs, regardless of client count or budget.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.config import BUDGET
from holdfast.functions.constants import typed_literal
from holdfast.operators.ordering import in_order
from holdfast.workspace import materialize


def select_optimal_contacts(
    budget_curve: DataFrame, budget: int = BUDGET, tolerance: float = 1e-9
) -> DataFrame:
    """Select the budget curve rows that maximize total value at a cost strictly below ``budget``.

    The total value is within a relative ``tolerance`` of the optimum.
    """
    offers = materialize(_build_contact_options(budget_curve, budget))
    upgrades = materialize(_convex_hull_steps(offers))
    within_budget = F.col("spend") < budget
    total_cost, total_value, shadow_price = upgrades.agg(
        F.max(F.when(within_budget, F.col("spend")).otherwise(0)),
        F.sum(F.when(within_budget, F.col("rate") * F.col("extra_cost")).otherwise(0)),
        F.max(F.when(~within_budget, F.col("rate"))),
    ).first()

    greedy_solution = (
        upgrades.filter(within_budget)
        .groupBy("client_id")
        .agg(F.max("cost").alias("chosen_cost"))
    )
    clients = offers.join(greedy_solution, "client_id", "left").fillna(0, "chosen_cost")
    if (
        shadow_price is not None
        and shadow_price * (budget - 1 - total_cost) > tolerance * total_value
    ):
        swaps = _find_improving_swaps(
            clients, budget - 1 - total_cost, shadow_price, tolerance * total_value
        )
        new_costs = F.map_from_arrays(
            typed_literal([swap.client_id for swap in swaps], "array<bigint>"),
            typed_literal([swap.cost for swap in swaps], "array<int>"),
        )
        clients = clients.withColumn(
            "chosen_cost", F.coalesce(new_costs[F.col("client_id")], "chosen_cost")
        )
    return (
        clients.select("client_id", "chosen_cost", F.inline("offers"))
        .filter("cost = chosen_cost AND cost > 0")
        .selectExpr(
            "priority",
            "client_id",
            "client_rank",
            "cost AS cost_intervention",
            "value AS expected_value",
        )
    )


def _build_contact_options(budget_curve: DataFrame, budget: int) -> DataFrame:
    """Build each client's offers: its best row at each cost, plus a zero-cost no-contact option."""
    return (
        budget_curve.filter(
            (F.col("expected_value") > 0) & (F.col("cost_intervention") < budget)
        )
        .groupBy("client_id", F.col("cost_intervention").alias("cost"))
        .agg(
            F.expr(
                "min(struct(priority, expected_value AS value, client_rank)) AS best"
            )
        )
        .groupBy("client_id")
        .agg(F.expr("collect_list(struct(cost, best.*)) AS offers"))
        .withColumn(
            "offers",
            F.array_append(
                "offers",
                typed_literal(
                    {"cost": 0, "value": 0.0},
                    "struct<cost int, priority bigint, value double, client_rank string>",
                ),
            ),
        )
    )


def _convex_hull_steps(offers: DataFrame) -> DataFrame:
    """Return each client's upper convex hull steps, with ``spend`` summed by descending ``rate``.

    An offer is on the hull if its incoming slope (value per unit cost) exceeds its outgoing slope.
    """
    slope_sql = "other -> (other.value - value) / (other.cost - cost)"
    previous_cost = F.lag("cost", default=0).over(
        Window.partitionBy("client_id").orderBy("cost")
    )
    steps = (
        offers.select("client_id", "offers", F.inline("offers"))
        .selectExpr(
            "client_id",
            "cost",
            f"array_min(transform(filter(offers, o -> o.cost < cost), {slope_sql})) AS rate",
            f"array_max(transform(filter(offers, o -> o.cost > cost), {slope_sql})) AS rate_beyond",
        )
        .filter("rate > greatest(rate_beyond, 0)")
        .withColumn("extra_cost", F.col("cost") - previous_cost)
    )
    return (
        in_order(steps, [F.desc("rate"), "client_id"])
        .running_totals(spend=F.col("extra_cost"))
        .select("client_id", "cost", "extra_cost", "rate", "spend")
    )


def _find_improving_swaps(
    clients: DataFrame, slack: int, shadow_price: float, abs_tol: float
) -> list[Row]:
    """Find the offer swaps that add the most value within the remaining budget, ``slack``."""
    swaps = materialize(
        clients.selectExpr(
            "client_id",
            "filter(offers, o -> o.cost = chosen_cost)[0] AS chosen",
            "inline(offers)",
        )
        .filter("cost != chosen.cost")
        .withColumn("extra_cost", F.expr("cost - chosen.cost"))
        .withColumn(
            "loss", shadow_price * F.col("extra_cost") - F.expr("value - chosen.value")
        )
        .filter(F.col("loss") < shadow_price * slack - abs_tol)
        .select("loss", "client_id", "cost", "extra_cost")
    )
    cost_deltas = [
        abs(row.extra_cost) for row in swaps.select("extra_cost").distinct().collect()
    ]
    if not cost_deltas:
        return []
    cost_gcd = math.gcd(*cost_deltas)
    ranked = in_order(swaps, ["loss", "client_id"], ["extra_cost"]).running_totals(
        place=F.lit(1)
    )
    candidates = ranked.filter(
        F.col("place") <= 2 * max(cost_deltas) // cost_gcd
    ).collect()
    return _find_best_swap_set(
        sorted(candidates), slack - slack % cost_gcd, shadow_price, abs_tol
    )


def _find_best_swap_set(
    swaps: Sequence[Row], slack: int, shadow_price: float, abs_tol: float
) -> list[Row]:
    """Select at most one swap per client to minimize the optimality gap.

    ``swaps`` must be sorted by ascending loss. The Pareto frontier holds the best swap set for
    each extra cost. Each set is a node in a backtracking tree that stores its last swap and its
    parent node; node 0 is the empty set.
    """
    indices_by_client = defaultdict(list)
    for swap_index, swap in enumerate(swaps):
        indices_by_client[swap.client_id].append(swap_index)

    costs, losses, nodes = np.zeros(1, np.int64), np.zeros(1), np.zeros(1, np.int64)
    tree, node_count = [np.zeros((1, 2), np.int64)], 1
    best_node, best_gap = 0, shadow_price * slack
    for swap_indices in indices_by_client.values():
        if swaps[swap_indices[0]].loss >= best_gap - abs_tol or best_gap <= abs_tol:
            break
        applied_swaps = np.repeat([-1, *swap_indices], len(nodes))
        costs = np.concatenate(
            [costs, *(costs + swaps[i].extra_cost for i in swap_indices)]
        )
        losses = np.concatenate(
            [losses, *(losses + swaps[i].loss for i in swap_indices)]
        )
        keep_idx = np.flatnonzero(losses < best_gap - abs_tol)
        keep_idx = keep_idx[np.lexsort((losses[keep_idx], costs[keep_idx]))]
        gaps = losses[keep_idx] + shadow_price * (slack - costs[keep_idx])
        # Prune dominated swap sets: those for which a cheaper set adds at least as much value.
        non_dominated = gaps < np.minimum.accumulate(np.r_[np.inf, gaps[:-1]])
        keep_idx = keep_idx[non_dominated]
        gaps = gaps[non_dominated]
        costs, losses, applied_swaps, nodes = (
            costs[keep_idx],
            losses[keep_idx],
            applied_swaps[keep_idx],
            nodes[keep_idx % len(nodes)],
        )

        new_idx = np.flatnonzero(applied_swaps >= 0)
        tree.append(np.column_stack([applied_swaps[new_idx], nodes[new_idx]]))
        nodes[new_idx] = node_count + np.arange(len(new_idx))
        node_count += len(new_idx)
        last_feasible_idx = np.searchsorted(costs, slack, side="right") - 1
        if last_feasible_idx >= 0 and gaps[last_feasible_idx] < best_gap:
            best_node = nodes[last_feasible_idx]
            best_gap = gaps[last_feasible_idx]

    selected_swaps, tree = [], np.concatenate(tree)
    while best_node:
        swap_index, best_node = tree[best_node]
        selected_swaps.append(swaps[swap_index])
    return selected_swaps
