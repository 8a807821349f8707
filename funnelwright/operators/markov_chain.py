"""Markov chain removal effects: the probability flow from start to goal through each state.

With N[a, b] the expected number of visits to b from a, a walk visits state c with probability
N[start, c] / N[c, c] and then reaches the goal with probability N[c, goal]. Their product is the
probability lost by removing c, so solving the chain once gives every removal effect.

N is the fixed point of N <- I + PN, where P is the transition matrix. Each iteration joins the
sparse transitions with N, whose rows are split into column blocks (`band`), so it costs
O(transitions * states) and collects nothing to the driver. A column's remaining error is at most
its diagonal entry times the probability that a walk has not been absorbed. Iteration continues
until that probability is below TOLERANCE for every starting state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, get, lit

from funnelwright.functions.columns import flag
from funnelwright.operators.ordered import assign_range_blocks, with_running_aggregate
from funnelwright.operators.skew import detect_hot_keys, salted_lookup_join
from funnelwright.session import shuffle_partitions
from funnelwright.sources.scratch import materialise

TOLERANCE = 1e-11
MAX_ITERATIONS = 2000

_BLOCK_WIDTH = 16
_CONVERGENCE_CHECK_INTERVAL = 8
_VISIT_COLUMNS = [f"visits_{offset}" for offset in range(_BLOCK_WIDTH)]


def compute_state_flows(
    transition_counts: DataFrame,
    start: str,
    goal: str,
    failure_state: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return (`state`, `flow`): the probability of reaching `goal` from `start` via each state.

    `transition_counts` has a `count` per `source` and `target`, and every walk is absorbed in
    `goal` or `failure_state`. States with zero flow may be omitted. Raises ArithmeticError if the
    chain does not converge within `max_iterations`.
    """
    transitions = materialise(_transition_probabilities(transition_counts), "markov")
    states = materialise(_index_states(transitions), "markov")
    offset_masks = [col("place") == offset for offset in range(_BLOCK_WIDTH)]
    identity_cols = [
        mask.cast("double").alias(name)
        for mask, name in zip(offset_masks, _VISIT_COLUMNS)
    ]
    # A zero-weight self-loop on each state marks where to add the identity matrix's diagonal.
    self_loops = states.select(
        "state", col("state").alias("target"), lit(0.0), "band", "place"
    )
    terms = self_loops.toDF(*transitions.columns, "own_band", "place").unionByName(
        transitions, True
    )
    terms = materialise(terms, "markov")
    is_diagonal_block = col("band") == col("own_band")
    visit_sums = [
        F.sum(col("weight") * col(name) + flag(is_diagonal_block & mask)).alias(name)
        for mask, name in zip(offset_masks, _VISIT_COLUMNS)
    ]
    hot_targets = detect_hot_keys(terms, "target")

    visits = states.select("state", "band", *identity_cols)
    for _ in range(0, max_iterations, _CONVERGENCE_CHECK_INTERVAL):
        # Blocks are independent, so iterations need no shuffle if the transitions can be broadcast.
        visits = visits.repartition(
            shuffle_partitions(transition_counts.sparkSession), "band"
        )
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            joined = salted_lookup_join(
                terms,
                visits.withColumnRenamed("state", "target"),
                "target",
                hot=hot_targets,
            )
            visits = joined.groupBy(col("source").alias("state"), "band").agg(
                *visit_sums
            )
        visits = materialise(visits, "markov")
        absorption_probs = _select_matrix_entries(
            visits, states.filter(col("state").isin(goal, failure_state))
        )
        converged = (
            absorption_probs.groupBy("origin")
            .sum("visits")
            .filter(col("sum(visits)") >= 1 - TOLERANCE)
        )
        if states.join(converged, col("state") == col("origin"), "left_anti").isEmpty():
            return _flows_from_visits(visits, states, start, goal)
    raise ArithmeticError(
        f"the chain did not converge to {TOLERANCE} in {max_iterations} passes"
    )


def _transition_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Return each transition's `weight`, excluding self-loops as they do not affect absorption."""
    transitions = transition_counts.filter(col("source") != col("target"))
    source_totals = transitions.groupBy("source").agg(
        F.sum("count").alias("departures")
    )
    weight = col("count") / col("departures")
    return salted_lookup_join(transitions, source_totals, "source").select(
        "source", "target", weight.alias("weight")
    )


def _index_states(transitions: DataFrame) -> DataFrame:
    """Map each `state` to its column of N, as a block index (`band`) and an offset (`place`)."""
    states = transitions.select(
        explode(array("source", "target")).alias("state")
    ).distinct()
    range_blocks = materialise(
        assign_range_blocks(states.withColumn("all", lit(0)), "all", ["state"]),
        "markov",
    )
    index = col("so_far") - 1
    return with_running_aggregate(
        range_blocks, "all", ["state"], F.sum, {"so_far": lit(1)}
    ).select(
        "state",
        floor(index / _BLOCK_WIDTH).alias("band"),
        (index % _BLOCK_WIDTH).alias("place"),
    )


def _select_matrix_entries(
    visits: DataFrame, target_states: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Return the expected `visits` from each `origin` to each `state` in `target_states`."""
    joined = visits.withColumnRenamed("state", "origin").join(
        target_states, ["band", *extra_join_keys]
    )
    entry = get(array(*_VISIT_COLUMNS), col("place").cast("int"))
    return joined.select("origin", "state", entry.alias("visits"))


def _flows_from_visits(
    visits: DataFrame, states: DataFrame, start: str, goal: str
) -> DataFrame:
    state = col("state")
    from_start = _select_matrix_entries(visits.filter(state == start), states).drop(
        "origin"
    )
    diagonal = _select_matrix_entries(
        visits, states.withColumn("origin", state), "origin"
    ).drop("origin")
    to_goal = _select_matrix_entries(visits, states.filter(state == goal)).drop("state")
    return (
        from_start.join(diagonal.toDF("state", "returns"), "state")
        .join(to_goal.toDF("state", "chance"), "state")
        .select("state", (col("visits") / col("returns") * col("chance")).alias("flow"))
    )
