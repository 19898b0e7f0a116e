"""Assign a bounded sequence of one device's moves to registers, and estimate the traffic masked by those moves.

The readings between two moves form a *segment*; move ``m`` goes from segment ``m`` to segment ``m + 1``. A segment's
*level* is the sum of the preceding moves, so two segments on the same register differ in level only by the traffic
during the moves between them. Arrays have one row per move or segment, and one column per counter.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Maximum gap, in moves and in days, across which a register can still be matched.
MAX_LINK_MOVES = 128
MAX_LINK_DAYS = 14
NO_LINK = -1

# A link's cost approaches this value as the link becomes less plausible.
NEW_REGISTER_COST = 3.0
_MAX_STATES = 16

# A jump and return this many times the net change is treated as a spike, and gets a multiple of the normal tolerance.
_SPIKE_CONTRAST, _SPIKE_LEEWAYS = 10, 4

# Maximum fraction of an episode's traffic that can be negative and still count as noise.
_MAX_NOISE = 0.1


class Moves(NamedTuple):
    """Per-move arrays for one device.

    ``usual`` is the expected traffic, ``leeway`` its maximum deviation, and ``direction`` is 1 or -1. ``days`` is
    the move's time, and ``is_step`` flags moves that could be normal traffic; these two are one-dimensional.
    """

    jumps: np.ndarray
    usual: np.ndarray
    leeway: np.ndarray
    direction: np.ndarray
    in_backward_run: np.ndarray
    days: np.ndarray
    is_step: np.ndarray


class Episode(NamedTuple):
    """Moves spanned by overlapping links, with each segment's register and each move's traffic (NaN if unknown)."""

    moves: slice
    registers: np.ndarray
    traffic: np.ndarray


def find_episodes(moves: Moves) -> Iterator[Episode]:
    """Yield the episodes in ``moves`` with their register assignments and traffic estimates.

    Register 0 is the one an episode ends on, and the others are numbered in order of appearance. Episodes of more
    than ``MAX_LINK_MOVES`` moves number them by level instead, which is consistent across any part of the episode.
    """
    links = np.array(find_min_cost_links(_compute_link_costs(moves)))
    segments = np.arange(len(links))
    # The earliest link target from each segment onwards. Episode boundaries are the segments that no link crosses.
    earliest_target = np.minimum.accumulate(
        np.where(links == NO_LINK, segments, links)[::-1]
    )[::-1]
    boundaries = np.flatnonzero(np.append(earliest_target[1:], len(links)) >= segments)
    for first, last in zip(boundaries, boundaries[1:]):
        if last - first > 1:
            episode_moves = Moves(*(values[first:last] for values in moves))
            episode_links = np.maximum(links[first : last + 1] - first, NO_LINK)
            registers = _number_registers(
                episode_links, _prefix_sums(episode_moves.jumps)
            )
            yield Episode(
                slice(first, last),
                registers,
                _estimate_traffic(episode_moves, episode_links, registers),
            )


def find_min_cost_links(
    costs: Sequence[Mapping[int, float]], max_states: int = _MAX_STATES
) -> list[int]:
    """Return each segment's predecessor, or ``NO_LINK``, minimising the total cost.

    ``costs[segment]`` maps candidate predecessors to link costs, and each predecessor is used at most once. The
    dynamic programming state is the set of segments still available as predecessors. The result is exact as long
    as there are at most ``max_states`` states.
    """
    last_successor = {
        earlier: segment
        for segment, candidates in enumerate(costs)
        for earlier in candidates
    }
    states = {frozenset(): (0.0, None)}
    for segment, candidates in enumerate(costs):
        next_states = {}
        for tails, (cost, path) in states.items():
            for link in (*sorted(tails & candidates.keys()), NO_LINK):
                state = frozenset(
                    tail
                    for tail in (*tails, segment)
                    if tail != link and last_successor.get(tail, 0) > segment
                )
                total_cost = cost + candidates.get(link, NEW_REGISTER_COST)
                if state not in next_states or total_cost < next_states[state][0]:
                    next_states[state] = total_cost, (link, path)
        states = dict(
            heapq.nsmallest(
                max_states, next_states.items(), key=lambda item: item[1][0]
            )
        )
    links, [(_, path)] = [], states.values()
    while path:
        link, path = path
        links.append(link)
    return links[::-1]


def _compute_link_costs(moves: Moves) -> list[dict[int, float]]:
    """Return the cost of each segment's feasible links.

    A link is feasible if traffic can explain the level difference. Its cost grows with the deviation from the
    expected traffic.
    """
    later, skipped = np.nonzero(
        np.arange(len(moves.jumps) + 1)[:, None] > np.arange(MAX_LINK_MOVES)
    )
    earlier = later - skipped - 1

    def sum_between(values: np.ndarray) -> np.ndarray:
        sums = _prefix_sums(values)
        return (sums[later] - sums[earlier]).astype(float)

    direction = moves.direction[later - 1]
    delta, jump_out, jump_back = (
        direction * 1.0 * change
        for change in (sum_between(moves.jumps), *moves.jumps[[earlier, later - 1]])
    )
    deviation = np.abs(np.abs(delta) - sum_between(moves.usual)) / np.sqrt(
        sum_between(moves.leeway**2).clip(min=1)
    )
    is_forward = (delta >= 0).all(axis=1)
    can_continue = moves.is_step & (
        (np.sign(moves.jumps) != -moves.direction) | moves.in_backward_run
    ).all(axis=1)

    # A register switch requires the counter to leave the range covered by the link and return from outside it.
    is_switch = np.all(
        [((jump < 0) | (jump > delta)).any(axis=1) for jump in (jump_out, jump_back)],
        axis=0,
    )
    is_switch &= sum_between(~can_continue) > 0
    contrast = (
        np.minimum(np.abs(jump_out), np.abs(jump_back))
        / np.maximum(np.abs(delta), moves.leeway[earlier])
    ).max(axis=1)
    is_switch &= moves.days[later - 1] - moves.days[earlier] <= np.where(
        contrast > 1, MAX_LINK_DAYS, 1
    )
    is_spike = (skipped == 1) & (contrast > _SPIKE_CONTRAST)
    within_tolerance = np.where(
        is_spike,
        deviation.max(axis=1) <= _SPIKE_LEEWAYS,
        is_forward & (deviation.max(axis=1) <= 1),
    )
    is_feasible = np.where(
        skipped > 0, is_switch & within_tolerance, can_continue[earlier]
    )

    # Penalise links that skip a segment at an intermediate level, which would split one register in two.
    distances = np.full((len(moves.jumps) + 1, MAX_LINK_MOVES), np.inf)
    distances[later, skipped] = np.where(
        is_feasible & is_forward, delta.sum(axis=1) + skipped / MAX_LINK_MOVES, np.inf
    )
    skips_closer_segment = (distances > np.minimum.accumulate(distances, axis=1))[
        later, skipped
    ]
    penalty = (
        (deviation**2).sum(axis=1)
        + np.log1p(skipped) / 50
        + 2 * (skips_closer_segment | ~is_forward)
    )
    link_costs = NEW_REGISTER_COST * penalty / (1 + penalty)

    costs: list[dict[int, float]] = [{} for _ in range(len(moves.jumps) + 1)]
    for segment, link, cost in zip(
        *(values[is_feasible].tolist() for values in (later, earlier, link_costs))
    ):
        costs[segment][link] = cost
    return costs


def _number_registers(links: np.ndarray, levels: np.ndarray) -> np.ndarray:
    roots = np.arange(len(links))
    for segment in np.flatnonzero(links != NO_LINK):
        roots[segment] = roots[links[segment]]
    unique_roots, registers = np.unique(roots, return_inverse=True)
    sort_key = (
        levels[unique_roots].sum(axis=1, dtype=float)
        if len(links) > MAX_LINK_MOVES + 1
        else unique_roots != roots[-1]
    )
    return np.argsort(np.argsort(sort_key, kind="stable"))[registers]


def _estimate_traffic(
    moves: Moves, links: np.ndarray, registers: np.ndarray
) -> np.ndarray:
    """Estimate the traffic during each move.

    Registers normally count the same traffic at fixed offsets. If no offsets fit and the registers advance at
    different rates, each register's own deltas are used instead.
    """
    levels = _prefix_sums(moves.jumps)
    cumulative_expected = _prefix_sums(moves.usual + 1e-3)
    linked = np.flatnonzero(links != NO_LINK)
    deltas = levels[linked] - levels[links[linked]]
    direction = np.sign(2 * np.sign(deltas).sum(axis=0) + moves.direction[0])
    counters = zip(
        (moves.jumps * direction).T,
        np.diff(cumulative_expected, axis=0).clip(min=1e-3).T,
    )
    flows = np.column_stack(
        [_remove_offsets(jumps, expected, registers) for jumps, expected in counters]
    )

    expected_deltas = (
        cumulative_expected[linked] - cumulative_expected[links[linked]]
    ).sum(axis=1)
    no_offsets_fit = -flows[flows < 0].sum(dtype=float) > _MAX_NOISE * np.abs(
        flows
    ).sum(dtype=float)
    if no_offsets_fit and _rates_differ(
        registers[linked], np.abs(deltas).sum(axis=1), expected_deltas
    ):
        register_traffic = np.full(flows.shape, np.nan)
        register_traffic[linked - 1] = np.abs(deltas)
        return register_traffic
    # Remaining negative flows are noise. Smooth them out between the main register's readings, which are preserved.
    totals = _prefix_sums(flows)
    main_totals = np.where((registers == registers[-1])[:, None], totals, np.inf)
    upper_bounds = np.minimum.accumulate(main_totals[::-1])[::-1]
    return np.diff(np.maximum.accumulate(np.minimum(totals, upper_bounds)), axis=0)


def _remove_offsets(
    jumps: np.ndarray, expected: np.ndarray, registers: np.ndarray
) -> np.ndarray:
    """Subtract register offsets from one counter's jumps.

    Offsets are fitted to keep the flows closest to the expected traffic and, where possible, non-negative.
    """
    if (jumps >= 0).all():
        return jumps
    _, first_segments = np.unique(registers, return_index=True)
    offsets = (_prefix_sums(jumps) - _prefix_sums(expected).astype(np.int64))[
        first_segments
    ]
    flows = jumps - np.diff(offsets[registers])
    # Raising a register's offset decreases the flow of its incoming moves and increases that of its outgoing moves.
    incidence = [
        np.diff((registers == register).astype(np.int8))
        for register in range(len(first_segments))
    ]
    for _ in range(50):
        previous_flows = flows
        for signs in incidence:
            shift = (signs @ (flows / expected - 1)) / (np.abs(signs) @ (1 / expected))
            lower = -flows[signs < 0].min(initial=2**53)
            upper = flows[signs > 0].min(initial=2**53)
            flows = flows - signs * np.int64(
                round(
                    min(max(shift, lower), upper)
                    if lower <= upper
                    else (lower + upper) / 2
                )
            )
        if (flows == previous_flows).all():
            break
    return flows


def _rates_differ(
    registers: np.ndarray, deltas: np.ndarray, expected_deltas: np.ndarray
) -> bool:
    """Return whether one frequently recurring register advances more than twice as fast as another."""
    link_counts = np.bincount(registers)
    expected_totals = np.bincount(registers, expected_deltas)
    recurring = np.flatnonzero(
        (link_counts > max(1, link_counts.max() / 2))
        & (expected_totals > expected_totals.max() / 2)
    )
    rates_by_register = [
        (deltas / expected_deltas)[registers == register] for register in recurring
    ]
    min_median_rate = min(
        (np.quantile(rates, 0.5, method="higher") for rates in rates_by_register),
        default=np.inf,
    )
    return any(
        np.quantile(rates, 0.5, method="lower") > 2 * min_median_rate
        for rates in rates_by_register
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Convert per-move values to per-segment cumulative sums, starting at zero.

    Integer overflow wraps around, so a small difference between two very large levels is still exact.
    """
    return np.cumsum(np.concatenate([np.zeros_like(values[:1]), values]), axis=0)
