"""Bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002) within a single task.

The search fills one bin at a time, starting from the largest remaining item, and branches over that bin's undominated
completions. Items are positive integer sizes. Sets of sizes are stored as bitsets in Python integers.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return bins


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus the unavoidable waste beside large items."""
    counts = Counter(sizes)
    waste = carry = 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(counts.elements()) + waste) // capacity)


class _SearchState:
    """The unpacked items and the remaining search step budget."""

    def __init__(self, sizes: list[int], steps: int):
        self.counts = Counter()
        self.present = 0
        self.steps = steps
        self.put_back(sizes)

    def take(self, sizes: Bin) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def put_back(self, sizes: Bin) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size

    def _largest_up_to(self, max_size: int) -> int:
        return (self.present & (2 << max_size) - 1).bit_length() - 1

    def _fillings(
        self, residual: int, max_size: int, min_waste: int, max_waste: int
    ) -> Iterator[Bin]:
        """Yield sets of items up to ``max_size`` that fill ``residual`` within the waste bounds, larger items first.

        The yielded items stay removed from the search state until the generator resumes.
        """
        size = self._largest_up_to(min(max_size, residual - min_waste))
        smallest = (self.present & -self.present).bit_length() - 1
        while size > 0 and self.steps > 0:
            if max_waste < residual - size < smallest:
                # Skip sizes whose leftover space exceeds the waste limit but cannot fit another item.
                size = self._largest_up_to(residual - smallest)
                continue
            for copies in range(
                min(self.counts[size], (residual - min_waste) // size), 0, -1
            ):
                self.steps -= 1
                items = [size] * copies
                self.take(items)
                for rest in self._fillings(
                    residual - size * copies, size - 1, min_waste, max_waste
                ):
                    yield items + rest
                self.put_back(items)
            size = self._largest_up_to(size - 1)
        if residual <= max_waste:
            yield []

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added, or replace one or more smaller items, and still fit."""
        single_sizes = subset_sums = 0
        for size in completion:
            subset_sums |= (subset_sums | single_sizes) << size
            single_sizes |= 1 << size
        dominating_sizes = (subset_sums | single_sizes | 1) << 1 if waste else 0
        covered = 1
        while covered < waste:
            shift = min(covered, waste - covered)
            dominating_sizes = dominating_sizes | dominating_sizes << shift
            covered = covered + shift
        return bool((dominating_sizes | subset_sums) & self.present)

    def completions(
        self, capacity: int, max_waste: int, tolerance: int
    ) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, in increasing waste bands starting with 0..``tolerance``."""
        largest = self.present.bit_length() - 1
        residual = capacity - largest
        band_min = 0
        band_max = tolerance
        self.take([largest])
        while band_min <= min(max_waste, residual):
            for completion in self._fillings(
                residual, largest, band_min, min(band_max, max_waste)
            ):
                if not self._dominated(completion, residual - sum(completion)):
                    yield [largest, *completion]
            band_min = band_max + 1
            band_max = 2 * band_max + 2
        self.put_back([largest])


def _branch_and_bound(
    best: list[Bin], state: _SearchState, capacity: int, min_bins: int, tolerance: int
) -> list[Bin]:
    """Run a depth-first search for packings with fewer bins than the incumbent, and return the best."""
    total_size = sum(state.counts.elements())
    num_remaining = state.counts.total()
    bins, waste, heuristic_threshold = [], 0, num_remaining // 2

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - waste

    stack = [state.completions(capacity, get_waste_budget(), tolerance)]
    while stack and len(best) > min_bins and state.steps > 0:
        if len(bins) == len(stack):
            removed_bin = bins.pop()
            waste, num_remaining = waste - capacity + sum(
                removed_bin
            ), num_remaining + len(removed_bin)
        if (next_bin := next(stack[-1], None)) is None:
            stack.pop()
            continue
        bins.append(next_bin)
        waste, num_remaining = waste + capacity - sum(next_bin), num_remaining - len(
            next_bin
        )
        if num_remaining <= heuristic_threshold:
            best = min(
                best,
                bins + best_fit_decreasing(state.counts.elements(), capacity),
                key=len,
            )
            heuristic_threshold = num_remaining // 2
        if num_remaining and get_waste_budget() >= 0:
            stack.append(state.completions(capacity, get_waste_budget(), tolerance))
    return best


def pack_bins(sizes: list[int], capacity: int, steps: int) -> list[Bin]:
    """Return the best packing found within ``steps`` search steps. It is optimal if the search finishes early.

    Best-fit decreasing provides the initial incumbent, and completes the partial packing each time the number of
    remaining items halves. A branch is pruned once its waste rules out a packing with one bin fewer.
    Trying the tightest bins first can exhaust small items too early, so if the search does not finish in half the
    steps, it restarts and prefers large items among all bins that waste no more than the incumbent's average.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    tolerance = 0
    for _ in range(2):
        state = _SearchState(sizes, steps // 2)
        best = _branch_and_bound(best, state, capacity, min_bins, tolerance)
        if state.steps > 0 or len(best) == min_bins:
            break
        tolerance = capacity - sum(sizes) // len(best)
    return best
