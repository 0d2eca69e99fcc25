"""Pack one pool of items using bin completion (Korf, 2002 and 2003), a branch-and-bound search over whole bins."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = Sequence[int]


def pack_sizes(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within a search budget of ``steps``.

    The result is never worse than best-fit decreasing, and is optimal if the budget is not exhausted.
    """
    full_bins = [[size] for size in sizes if size == capacity]
    return (
        full_bins
        + _BinCompletionSearch(
            [size for size in sizes if size < capacity], capacity, steps
        ).run()
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough residual capacity."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        if index == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[index]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return bins


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total size plus unavoidable waste for items over half a bin."""
    sorted_sizes = sorted(sizes)
    waste = small_total = small_index = 0
    for size in reversed(sorted_sizes):
        residual = capacity - size
        if residual >= size:
            break
        while sorted_sizes[small_index] <= residual:
            small_total += sorted_sizes[small_index]
            small_index += 1
        waste = waste + max(0, residual - small_total)
        small_total = max(0, small_total - residual)
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search in which each level completes the bin containing the largest remaining item.

    Each completion generator removes its items from ``stock`` before yielding and restores them when resumed.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = sum(sizes)
        self.stock = Counter(sizes)
        self.in_stock = sum(1 << size for size in self.stock)
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self.bound = bin_count_lower_bound(sizes, capacity)

    def run(self) -> list[Bin]:
        """Run the search and return the best packing found."""
        path, stack = [], [self._fillings(wasted=0)]
        next_heuristic_depth = self.bound // 2
        while stack and self.steps > 0 and len(self.incumbent) > self.bound:
            del path[len(stack) - 1 :]
            completion, wasted = next(stack[-1], (None, None))
            if completion is None:
                stack.pop()
                continue
            path.append(completion)
            # Pack the remaining items by best fit, more often at greater depth, to tighten the upper bound early.
            if len(path) > next_heuristic_depth or not self.in_stock:
                candidate = path + best_fit_decreasing(
                    self.stock.elements(), self.capacity
                )
                self.incumbent = min(self.incumbent, candidate, key=len)
                next_heuristic_depth = len(path) + max(0, self.bound - len(path)) // 4
            if self.in_stock:
                stack.append(self._fillings(wasted))
        return self.incumbent

    def _fillings(self, wasted: int) -> Iterator[tuple[Bin, int]]:
        """Yield undominated completions for the largest item, fullest first, while they could beat the incumbent."""
        largest = self.in_stock.bit_length() - 1
        self._restock(largest, -1)
        failed_limits = {}
        for slack in range(self.capacity - largest + 1):
            if wasted + slack > (len(self.incumbent) - 1) * self.capacity - self.total:
                break
            for subset in self._subsets(
                self.capacity - largest - slack, largest, failed_limits
            ):
                if not self._dominated(subset, slack):
                    yield (largest, *subset), wasted + slack
        self._restock(largest, 1)

    def _subsets(
        self, target: int, limit: int, failed_limits: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield subsets of sizes up to ``limit`` that sum to ``target``, memoizing failures in ``failed_limits``."""
        if target == 0:
            yield ()
            return
        limit = min(limit, target)
        failed_limit = failed_limits.get(target, 0)
        found = False
        size = limit + 1
        while (
            self.steps > 0
            and (size := (self.in_stock & (1 << size) - 1).bit_length() - 1)
            > failed_limit
        ):
            for count in range(min(self.stock[size], target // size), 0, -1):
                self.steps -= 1
                for subset in self._subsets(
                    target - count * size, size - 1, failed_limits
                ):
                    found = True
                    self._restock(size, -count)
                    yield (size,) * count + subset
                    self._restock(size, count)
        if not found:
            failed_limits[target] = max(limit, failed_limit)

    def _dominated(self, sizes: Bin, slack: int) -> bool:
        """Check if an unpacked item can replace several items exactly, or be added or swapped in to reduce slack."""
        subset_sums, multi_item_sums = 1, 0
        for size in sizes:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        improving_swaps = (
            subset_sums << gain & self.in_stock for gain in range(1, slack + 1)
        )
        return bool(multi_item_sums & self.in_stock) or any(improving_swaps)

    def _restock(self, size: int, delta: int) -> None:
        previous_count = self.stock[size]
        self.stock[size] = previous_count + delta
        if not previous_count or not previous_count + delta:
            self.in_stock ^= 1 << size
