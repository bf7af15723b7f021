"""Bin packing for a bounded list of item sizes, using bin completion (Korf, 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It
tries only undominated fillings and backtracks once too much capacity is wasted to improve on the
incumbent solution.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending size order, placing each in the fullest bin it fits in."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size, 0))
        residual, bin_id = (
            residuals.pop(position)
            if position < len(residuals)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(size)
        insort(residuals, (residual - size, bin_id))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Compute the wasted-space lower bound on the bin count, treating small items as divisible."""
    sorted_sizes = sorted(sizes)
    waste = carry = n_consumed = 0
    for large_size in reversed(
        sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]
    ):
        n_fitting = bisect_right(sorted_sizes, capacity - large_size)
        carry += sum(sorted_sizes[n_consumed:n_fitting]) - (capacity - large_size)
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
        n_consumed = n_fitting
    return -(-(sum(sorted_sizes) + waste) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, max_fillings: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, using no more bins than best-fit decreasing.

    The result is optimal unless the search budget is exhausted. The budget is one filling per bin
    plus ``max_fillings``.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"every size must be between 1 and {capacity}")
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    remaining = _RemainingItems(sizes, len(incumbent) + max_fillings)
    total_size = sum(sizes)
    # The bins filled so far, each with the number of fillings tried for it.
    path: list[tuple[Bin, int]] = []
    waste = n_tried = 0
    while len(incumbent) > lower_bound and (
        remaining.fillings_left > 0 or not remaining.sizes
    ):
        if not remaining.sizes:
            incumbent = [items for items, _ in path]
        max_waste = (len(incumbent) - 1) * capacity - total_size - waste
        items = (
            remaining.take_bin(capacity, max_waste, n_tried) if max_waste >= 0 else None
        )
        if items:
            path.append((items, n_tried + 1))
            waste, n_tried = waste + capacity - sum(items), 0
        elif path:
            items, n_tried = path.pop()
            remaining.put(items)
            waste -= capacity - sum(items)
        else:
            break
    return incumbent


class _RemainingItems:
    """Multiset of the items not yet assigned to a bin."""

    def __init__(self, sizes: Iterable[int], max_fillings: int):
        self._counts = Counter(sizes)
        self.sizes = sorted(self._counts)
        self.fillings_left = max_fillings

    def take_bin(self, capacity: int, max_waste: int, n_skipped: int) -> Bin | None:
        """Remove and return the largest item and its next filling, or None if there is none."""
        largest = self.sizes[-1]
        self._take([largest])
        fillings = self._undominated_fillings(capacity - largest, max_waste)
        filling = next(islice(fillings, n_skipped, None), None)
        if filling is None:
            self.put([largest])
            return None
        self._take(filling)
        return (largest, *filling)

    def put(self, items: Iterable[int]) -> None:
        for size in items:
            if not self._counts[size]:
                insort(self.sizes, size)
            self._counts[size] += 1

    def _take(self, items: Iterable[int]) -> None:
        for size in items:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def _undominated_fillings(self, residual: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated fillings, fullest first, breaking ties in favor of larger items."""
        if self._counts[residual]:
            yield (residual,)
            return
        sizes = self.sizes[: bisect_right(self.sizes, residual)]
        # Bit t of subset_sums[n] is set if items of the n smallest sizes can sum to t.
        subset_sums, mask = [1], (2 << residual) - 1
        for size in sizes:
            reachable = subset_sums[-1]
            for _ in range(
                min(self._counts[size], residual // size) if reachable < mask else 0
            ):
                reachable |= reachable << size & mask
            subset_sums.append(reachable)

        def find_subsets(target: int, n_sizes: int) -> Iterator[Bin]:
            if target == 0:
                yield ()
            for i in reversed(range(bisect_right(sizes, target, hi=n_sizes))):
                if not subset_sums[i + 1] >> target & 1:
                    return
                for copies in range(
                    min(self._counts[sizes[i]], target // sizes[i]), 0, -1
                ):
                    if subset_sums[i] >> (remainder := target - copies * sizes[i]) & 1:
                        yield from (
                            (sizes[i],) * copies + tail
                            for tail in find_subsets(remainder, i)
                        )

        for waste in range(min(max_waste, residual) + 1):
            for filling in find_subsets(residual - waste, len(sizes)):
                self.fillings_left -= 1
                if self.fillings_left < 0:
                    return
                if not self._is_dominated(filling, waste):
                    yield filling

    def _is_dominated(self, filling: Bin, waste: int) -> bool:
        """Return whether an unused item can be added, or can replace a subset no larger than it."""
        multi_item_sums, subset_sums = set(), set()
        for size in filling:
            multi_item_sums |= {total + size for total in subset_sums}
            subset_sums |= multi_item_sums | {size}
        size_ranges = [(size + 1, size + waste) for size in {0, *filling}]
        size_ranges += [(total, total + waste) for total in multi_item_sums]
        used_counts = Counter(filling)
        return any(
            self._counts[size] > used_counts[size]
            for low, high in size_ranges
            for size in self.sizes[
                bisect_left(self.sizes, low) : bisect_right(self.sizes, high)
            ]
        )
