"""Bin packing by Korf's bin completion (2002): a branch-and-bound search that fills one whole bin per step."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

# Step budget: a base amount plus an amount per item. A search that finishes within budget is provably optimal.
BASE_STEPS, STEPS_PER_ITEM = 100_000, 40

Bin = list[int]


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack ``sizes`` (each 1 to ``capacity``) into the fewest bins found, never more than best-fit decreasing uses."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"sizes must be from 1 to {capacity}")
    return _BinCompletionSearch(sizes, capacity).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        if (idx := bisect_left(residuals, size)) < len(residuals):
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return bins


class _BinCompletionSearch:
    """Depth-first search. Equal-sized items are interchangeable, so duplicate documents add no branches."""

    def __init__(self, sizes: Sequence[int], capacity: int):
        self.capacity, self.total = capacity, sum(sizes)
        self.steps = BASE_STEPS + STEPS_PER_ITEM * len(sizes)
        self.best = best_fit_decreasing(sizes, capacity)
        # Track unpacked items as a count per size, plus the distinct sizes as a sorted list and as a bitset.
        self.left = Counter(sizes)
        self.sizes = sorted(self.left)
        self.size_bits = sum(1 << size for size in self.sizes)
        self.fewest = max(
            -(-self.total // capacity), sum(2 * size > capacity for size in sizes)
        )

    def run(self) -> list[Bin]:
        path, total_waste, max_depth = [], 0, 0
        stack = [self._completions(total_waste)]
        while stack and len(self.best) > self.fewest and self.steps > 0:
            if (completion := next(stack[-1], None)) is not None:
                path.append(completion)
                total_waste += self.capacity - sum(completion)
                stack.append(self._completions(total_waste))
                if self.sizes and self.steps > 0:
                    continue
            if len(path) > max_depth or not self.sizes:
                max_depth = len(path)
                self._finish_by_best_fit(path)
            stack.pop()
            total_waste -= self.capacity - sum(path.pop()) if path else 0
        return self.best

    def _finish_by_best_fit(self, path: list[Bin]) -> None:
        self.steps -= self.left.total()
        remaining_bins = best_fit_decreasing(self.left.elements(), self.capacity)
        if len(path) + len(remaining_bins) < len(self.best):
            self.best = path + remaining_bins

    def _completions(self, total_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest unpacked item, fullest first.

        A bin's items stay marked as packed until the generator resumes. Bins that waste too much space to improve
        on the incumbent solution by at least one bin are pruned.
        """
        if not self.sizes:
            return
        largest = self.sizes[-1]
        self._take(largest, 1)
        residual = self.capacity - largest
        for target_sum in range(residual, -1, -1):
            if (
                self.steps <= 0
                or total_waste + residual - target_sum
                > (len(self.best) - 1) * self.capacity - self.total
            ):
                break
            if target_sum == 0 or (self.sizes and target_sum >= self.sizes[0]):
                for subset in self._fillings(target_sum, largest):
                    if not self._is_dominated(subset, residual - target_sum):
                        yield [largest, *subset]
        self._put_back(largest, 1)

    def _fillings(self, target_sum: int, max_size: int) -> Iterator[Bin]:
        """Yield every subset of items no larger than ``max_size`` that sums to ``target_sum``, largest items first."""
        if target_sum == 0:
            yield []
            return
        while self.steps > 0 and (
            idx := bisect_right(self.sizes, min(target_sum, max_size))
        ):
            self.steps -= 1
            size = self.sizes[idx - 1]
            min_size = self.sizes[0]
            if -(-target_sum // size) * min_size > target_sum:
                return
            for count in range(min(self.left[size], target_sum // size), 0, -1):
                if (remainder := target_sum - count * size) == 0 or (
                    remainder >= min_size and size > min_size
                ):
                    self._take(size, count)
                    for subset in self._fillings(remainder, size - 1):
                        yield [size] * count + subset
                    self._put_back(size, count)
            max_size = min(size - 1, target_sum - min_size)

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added, or swapped for some items without reducing the bin's load."""
        self.steps -= len(subset)
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        dominating_sizes = multi_item_sums | (
            _dilate_bits(multi_item_sums << 1 | single_item_sums << 1 | 2, waste)
            if waste
            else 0
        )
        return bool(dominating_sizes & self.size_bits)

    def _take(self, size: int, count: int) -> None:
        self.left[size] -= count
        if not self.left[size]:
            del self.sizes[bisect_left(self.sizes, size)]
            self.size_bits ^= 1 << size

    def _put_back(self, size: int, count: int) -> None:
        if not self.left[size]:
            insort(self.sizes, size)
            self.size_bits ^= 1 << size
        self.left[size] += count


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` set bits, extending towards the most significant bit."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        bits |= bits << shift
        current_width += shift
    return bits
