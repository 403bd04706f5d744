"""Quintile bins as the exported scores define them.

For ``n`` sorted values ``v[0..n-1]`` the quintile edge ``k`` sits at position
``p = (n-1)k/5``: ``edge = v[floor(p)] + (p - floor(p)) * (v[floor(p)+1] - v[floor(p)])``.
Bins are closed on the right and the first bin includes the minimum, so a
value's bin is 1 plus the number of inner edges strictly below it.

Because every scored value belongs to the population, a value ``x`` lies above
edge ``k`` exactly when ``x > v[floor((n-1)k/5)]``. Scores therefore need only
four order statistics per metric - no per-row rank, no join back - and for a
value with lowest 1-based rank ``r`` they equal the integer formula
``bin(r, n) = max(1, ceil(5(r-1)/(n-1)))``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

QUINTILES = 5


def edge_positions(n: int, q: int = QUINTILES) -> list[tuple[int, int, float]]:
    """For k = 0..q: (k, floor position, fractional part) of edge k over n values."""
    out = []
    for k in range(q + 1):
        num = (n - 1) * k
        fl = num // q
        out.append((k, fl, num / q - fl))
    return out


def needed_positions(n: int, q: int = QUINTILES) -> list[int]:
    """0-based sorted positions whose values determine all q+1 edges."""
    pos = set()
    for _, fl, frac in edge_positions(n, q):
        pos.add(fl)
        if frac > 0 and fl + 1 < n:
            pos.add(fl + 1)
    return sorted(pos)


def edges_from_values(n: int, values: dict[int, float], q: int = QUINTILES) -> list[float]:
    """Interpolated edges 0..q from the values at ``needed_positions``."""
    edges = []
    for _, fl, frac in edge_positions(n, q):
        lo = float(values[fl])
        if frac > 0 and fl + 1 < n:
            hi = float(values[fl + 1])
            edges.append(lo + frac * (hi - lo))
        else:
            edges.append(lo)
    return edges


def bin_of_rank(r: int, n: int, q: int = QUINTILES) -> int:
    """Reference integer formula: bin of the value whose lowest 1-based rank is r."""
    if n < 2:
        raise ValueError("quintile bins need at least two values")
    return max(1, -(-(q * (r - 1)) // (n - 1)))


def bin_of_rank_col(r: Column, n: Column | int, q: int = QUINTILES) -> Column:
    """Column form of :func:`bin_of_rank` (r and n as BIGINT, no floating point)."""
    n = F.lit(n) if isinstance(n, int) else n
    num = F.lit(q) * (r - 1) + n - 2
    return F.greatest(F.lit(1), (num - F.pmod(num, n - 1)) / (n - 1)).cast("int")


@dataclass
class QuintileCut:
    """Order statistics of one metric over its scoring population."""

    n: int
    values: dict[int, tuple] = field(default_factory=dict)

    def thresholds(self, q: int = QUINTILES) -> list[tuple]:
        """Key values at the floor positions of inner edges 1..q-1."""
        return [self.values[fl] for k, fl, _ in edge_positions(self.n, q)[1:q]]

    def edges(self, q: int = QUINTILES) -> list[float]:
        return edges_from_values(self.n, {p: v[0] for p, v in self.values.items()}, q)


def _greater(cols: list[Column], key: tuple) -> Column:
    """Lexicographic ``tuple(cols) > key``."""
    cond = None
    for i in reversed(range(len(cols))):
        here = cols[i] > F.lit(key[i])
        if cond is not None:
            here = here | ((cols[i] == F.lit(key[i])) & cond)
        cond = here
    return cond


def bin_from_cut(cols: list[Column], cut: QuintileCut, q: int = QUINTILES) -> Column:
    """1 + number of inner edges below the row's key; an INT from 1 to q."""
    total = F.lit(1)
    for key in cut.thresholds(q):
        total = total + F.when(_greater(cols, key), 1).otherwise(0)
    return total.cast("int")
