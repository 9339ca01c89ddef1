"""Support thresholds: convert relative support to an absolute basket count."""

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDINGS = ("half_up", "ceil")


@dataclass(frozen=True)
class MinSupport:
    """Minimum support count: the fraction `share` of all baskets, rounded, no less than `at_least`.

    `share` is interpreted as an exact decimal. In binary floating point 0.07 x 100 is just above 7
    and would round up to 8.
    """

    share: float
    rounding: str = "half_up"
    at_least: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.share < math.inf:
            raise ValueError(f"share must be a number of at least 0, got {self.share}")
        if self.rounding not in ROUNDINGS:
            raise ValueError(
                f"rounding must be one of {ROUNDINGS}, got {self.rounding!r}"
            )
        if self.at_least < 1:
            raise ValueError(f"at_least must be at least 1, got {self.at_least}")

    @classmethod
    def of(cls, support: "MinSupport | float") -> "MinSupport":
        """Wrap a fraction using half-up rounding, or return an existing `MinSupport` unchanged."""
        return support if isinstance(support, MinSupport) else cls(support)

    @classmethod
    def baskets(cls, min_count: int) -> "MinSupport":
        """Create an absolute threshold of `min_count` baskets, regardless of dataset size."""
        return cls(0, at_least=min_count)

    def count(self, n_baskets: int) -> int:
        """Return the minimum support count for a dataset of `n_baskets` baskets."""
        unrounded = Fraction(self._decimal_share) * n_baskets
        if self.rounding == "ceil":
            return max(self.at_least, math.ceil(unrounded))
        return max(self.at_least, math.floor(unrounded + Fraction(1, 2)))

    def count_column(self, n_baskets: Column) -> Column:
        """Return the equivalent of `count` for a column of dataset sizes."""
        unrounded = n_baskets.cast("decimal(18,0)") * F.lit(self._decimal_share)
        rounded = F.ceil(unrounded) if self.rounding == "ceil" else F.round(unrounded)
        return F.greatest(F.lit(self.at_least), rounded.cast("long"))

    @property
    def _decimal_share(self) -> Decimal:
        return Decimal(f"{self.share:.15f}")


Support = MinSupport | float

DEFAULT_SUPPORT = 0.092
