"""Business settings: order statuses, payment types, mart scope and customer segments."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MartConfig:
    """Configuration for the mart job.

    ``top_regions`` is the number of busiest regions the mart covers, or None for every region.
    ``missing_rating`` is the default rating for customers with no scores, or None to leave it null.
    Scores above ``max_score`` are treated as entry errors and divided by ``score_divisor``.
    """

    # Order status and payment type values; these must match the source tables exactly.
    delivered_status: str = "Доставлено"
    canceled_status: str = "Отменено"
    promo_type: str = "промокод"
    transfer_type: str = "денежный перевод"

    max_score: int = 5
    score_divisor: int = 10
    top_regions: int | None = 3
    missing_rating: float | None = 0.0

    def __post_init__(self) -> None:
        if self.top_regions is not None and self.top_regions < 1:
            raise ValueError("top_regions must be at least 1, or None for every region")
        if self.score_divisor < 1:
            raise ValueError("score_divisor must be at least 1")


@dataclass(frozen=True)
class ReportSettings:
    """Report parameters: cohort ``year`` and top ``k`` customers with at least ``min_orders``."""

    year: int = 2023
    min_orders: int = 3
    k: int = 15

    def __post_init__(self) -> None:
        if not 1 <= self.year < 9999:
            raise ValueError("year must lie between 1 and 9998")
        if self.k < 0:
            raise ValueError("k must not be negative")


@dataclass(frozen=True)
class Bands:
    """Labelled numeric bins: ``upper_bounds[i]`` is the inclusive upper bound of ``labels[i]``."""

    upper_bounds: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.upper_bounds) + 1:
            raise ValueError(
                "bands need one label per upper bound and one for the rest"
            )
        if list(self.upper_bounds) != sorted(set(self.upper_bounds)):
            raise ValueError("upper bounds must be strictly ascending")


DEFAULT_MART_CONFIG = MartConfig()
ALL_REGIONS_CONFIG = MartConfig(top_regions=None, missing_rating=None)

# Customer segments by order count, with the labels used in reports.
ORDER_SEGMENTS = Bands(
    upper_bounds=(1, 5, 10),
    labels=("1 заказ", "2-5 заказов", "6-10 заказов", "11 и более заказов"),
)
