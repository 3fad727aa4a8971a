"""Synthetic marketplace datasets for tests: a worked example and randomized dirty data."""

import random
from datetime import datetime, timedelta

from ordermart.sources.schemas import (
    CHANGES,
    ITEMS,
    OFFERS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    USERS,
)
from tests.support import (
    CANCELED,
    CARD,
    DELIVERED,
    INSTALLMENTS,
    PENDING,
    PROMO,
    TRANSFER,
    Shop,
)


def worked_example() -> Shop:
    """Build a 13-order dataset whose expected mart and reports were computed by hand."""
    orders = {
        "o1": ("u1", "North", DELIVERED, "2023-01-10 10:00:00"),
        "o2": ("u1", "North", DELIVERED, "2023-03-15 12:30:00"),
        "o3": ("u1", "North", CANCELED, "2024-01-10 10:00:01"),
        "o4": ("u1", "South", DELIVERED, "2023-01-20 00:00:00"),
        "o5": ("u2", "North", CANCELED, "2023-02-01 00:00:00"),
        "o6": ("u2", "North", CANCELED, "2022-06-01 00:00:00"),
        "o7": ("u3", "South", DELIVERED, "2022-12-31 23:59:59"),
        "o8": ("u3", "South", PENDING, "2023-05-05 00:00:00"),
        "o9": ("u4", "East", DELIVERED, "2023-12-31 23:59:59"),
        "o10": ("u5", "East", PENDING, "2023-07-01 00:00:00"),
        "o11": ("u5", "East", PENDING, "2023-07-02 00:00:00"),
        "o12": ("u6", "West", DELIVERED, "2023-04-01 00:00:00"),
        "o13": ("u6", "West", DELIVERED, "2023-04-02 00:00:00"),
    }
    payments_items_scores = {
        "o1": ([(2, PROMO, 1), (1, CARD, 3)], [(100, 10), (50, 5)], [50, 4]),
        "o2": ([(2, TRANSFER, 1), (3, CARD, 1)], [(30, 5.01)], [3]),
        "o3": ([(1, CARD, 2)], [(999, 1)], [7]),
        "o4": ([(1, TRANSFER, 1)], [(200, None), (40, 10)], []),
        "o5": ([(1, CARD, 1), (2, TRANSFER, 1)], [], [None]),
        "o6": ([], [], [5]),
        "o7": ([(1, CARD, None)], [(80, 20)], [47]),
        "o8": ([(1, TRANSFER, 6)], [(10, 1)], [1]),
        "o9": ([(1, PROMO, 1)], [(70, None)], [5]),
        "o10": ([(1, CARD, 1)], [], []),
        "o11": ([], [], []),
        "o12": ([(1, CARD, 1)], [(500, 0)], [5]),
        "o13": ([(1, CARD, 1)], [(500, 0)], [5]),
    }
    shop = Shop()
    for order_id, order in orders.items():
        shop.order(order_id, *order, *payments_items_scores[order_id])
    return shop


# Deliberately dirty synthetic values, mapped to their sampling weights.
_REGIONS = {
    "Север": 30,
    'Край "Южный", дальний': 18,
    " две\nстроки ": 14,
    "": 9,
    None: 8,
    "Север\u00a0": 3,
    "СЕВЕР": 2,
}
_STATUSES = {
    DELIVERED: 60,
    CANCELED: 20,
    PENDING: 10,
    None: 4,
    "Доставлен": 3,
    "Отменено ": 3,
}
_PAYMENT_TYPES = {
    CARD: 40,
    TRANSFER: 25,
    PROMO: 20,
    None: 6,
    "?": 3,
    "ПРОМОКОД": 3,
    "": 3,
}
# The first timestamp falls in New York's daylight saving time gap.
_SHARED_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 7, 1),
]
_BOUNDARY_GAPS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(days=30),
    timedelta(days=90),
]


def messy_marketplace(seed: int, num_orders: int = 600) -> Shop:
    """Generate data with nulls, duplicates, ties, orphaned ids and hot keys (a third of the rows)."""
    return _MessyShop(seed, num_orders)


class _MessyShop(Shop):
    def __init__(self, seed: int, size: int):
        super().__init__()
        self._random = random.Random(seed)
        self._size = size
        for i in range(size + 20):
            self._add_buyer(i)
        for i in range(size):
            self.add(ORDERS, **self._order_row(f"o{i}"))
        for i in range(size + 20):
            self._add_children(f"o{i}")
        self._add_hot_order()
        for change_id in range(size // 3):
            self._add_change(3 * change_id)
        for table in (ITEMS, PAYMENTS, REVIEWS, CHANGES):
            rows = self.rows[table]
            rows += self._random.choices(rows, k=len(rows) // 10)
            self._random.shuffle(rows)
        for buyer in self.rows[USERS]:
            offer = self._random.choice(
                [INSTALLMENTS, INSTALLMENTS, PROMO, PROMO, PROMO.upper()]
            )
            arm = self._random.choice(["test", "control"])
            self.assign(
                buyer["user_id"], *map(self._or_null, (offer, arm, self._instant()))
            )
        self.rows[OFFERS] += self.rows[OFFERS][::10]

    def _weighted(self, weights: dict):
        return self._random.choices(list(weights), list(weights.values()))[0]

    def _or_null(self, value):
        return None if self._random.random() < 0.06 else value

    def _skewed(self, prefix: str, num_keys: int) -> str:
        index = 0 if self._random.random() < 1 / 3 else self._random.randrange(num_keys)
        return f"{prefix}{index}"

    def _instant(self) -> datetime:
        rng = self._random
        if rng.random() < 0.3:
            jitter = timedelta(microseconds=rng.choice([0, 0, 1]))
            return rng.choice(_SHARED_TIMESTAMPS) + rng.choice(_BOUNDARY_GAPS) + jitter
        return datetime(2022, 9, 1) + timedelta(days=rng.uniform(0, 850))

    def _order_row(self, order_id: str) -> dict:
        rng = self._random
        purchase_ts = self._instant()
        default_buyer_id = "b" + order_id[1:]
        buyer_id = (
            default_buyer_id
            if rng.random() < 0.85
            else self._skewed("b", self._size + 200)
        )

        def random_event_ts(min_hours: int, max_hours: int):
            return self._or_null(
                purchase_ts + timedelta(hours=rng.randint(min_hours, max_hours))
            )

        return {
            "order_id": order_id,
            "buyer_id": self._or_null(buyer_id),
            "order_status": self._weighted(_STATUSES),
            "order_purchase_ts": self._or_null(purchase_ts),
            "order_approved_at": random_event_ts(-1, 10),
            "order_delivered_carrier_ts": random_event_ts(5, 60),
            "order_delivered_ts": random_event_ts(-20, 500),
            "order_estimated_delivery_dt": self._or_null(
                purchase_ts.date() + timedelta(days=rng.randint(-1, 15))
            ),
        }

    def _add_buyer(self, index: int) -> None:
        num_users = self._random.choice([self._size // 15, self._size])
        self.add(
            USERS,
            buyer_id=f"b{index}",
            user_id=self._or_null(
                "" if index % 97 == 5 else self._skewed("00", num_users)
            ),
            region=self._weighted(_REGIONS),
            zip_code_prefix=self._or_null(f"{self._random.randrange(3000):05d}"),
        )

    def _add_children(self, order_id: str) -> None:
        rng = self._random
        product_offset = 6 * rng.randrange(12)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 7])):
            product_id = (
                "p0"
                if rng.random() < 1 / 3
                else f"p{product_offset + rng.randrange(8)}"
            )
            price = rng.choice(
                [0, -5, 10_000, 0.01, *[rng.randint(5000, 15000) / 100] * 20]
            )
            self.item(
                self._or_null(order_id),
                self._or_null(product_id),
                self._or_null(price),
                self._or_null(rng.choice([0, 0, 4.99, 12.5, 12.5, 12.5, 20, -1])),
                self._or_null(self._skewed("s", 12)),
            )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 4])):
            self._add_payment(self._or_null(order_id), highest_number=3)
        for _ in range(rng.choice([0, 0, 1, 1, 1, 3])):
            self._add_review(order_id)

    def _add_payment(self, order_id: str | None, highest_number: int) -> None:
        self.payment(
            order_id,
            self._or_null(self._random.randint(-1, highest_number)),
            self._weighted(_PAYMENT_TYPES),
            self._or_null(self._random.choice([0, 1, 1, 1, 1, 2, 3, 4, 6, 7, 12, 13])),
        )

    def _add_review(self, order_id: str) -> None:
        rng = self._random
        order_index = int(order_id[1:])
        order = self.rows[ORDERS][order_index] if order_index < self._size else {}
        created_at = (order.get("order_delivered_ts") or self._instant()) + timedelta(
            days=rng.choice([-1, 0, 1, 5, 30, 31, 90])
        )
        self.add(
            REVIEWS,
            review_id=self._or_null(f"r{order_index // 2}-{rng.randrange(2)}"),
            order_id=self._or_null(order_id),
            review_score=self._or_null(
                rng.choice([-1, 0, 1, 2, 3, 4, 5, 5, 5, 7, 47, 50, 100])
            ),
            review_creation_date=self._or_null(created_at.date()),
            review_answer_timestamp=self._or_null(
                created_at + timedelta(hours=rng.randint(-40, 99))
            ),
        )

    def _add_hot_order(self) -> None:
        """Add every product to two orders and make the first a hot key in payments and reviews."""
        for order in self.rows[ORDERS][:2]:
            order["order_status"] = DELIVERED
            for i in range(self._size // 5):
                self.item(order["order_id"], f"p{i}", seller=f"s{i % 15}")
        for _ in range(self._size // 2):
            self._add_payment("o0", highest_number=200)
            self._add_review("o0")

    def _add_change(self, change_id: int) -> None:
        rng = self._random
        order_id = self._skewed("o", self._size + 20)
        deleted = rng.random() < 0.15
        self.add(
            CHANGES,
            change_id=change_id,
            changed_at=datetime(2025, 1, 1) + timedelta(hours=rng.randrange(72)),
            is_deleted=deleted,
            **(
                {"order_id": order_id}
                if deleted and change_id % 2
                else self._order_row(order_id)
            ),
        )
