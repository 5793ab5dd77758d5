"""Value domains, time windows and defaults of the retail data model.

The lists below are the business domains every table and rule uses; their
order matters only to the generators, which pick by position.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Cities a customer or store can be in.
CITIES = ["Mumbai", "Delhi", "Bangalore", "Chennai"]

# Sales regions of a store.
REGIONS = ["North", "South", "East", "West"]

# Customer types.
CUSTOMER_TYPES = ["new", "returning", "both"]

# Sales channels; a store is set only for POS orders.
CHANNELS = ["POS", "Online"]
POS = "POS"
ONLINE = "Online"

# Payment methods allowed per channel.
POS_PAYMENT_METHODS = ["cash", "card", "upi"]
ONLINE_PAYMENT_METHODS = ["card", "upi", "wallet"]

# Web event actions.
WEB_ACTIONS = ["view", "add_to_cart", "remove_from_cart", "search", "purchase"]

# Derived inventory stock statuses.
OUT_OF_STOCK = "out_of_stock"
LOW_STOCK = "low_stock"
ACTIVE = "active"

# Derived shipment statuses.
PENDING = "pending"
IN_TRANSIT = "in_transit"
DELIVERED = "delivered"

# Time windows of generated data (inclusive bounds).
STORE_OPEN_START = dt.date(2019, 1, 1)
STORE_OPEN_END = dt.date(2024, 12, 31)
CUSTOMER_REG_START = dt.date(2022, 1, 1)
CUSTOMER_REG_END = dt.date(2025, 6, 30)
ORDER_START = dt.datetime(2025, 1, 1)
ORDER_END = dt.datetime(2025, 6, 30)
WEBLOG_START = dt.datetime(2025, 1, 1)
WEBLOG_END = dt.datetime(2025, 6, 30)
INVENTORY_START = dt.datetime(2025, 5, 1)
INVENTORY_END = dt.datetime(2025, 6, 30)

# Shipment statuses are judged as of this moment unless a caller says otherwise.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1)

# Row counts of the default (scale 1) generated dataset.
DEFAULT_CUSTOMERS = 5000
DEFAULT_ORDERS = 20000
DEFAULT_PRODUCTS = 100
DEFAULT_STORES = 20

# Generator shapes: lines per order, quantity per line, sessions per
# customer, events per session, minutes after the session start,
# dispatch lag and transit days, stock and reorder ranges.
LINES_PER_ORDER = (1, 4)
QUANTITY_PER_LINE = (1, 5)
SESSIONS_PER_CUSTOMER = (2, 5)
EVENTS_PER_SESSION = (1, 5)
EVENT_OFFSET_MINUTES = (0, 60)
DISPATCH_LAG_DAYS = (0, 2)
TRANSIT_DAYS = (1, 10)
QUANTITY_ON_HAND = (0, 500)
REORDER_LEVEL = (20, 100)

# Orders get a discount with this probability, drawn from this amount range.
DISCOUNT_PROBABILITY = 0.3
DISCOUNT_RANGE = (50.00, 500.00)

# Product prices lie within this factor of the catalog base price.
PRICE_JITTER = (0.8, 1.2)

# Money columns are DECIMAL(10,2): absolute values must stay below this.
MONEY_LIMIT = 100_000_000


@dataclass(frozen=True)
class GenerationConfig:
    """Sizes and seed of a generated dataset; ``scale`` multiplies every count but that of stores."""

    seed: int = 42
    scale: float = 1.0
    customers: int | None = None
    orders: int | None = None
    products: int | None = None
    stores: int | None = None

    def n_customers(self) -> int:
        return self.customers or max(1, round(DEFAULT_CUSTOMERS * self.scale))

    def n_orders(self) -> int:
        return self.orders or max(1, round(DEFAULT_ORDERS * self.scale))

    def n_products(self) -> int:
        return self.products or max(1, round(DEFAULT_PRODUCTS * self.scale))

    def n_stores(self) -> int:
        return self.stores or DEFAULT_STORES
