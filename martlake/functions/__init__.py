"""Column expressions shared by every job: date keys, money and seeded draws."""

from martlake.functions.keys import date_key, month_id_of
from martlake.functions.money import fits_money, to_money

__all__ = ["date_key", "month_id_of", "fits_money", "to_money"]
