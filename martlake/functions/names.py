"""Names, e-mail addresses and session keys for generated master data.

The word lists are our own; names may repeat, e-mail addresses never do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlake.functions.draws import draw_choice

# Given names used for generated customers.
FIRST_NAMES = [
    "Aarav", "Aditi", "Akash", "Ananya", "Arjun", "Bhavna", "Chetan", "Deepa",
    "Devendra", "Divya", "Farhan", "Gauri", "Harish", "Isha", "Jatin", "Kavya",
    "Kiran", "Lakshmi", "Manoj", "Meera", "Neha", "Nikhil", "Pooja", "Pranav",
    "Rahul", "Ritu", "Sanjay", "Shreya", "Suresh", "Tanvi", "Varun", "Zoya",
]

# Family names used for generated customers and store names.
LAST_NAMES = [
    "Agarwal", "Bhat", "Chopra", "Das", "Desai", "Gupta", "Iyer", "Jain",
    "Joshi", "Kapoor", "Khan", "Kulkarni", "Menon", "Mehta", "Nair", "Patel",
    "Pillai", "Rao", "Reddy", "Saxena", "Shah", "Sharma", "Singh", "Verma",
]

# Company-name endings for generated stores.
COMPANY_SUFFIXES = ["Traders", "Enterprises", "Retail", "Stores", "Mart", "and Sons", "Bazaar", "Emporium"]

# Words that start generated e-mail addresses, unrelated to the customer's name.
EMAIL_WORDS = ["amber", "cedar", "delta", "ember", "falcon", "harbor", "indigo", "jasper",
               "lotus", "maple", "nova", "orbit", "pebble", "quartz", "river", "saffron"]


def person_name(h_first: Column, h_last: Column) -> Column:
    """Full name from two independent draws; repeats are allowed."""
    return F.concat_ws(" ", draw_choice(h_first, FIRST_NAMES), draw_choice(h_last, LAST_NAMES))


def company_name(h_name: Column, h_suffix: Column) -> Column:
    return F.concat_ws(" ", draw_choice(h_name, LAST_NAMES), draw_choice(h_suffix, COMPANY_SUFFIXES))


def unique_email(h_word: Column, row_id: Column) -> Column:
    """Address unique per id (the id is part of it) and unrelated to the name."""
    return F.concat(draw_choice(h_word, EMAIL_WORDS), F.lit("."), row_id.cast("string"),
                    F.lit("@example.com"))


def session_key(customer_id: Column, n: Column) -> Column:
    """``session_<customer_id>_<n>``; ``concat`` keeps a NULL id NULL instead of dropping it."""
    return F.concat(F.lit("session_"), customer_id.cast("string"), F.lit("_"), n.cast("string"))
