"""Column expressions for hall tickets, whose digits encode college, intake (1 digit), course (2) and roll (3)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, left, length, trim, when

from resultframe.functions.text import matches_fully


def parse_ticket_number(ticket: Column | str) -> Column:
    """Parse the ticket as a 64-bit integer, allowing surrounding spaces, a sign and leading zeros; null if invalid."""
    return when(matches_fully(ticket, " *[+-]?[0-9]+ *"), trim(ticket).try_cast("long"))


def parse_canonical_number(ticket_col: str) -> Column:
    """Parse the ticket as a 64-bit integer if it round-trips to the same string; otherwise return null."""
    number = col(ticket_col).try_cast("long")
    return when(number.cast("string") == col(ticket_col), number)


def extract_college_code(ticket: Column | str) -> Column:
    """Return the college code of a ticket with seven or more digits, or null for any other ticket."""
    return _drop_last_digits(ticket, 6)


def extract_class_code(ticket: Column | str) -> Column:
    """Return the college, intake and course prefix of a ticket with 7+ digits. A class has at most 1,000 tickets."""
    return _drop_last_digits(ticket, 3)


def _drop_last_digits(ticket: Column | str, n_digits: int) -> Column:
    return when(
        matches_fully(ticket, "[0-9]{7,}"), left(ticket, length(ticket) - n_digits)
    )
