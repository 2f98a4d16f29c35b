"""Slow, pure-Python reference implementations of the queries. They share no code with the library."""

from tests.brute_force.reports import Reports
from tests.brute_force.threats import Threats
from tests.brute_force.upkeep import Maintenance


class BruteForce(Reports, Threats, Maintenance):
    """Computes each query's expected rows from the tables in a directory, exposed under the query's name."""
