"""Readers for the raw inputs. Every reader applies an explicit schema."""
from evmart.sources.income import income_elements, read_income_responses, request_parameter
from evmart.sources.registrations import read_registration_csv, read_registrations

__all__ = [
    "income_elements",
    "read_income_responses",
    "read_registration_csv",
    "read_registrations",
    "request_parameter",
]
