"""Reusable DataFrame operators.

Each operator takes column names as arguments and knows nothing about the
CRM or ERP schemas; the warehouse models in :mod:`strata.plans` compose them.
"""
