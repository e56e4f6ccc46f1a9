"""Generic DataFrame -> DataFrame operators.

Operators take column names as parameters and know nothing about the
basketball or site-activity tables; the jobs in ``dimforge.plans`` bind them
to those tables.
"""
