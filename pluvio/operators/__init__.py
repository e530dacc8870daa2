"""Keyed DataFrame -> DataFrame operators.

Every series operator takes ``keys``: the columns that identify one series
(a gauge, a subdivision, a zone). ``keys=()`` treats the whole input as one
series, as for the national table.
"""
