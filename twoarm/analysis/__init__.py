"""Analyses that supplement the lift report: validity checks, breakdowns and uncertainty estimates.

Unless documented otherwise, ``exposures`` is the cleaned exposure log, ``outcomes`` the
cleaned revenue events and ``events`` the cleaned app events of all types.
"""
