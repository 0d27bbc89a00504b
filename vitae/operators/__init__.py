"""DataFrame operators over profile events, snapshots and reports.

Operators that summarise by calendar period take a ``by`` list of grouping
columns, so one function serves the whole table, each month or each year in
a single plan.
"""
