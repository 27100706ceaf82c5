"""Sales reports with exact aggregates. Each takes a session and a folder of input tables.

Reports cover orders dated from ``since``. An order belongs to the ``internet`` channel if it was
placed online and to the ``reseller`` channel if its customer has a store, so it can be in both,
one or neither.
"""
