"""The funnel report and its intermediate stages.

The modules contain DataFrame transformations. `funnel.Funnel` wires them together, and
`queries` exposes every stage as a query over a directory of tables.
"""
