"""Reports on revenue, demand, routes and the zone network.

Every report aggregates trips to one row per group before joining lookup tables or applying window functions.
"""
