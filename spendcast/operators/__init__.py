"""DataFrame transformations.

Unless stated otherwise, ``purchases`` means complete rows as returned by ``cleaning.drop_incomplete``.
Monetary amounts are summed as decimals before being cast to double, so totals are exact to the cent
and do not depend on partitioning.
"""
