"""The purchase model: logistic regression on categorical user and product features.

There are no user-product interaction features, so a pair's log-odds are a user term plus a product term.
Most of this package relies on that to compute results over all pairs without materialising the cross join.
"""
