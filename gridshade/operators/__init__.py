"""The steps of the loss estimate, as lazy DataFrame transformations.

Duplicate source rows count toward the estimate, and duplicates on both sides of a join multiply.
To avoid this fan-out, the steps aggregate duplicates into counts and carry them as weights.
"""
