"""Graph algorithms on the payment network.

All functions operate on the transfers of a single token. Iterative algorithms checkpoint their
state to shared storage, which truncates lineage and limits an executor loss to one iteration.
"""
