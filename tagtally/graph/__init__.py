"""Iterative algorithms on the studio and tag graphs.

Each iteration is written to shared storage, so executor loss costs at most the current iteration.
"""
