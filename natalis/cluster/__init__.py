"""Clustering of facility feature vectors, distributed over Spark executors.

Points are ``(id, features)`` rows. Each iterative method keeps only model-sized
state (centres, medoids, splits) on the driver and reduces the rows on executors.
"""
