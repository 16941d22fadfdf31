"""Predefined queries over a dataset directory (see `sources.dataset`).

Every public function in these modules takes a SparkSession and the dataset directory, and returns a
DataFrame. Queries that persist intermediate tables also take `output`, a shared directory to write
them to. If it is omitted, they use a scratch directory that lasts for the life of the application.
"""
