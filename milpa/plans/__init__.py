"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` files, and
returns a lazy DataFrame (jobs that must write files do so and return what they wrote).
"""
