"""Whole jobs: (spark, folder of tables) -> DataFrame, with SQL statements of their results."""
