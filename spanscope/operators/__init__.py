"""Relational steps: DataFrame -> DataFrame functions that the queries compose."""
