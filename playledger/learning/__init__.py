"""Predictive models. Features are computed with DataFrames and models are fitted with Spark ML."""
