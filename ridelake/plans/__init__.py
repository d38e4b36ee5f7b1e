"""Jobs over a data folder of trip tables: each takes (spark, data_dir) and returns a DataFrame.

The loads, which write, live in ridelake.plans.loading and take their target tables explicitly.
"""
