"""Jobs and named queries over a folder of input tables.

Every query here is a function ``(spark, tables_dir, **parameters)`` returning a
DataFrame; the jobs (ingest, validate, explore, train, score, recommend) also
have command-line entry points.
"""
