"""End-to-end jobs: each function reads the landed tables from a folder and
composes operators into one Spark plan.  Functions named after a table or
report take ``(spark, root)`` and return a DataFrame; ``run_*`` jobs also
write their tables to a caller-given warehouse folder."""
