"""End-to-end jobs: one function of ``(spark, data_dir)`` per query, plus ``run_*`` jobs with explicit paths."""
