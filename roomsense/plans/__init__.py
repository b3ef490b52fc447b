"""End-to-end jobs, each ``job(spark, base_dir) -> DataFrame``, grouped by area
(``timeline_jobs``, ``analysis_jobs``, ``survey_jobs``, ``loading_jobs``, ``model_jobs``,
``quality_jobs``), with reference SQL (DuckDB dialect) beside them in the ``*_sql`` modules."""
