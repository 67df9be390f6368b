"""The domain model and its jobs: clean layer, star schema, analytics, monitoring,
maintenance and refresh entry points. Functions named ``*_job`` take
``(spark, data_dir)`` and read the raw tables found under ``data_dir``."""
