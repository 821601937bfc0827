"""Ready-to-run jobs: each reads the stored tables under a data folder and
returns the DataFrame of one report or load.  Every job takes
``(spark, root)``, where ``root`` holds ``<table>.parquet`` folders."""
