"""Trial analyses.  Each public job takes ``(spark, data_dir)`` and returns a
DataFrame; the building blocks take DataFrames so they compose with
``DataFrame.transform``."""
