"""Ready-made jobs over the input feeds, one function per job taking ``(spark, data_dir, ...)``."""
