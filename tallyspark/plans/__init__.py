"""Plans: the model graph, stored builds, incremental loads and the
runnable jobs, each a function of ``(spark, data_dir)``."""
