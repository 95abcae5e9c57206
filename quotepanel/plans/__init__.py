"""Jobs: each reads a folder of input tables and returns (and, where the job
publishes, writes) one result table.  Every job takes ``(spark, source_dir)``
plus keyword parameters whose defaults are the production settings."""
