"""Jobs: compositions of operators over a folder of tables, ``job(spark, root)``."""
